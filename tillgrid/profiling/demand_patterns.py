"""Demand profiling: ABC/XYZ classification and stockout detection."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CELL, ITEM, NET_UNITS, PAIR, SHOP
from tillgrid.functions.windows import monthly_window
from tillgrid.operators.joins import join_lookup
from tillgrid.operators.ordering import with_running_totals
from tillgrid.operators.totals import aggregate_sales
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint

# Exclusive upper bound on the cumulative revenue share of higher-ranked items, per class.
VALUE_CLASSES = {"A": Decimal("0.8"), "B": Decimal("0.95")}
# Maximum coefficient of variation of monthly units, per class.
VARIABILITY_CLASSES = {"X": 0.5, "Y": 1.0}


def classify_abc_xyz(
    sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Assign each sold item an ABC class by revenue and an XYZ class by demand variability.

    Items are ranked by revenue, floored at 0, with ties broken by lowest id. ``variation`` is the
    coefficient of variation of monthly units, from the item's first month to the end of the history.
    Negative monthly units count as 0. An item with no units has a null ``variation`` and class Z.
    """
    monthly_totals = aggregate_sales(sales.filter(timeline.in_history()), [ITEM, BLOCK])
    units = F.greatest(NET_UNITS, F.lit(0))
    month_count = timeline.months - F.min(BLOCK)
    scaled_stddev = F.sqrt(
        F.greatest(month_count * F.sum(units**2) - F.sum(units) ** 2, F.lit(0))
    )
    item_stats = monthly_totals.groupBy(ITEM).agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.greatest(F.sum("revenue"), F.lit(0)).alias("earned"),
        F.try_divide(scaled_stddev, F.sum(units)).alias("variation"),
    )
    ranked = with_running_totals(
        checkpoint(item_stats), F.struct(-F.col("earned"), ITEM), ["earned"]
    )

    preceding_revenue = F.col("earned_through") - F.col("earned")
    total_revenue = F.col("earned_total")
    abc_cases = [
        F.when(preceding_revenue < total_revenue * share, name)
        for name, share in VALUE_CLASSES.items()
    ]
    xyz_cases = [
        F.when(F.col("variation") <= max_cv, name)
        for name, max_cv in VARIABILITY_CLASSES.items()
    ]
    return ranked.select(
        ITEM,
        "revenue",
        F.coalesce(*abc_cases, F.lit("C")).alias("value_class"),
        "variation",
        F.coalesce(*xyz_cases, F.lit("Z")).alias("steadiness_class"),
    )


def detect_stockouts(
    sales: DataFrame,
    significance_level: float = 0.001,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Detect likely stockouts from improbably long gaps in a shop-item pair's monthly sales.

    ``open_months`` counts the months in the gap when the shop was active. ``missed_units`` is the
    expected demand over those months, at the lower rate of the two months bounding the gap. A gap
    is reported if the Poisson probability of zero demand is below ``significance_level``. Its zero
    targets then reflect a lack of supply rather than demand.
    """
    totals = aggregate_sales(sales.filter(timeline.in_history()), CELL)
    cells = checkpoint(totals.select(*CELL, NET_UNITS))
    open_month_index = F.row_number().over(Window.partitionBy(SHOP).orderBy(BLOCK))
    shop_months = checkpoint(
        cells.select(SHOP, BLOCK).distinct().withColumn("nth_open", open_month_index)
    )
    sold_cells = join_lookup(
        cells.filter(F.col(NET_UNITS) > 0), shop_months, [SHOP, BLOCK], row_id=[ITEM]
    )

    pair_window = monthly_window(ITEM, SHOP)
    open_months = F.lead("nth_open").over(pair_window) - F.col("nth_open") - 1
    gaps = sold_cells.select(
        *PAIR,
        F.col(BLOCK).alias("last_sold_block"),
        F.lead(BLOCK).over(pair_window).alias("next_sold_block"),
        open_months.alias("open_months"),
        (open_months * F.least(NET_UNITS, F.lead(NET_UNITS).over(pair_window))).alias(
            "missed_units"
        ),
    )
    return gaps.filter(F.col("missed_units") > -math.log(significance_level))
