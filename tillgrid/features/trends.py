"""Price and revenue trend features, comparing a recent month with an item or shop baseline.

By default, the baseline is the mean over all months, including future ones. With ``past_only``, it
uses only the months before the cell's month, which avoids look-ahead leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, ITEM, SHOP
from tillgrid.features.history import SalesHistory
from tillgrid.features.panel import Panel
from tillgrid.functions.numbers import (
    first_nonzero_change,
    relative_mean_change,
    mean_from_total,
)
from tillgrid.functions.windows import monthly_window
from tillgrid.operators.partitioning import repartition_by_keys
from tillgrid.operators.totals import mean_price

MONTH_PRICE = "date_item_avg_price"
REVENUE_TREND = "delta_revenue_lagged_1"
# Downstream consumers of the feature tables depend on this misspelled column name.
PRICE_TREND = "perc_detla_price_lagged"

PRICE_LAGS = (1, 2, 3, 4, 5, 6)


def compute_price_levels(item_months: DataFrame) -> DataFrame:
    """Compare each item-month's mean price with the item's all-time mean.

    Means are per sale row, not weighted by units.
    """
    item_window = Window.partitionBy(ITEM)
    overall_mean = mean_from_total(
        F.sum("price_total").over(item_window), F.sum("priced_rows").over(item_window)
    )
    return item_months.select(
        BLOCK,
        ITEM,
        "priced_rows",
        mean_price().alias(MONTH_PRICE),
        overall_mean.alias("item_avg_price"),
        _price_change(item_window).alias("price_delta"),
    )


def compute_revenue_levels(shop_months: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compare each shop-month's revenue with the shop's mean over its active months."""
    shop_window = Window.partitionBy(SHOP)
    return shop_months.select(
        BLOCK,
        SHOP,
        *passthrough_cols,
        F.col("revenue").cast("double").alias("date_shop_total_revenue"),
        mean_from_total(
            F.sum("revenue").over(shop_window), F.count("*").over(shop_window)
        ).alias("shop_avg_revenue"),
        _revenue_change(shop_window).alias("delta_revenue"),
    )


def add_price_trend(
    panel: Panel, history: SalesHistory, past_only: bool = False
) -> Panel:
    """Add the item's price trend and, unless ``past_only`` is set, its current monthly price.

    The trend is the most recent nonzero deviation from the baseline in the previous six months. It
    is null if the lookback first reaches a month where the pair has no cell or the item has no price.
    """
    panel, changes = _with_price_changes(panel, history, past_only)
    if not past_only:
        panel = panel.with_columns({MONTH_PRICE: F.col("_price")})
    return panel.with_columns(
        {PRICE_TREND: first_nonzero_change(list(changes.values()))}
    )


def add_latest_price_change(
    panel: Panel, history: SalesHistory, past_only: bool = False
) -> Panel:
    """Add the latest non-null price deviation from the baseline within six months, and its lag.

    Unlike ``add_price_trend``, this skips missing months and accepts a zero deviation.
    """
    panel, changes = _with_price_changes(panel, history, past_only)
    lags = [F.when(change.isNotNull(), lag) for lag, change in changes.items()]
    return panel.with_columns(
        {
            "lag_used": F.coalesce(*lags),
            "latest_price_delta": F.coalesce(*changes.values()),
        }
    )


def add_revenue_trend(
    panel: Panel, history: SalesHistory, past_only: bool = False
) -> Panel:
    """Add last month's shop revenue relative to its baseline, if the pair had a cell that month."""
    change = _revenue_change(_baseline_window(SHOP, 1, past_only))
    changes = history.shop_months.withColumn("change", change)
    panel = panel.with_shop_history(changes, {"_revenue_change": ("change", 1)})
    trend = F.when(panel.presence.had_cell(1), F.col("_revenue_change"))
    return panel.with_columns({REVENUE_TREND: trend})


def _with_price_changes(
    panel: Panel, history: SalesHistory, past_only: bool
) -> tuple[Panel, dict[int, Column]]:
    """Return the panel with item prices joined, and a price change expression for each lag."""
    names = {lag: f"_price_change_{lag}" for lag in PRICE_LAGS}
    # The all-time baseline is the same for every lag, so one change column can be reused.
    source_lags = {lag: lag if past_only else 1 for lag in PRICE_LAGS}
    prices = repartition_by_keys(history.item_months, ITEM).withColumns(
        {"_price": mean_price()}
        | {
            names[lag]: _price_change(_baseline_window(ITEM, lag, past_only))
            for lag in {*source_lags.values()}
        }
    )
    selections = {"_price": ("_price", 0)} | {
        names[lag]: (names[source_lags[lag]], lag) for lag in names
    }
    changes = {
        lag: F.when(panel.presence.had_cell(lag), F.col(name))
        for lag, name in names.items()
    }
    return panel.with_item_history(prices, selections), changes


def _baseline_window(key: str, lag: int, past_only: bool) -> WindowSpec:
    """Return the baseline window for a monthly value used as a feature ``lag`` months later."""
    if past_only:
        return monthly_window(key).rangeBetween(Window.unboundedPreceding, lag - 1)
    return Window.partitionBy(key)


def _price_change(baseline: WindowSpec) -> Column:
    total = F.col("price_total")
    row_count = F.col("priced_rows")
    return relative_mean_change(
        total, row_count, F.sum(total).over(baseline), F.sum(row_count).over(baseline)
    )


def _revenue_change(baseline: WindowSpec) -> Column:
    revenue = F.col("revenue")
    month_count = F.count("*").over(baseline)
    return relative_mean_change(
        revenue, F.lit(1), F.sum(revenue).over(baseline), month_count
    )
