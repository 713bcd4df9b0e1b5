"""A job that profiles the raw inputs in one run and saves the reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import CELL, COUNT, ITEM, NET_UNITS, PRICE, SHOP, quoted
from tillgrid.concurrency import map_concurrently
from tillgrid.functions.numbers import net_sum
from tillgrid.operators.cleaning import OUTLIER_PROBABILITY
from tillgrid.operators.ordering import preview
from tillgrid.profiling import assortment, coverage, inventory, trends
from tillgrid.profiling.distributions import AMOUNT_COLUMNS, Distributions
from tillgrid.sources.stored import write_table
from tillgrid.sources.tables import Inputs
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint, materialize

HEADLINE = "headline"


def run_profile_job(
    inputs: Inputs, output_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> dict[str, DataFrame]:
    """Write each report as a table and return the saved tables, keyed by name.

    The last report, ``headline``, is a single row of key metrics.
    """
    # Each report reads only a column or two, so parse text inputs once into columnar storage.
    inputs = replace(
        inputs, daily_sales=materialize(inputs.daily_sales, "profiled-sales")
    )
    builders = _report_builders(inputs, timeline)
    written_tables = map_concurrently(
        inputs.spark,
        lambda name: write_table(builders[name](), output_dir, name),
        builders,
    )
    reports = dict(zip(builders, written_tables))
    headline = write_table(
        _build_headline(inputs.daily_sales, reports), output_dir, HEADLINE
    )
    return reports | {HEADLINE: headline}


def _report_builders(
    inputs: Inputs, timeline: Timeline
) -> dict[str, Callable[[], DataFrame]]:
    sales = inputs.daily_sales
    items = inputs.item_catalog
    test_pairs = inputs.test_pairs
    numeric_cols = (*CELL, *AMOUNT_COLUMNS)
    distributions = Distributions(sales, numeric_cols)
    daily_units = checkpoint(trends.daily_units(sales))
    previews = {
        f"{name}_preview": partial(preview, table, list(map(quoted, table.columns)))
        for name, table in inputs.by_name().items()
    }
    return previews | {
        "numeric_summary": lambda: distributions.summary(numeric_cols),
        "box_plots": lambda: distributions.box_plots(AMOUNT_COLUMNS),
        "quantiles": lambda: distributions.quantiles(AMOUNT_COLUMNS),
        "table_shapes": lambda: inventory.shapes(inputs.by_name()),
        "distinct_values": lambda: inventory.dimension_value_counts(
            inputs.shops, inputs.item_categories
        ),
        "distinct_counts": lambda: inventory.cardinalities(sales, items, inputs.shops),
        "catalog_growth": lambda: assortment.assortment_growth(sales, timeline),
        "item_coverage": lambda: coverage.key_coverage(test_pairs, sales, ITEM),
        "shop_coverage": lambda: coverage.key_coverage(test_pairs, sales, SHOP),
        "test_grid": lambda: coverage.grid_figures(test_pairs),
        "daily_trend": lambda: trends.daily_trend(daily_units),
        "monthly_trend": lambda: trends.monthly_trend(daily_units),
        "year_over_year": lambda: trends.year_over_year(daily_units),
    }


def _build_headline(sales: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
    def get_metric(report_name: str, column: str | Column, **filters: object) -> Column:
        df = reports[report_name]
        for filter_col, value in filters.items():
            df = df.filter(F.col(filter_col) == value)
        return df.select(column).scalar()

    def get_outlier_quantile(column: str) -> Column:
        filters = {"column_name": column, "probability": OUTLIER_PROBABILITY}
        return get_metric("quantiles", "quantile_value", **filters)

    totals = sales.agg(
        F.count("*").alias("sale_rows"),
        net_sum(COUNT).alias(NET_UNITS),
        F.count_if(F.col(PRICE) < 0).alias("negative_prices"),
        F.count_if(F.col(COUNT) < 0).alias("negative_counts"),
    )
    return totals.select(
        "sale_rows",
        NET_UNITS,
        get_metric("daily_trend", F.count("*")).alias("sale_days"),
        get_metric("distinct_counts", "distinct_count", attribute=ITEM).alias(
            "items_sold"
        ),
        get_metric("distinct_counts", "distinct_count", attribute=SHOP).alias(
            "shops_trading"
        ),
        "negative_prices",
        "negative_counts",
        get_outlier_quantile(PRICE).alias("price_q999"),
        get_outlier_quantile(COUNT).alias("count_q999"),
        get_metric("test_grid", "row_count").alias("test_rows"),
        get_metric("test_grid", "item_count").alias("test_items"),
        get_metric("test_grid", "shop_count").alias("test_shops"),
        get_metric("item_coverage", F.count_if("unseen")).alias("unseen_items"),
        get_metric("shop_coverage", F.count_if("unseen")).alias("unseen_shops"),
    )
