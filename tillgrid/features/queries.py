"""Predefined panel and feature queries. Each takes a Spark session and the data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CATEGORY, CELL, ITEM, PAIR, SHOP, TARGET
from tillgrid.features.builder import FeatureBuilder
from tillgrid.features.encodings import (
    SEASONAL_LAGS,
    MeanEncoding,
    add_mean_encodings,
    add_overall_mean,
)
from tillgrid.features.history import SalesHistory
from tillgrid.features.panel import Panel
from tillgrid.features.positions import add_positions
from tillgrid.features.recency import (
    LAST_BLOCK,
    SINCE_LAST,
    add_recency,
    add_sale_recency,
)
from tillgrid.features.trends import (
    PRICE_TREND,
    REVENUE_TREND,
    add_latest_price_change,
    add_price_trend,
    add_revenue_trend,
    compute_price_levels,
    compute_revenue_levels,
)
from tillgrid.operators.nulls import fill_sentinels
from tillgrid.operators.ordering import preview
from tillgrid.operators.totals import aggregate_sales
from tillgrid.sources.tables import read_inputs, read_sales, read_table
from tillgrid.timeline import DEFAULT_TIMELINE

# Sentinel values passed to the model for "no known price change" and "never seen before".
SENTINELS = {PRICE_TREND: 0, SINCE_LAST: -1}


def training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's shop-item cross product with the zero-filled, clipped monthly target."""
    return Panel.of(_load_unit_history(spark, data_dir)).cells()


def combined_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training panel and test pairs with city, category, type and subtype codes."""
    inputs = read_inputs(spark, data_dir)
    return FeatureBuilder(inputs, summarize=SalesHistory.of_counts).panel().cells()


def panel_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with its global row numbers in month order and in pair order."""
    return add_positions(Panel.of(_load_unit_history(spark, data_dir))).cells()


def preview_rows(
    spark: SparkSession, data_dir: str, *, block: int = 1, count: int = 30
) -> DataFrame:
    """Return the first ``count`` cells of one month, ordered by shop and item."""
    sales = read_sales(spark, data_dir).filter(F.col(BLOCK) == block)
    return preview(Panel.of(SalesHistory.of_counts(sales)).cells(), [SHOP, ITEM], count)


def calendar_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with its pair's target lagged by 1, 2, 3, 6 and 12 calendar months."""
    # The mean of a single cell is its target.
    pair_encoding = MeanEncoding(TARGET, (ITEM, SHOP), SEASONAL_LAGS)
    panel = _build_target_panel(spark, data_dir)
    return add_mean_encodings(panel, [pair_encoding], same_month=False).cells()


def mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with the mean target of its shop and category over all months."""
    panel = _build_panel_with_categories(spark, data_dir)
    output_col = f"mean_{TARGET}"
    cells = add_overall_mean(panel, [SHOP, CATEGORY], output_col).cells()
    return cells.select(*CELL, CATEGORY, TARGET, output_col)


def lagged_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with its category's monthly mean target and five lags of that mean."""
    panel = _build_panel_with_categories(spark, data_dir)
    category_encoding = MeanEncoding(f"mean_{TARGET}", (CATEGORY,), SEASONAL_LAGS)
    return _select_added_columns(panel, add_mean_encodings(panel, [category_encoding]))


def mean_encoding_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven standard monthly target mean encodings and their nineteen lags."""
    inputs = read_inputs(spark, data_dir)
    panel = FeatureBuilder(inputs, summarize=SalesHistory.of_counts).panel()
    return _select_added_columns(panel, add_mean_encodings(panel))


def item_month_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's monthly mean price with its all-time mean."""
    return compute_price_levels(
        aggregate_sales(read_sales(spark, data_dir), [ITEM, BLOCK])
    )


def shop_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's monthly revenue with its mean monthly revenue."""
    return compute_revenue_levels(
        aggregate_sales(read_sales(spark, data_dir), [SHOP, BLOCK])
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's monthly item price and its latest deviation from the all-time mean."""
    panel, history = _build_panel_without_target(
        spark, data_dir, SalesHistory.of_prices
    )
    return _select_added_columns(panel, add_price_trend(panel, history))


def price_trend_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's latest known price in the previous six months with the item's mean."""
    panel, history = _build_panel_without_target(
        spark, data_dir, SalesHistory.of_prices
    )
    return _select_added_columns(panel, add_latest_price_change(panel, history))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with its shop's previous-month revenue relative to the shop's mean."""
    panel, history = _build_panel_without_target(
        spark, data_dir, SalesHistory.of_revenue
    )
    return _select_added_columns(panel, add_revenue_trend(panel, history))


def revenue_trend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells with a null revenue trend by month and cause. The export fills these with 0."""
    panel, history = _build_panel_without_target(
        spark, data_dir, SalesHistory.of_revenue
    )
    cells = add_recency(add_revenue_trend(panel, history)).cells()
    is_missing = F.isnull(REVENUE_TREND)
    since_last = F.col(SINCE_LAST)
    return cells.groupBy(BLOCK).agg(
        F.count("*").alias("cell_count"),
        F.count_if(is_missing).alias("missing_cells"),
        F.count_if(since_last.isNull()).alias("first_of_pair"),
        F.count_if(since_last > 1).alias("after_gap"),
        F.count_if(is_missing & (since_last == 1)).alias("zero_baseline"),
    )


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months since the pair's last and first panel cell, and since the item's first."""
    panel, _ = _build_panel_without_target(spark, data_dir, SalesHistory.of_revenue)
    return _select_added_columns(panel, add_recency(panel))


def recency_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months since the pair's last and first sale, and since the item's first sale."""
    return add_sale_recency(_build_target_panel(spark, data_dir)).cells().drop(TARGET)


def sentinel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price trend and recency features, filling nulls with ``SENTINELS`` for modeling."""
    panel, history = _build_panel_without_target(
        spark, data_dir, SalesHistory.of_prices
    )
    cells = add_recency(add_price_trend(panel, history)).cells()
    return fill_sentinels(
        cells.select(*CELL, PRICE_TREND, LAST_BLOCK, SINCE_LAST), SENTINELS
    )


def _load_unit_history(spark: SparkSession, data_dir: str) -> SalesHistory:
    return SalesHistory.of_counts(
        read_sales(spark, data_dir).filter(DEFAULT_TIMELINE.in_history())
    )


def _test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_pairs").select(*PAIR)


def _build_target_panel(spark: SparkSession, data_dir: str) -> Panel:
    return Panel.of(_load_unit_history(spark, data_dir), _test_pairs(spark, data_dir))


def _build_panel_without_target(
    spark: SparkSession, data_dir: str, summarize: Callable[[DataFrame], SalesHistory]
) -> tuple[Panel, SalesHistory]:
    history = summarize(read_sales(spark, data_dir))
    return Panel.of(history, _test_pairs(spark, data_dir)), history


def _build_panel_with_categories(spark: SparkSession, data_dir: str) -> Panel:
    categories = read_table(spark, data_dir, "item_catalog").select(ITEM, CATEGORY)
    return Panel.of(_load_unit_history(spark, data_dir)).with_item_attributes(
        categories
    )


def _select_added_columns(before: Panel, after: Panel) -> DataFrame:
    added_cols = [name for name in after.columns if name not in before.columns]
    return after.cells().select(*CELL, *added_cols)
