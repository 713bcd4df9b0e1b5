"""Predefined profiling queries on the raw inputs. Each takes a session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgrid.columns import CELL, ITEM, SHOP
from tillgrid.profiling import (
    assortment,
    coverage,
    distributions,
    inventory,
    trends,
    validation,
)
from tillgrid.profiling.demand_patterns import detect_stockouts, classify_abc_xyz
from tillgrid.profiling.distributions import AMOUNT_COLUMNS, Distributions
from tillgrid.sources.tables import (
    INPUT_TABLES,
    read_inputs,
    read_sales,
    read_table,
    table_path,
)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the five input tables as stored."""
    raw_tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in INPUT_TABLES
    }
    return inventory.shapes(raw_tables)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for shop names, cities, category names, types and subtypes."""
    categories = read_table(spark, data_dir, "item_categories")
    return inventory.dimension_value_counts(
        read_table(spark, data_dir, "shops"), categories
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of shops, items, prices, categories and cities."""
    items, shops = (
        read_table(spark, data_dir, name) for name in ("item_catalog", "shops")
    )
    return inventory.cardinalities(read_sales(spark, data_dir), items, shops)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that fail each value, date and referential integrity check."""
    return validation.validate(read_inputs(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units across all shops, with a moving average over seven trading days."""
    return trends.daily_trend(trends.daily_units(read_sales(spark, data_dir)))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per calendar month across all shops."""
    return trends.monthly_trend(trends.daily_units(read_sales(spark, data_dir)))


def seasonal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in units for each calendar month."""
    return trends.year_over_year(trends.daily_units(read_sales(spark, data_dir)))


def monthly_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and net units per calendar month, shop, item and category."""
    items = read_table(spark, data_dir, "item_catalog")
    return trends.item_summary_by_month(read_sales(spark, data_dir), items)


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and 0.999 quantile of prices and daily counts."""
    return Distributions(read_sales(spark, data_dir), AMOUNT_COLUMNS).quantiles(
        AMOUNT_COLUMNS
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for prices and daily counts."""
    return Distributions(read_sales(spark, data_dir), AMOUNT_COLUMNS).box_plots(
        AMOUNT_COLUMNS
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and quartiles per numeric sales column."""
    columns = (*CELL, *AMOUNT_COLUMNS)
    return Distributions(read_sales(spark, data_dir), columns).summary(columns)


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 0.999 quantile of prices and counts, within 0.01% rank error."""
    return distributions.estimated_column_quantiles(
        read_sales(spark, data_dir), AMOUNT_COLUMNS
    )


def approx_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per category and month, within 1% rank error."""
    items = read_table(spark, data_dir, "item_catalog")
    return distributions.estimated_price_quartiles(read_sales(spark, data_dir), items)


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active and cumulative counts of items and shops per month."""
    return assortment.assortment_growth(read_sales(spark, data_dir))


def approx_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate items, pairs and panel size per month, to size an expensive build in advance."""
    return assortment.estimated_assortment_growth(read_sales(spark, data_dir))


def panel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the dense grid adds and how much clipping removes in each month."""
    return assortment.density(read_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequently sold items per month, to identify hot keys."""
    top_items = assortment.best_sellers(read_sales(spark, data_dir))
    return top_items.withColumnRenamed("sale_rows", "estimated_rows")


def item_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units per item and per category, with each item's rank in its category."""
    items = read_table(spark, data_dir, "item_catalog")
    return assortment.rank_items_in_category(read_sales(spark, data_dir), items)


def item_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item by revenue (ABC) and demand variability (XYZ)."""
    return classify_abc_xyz(read_sales(spark, data_dir))


def suspected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find improbably long sales gaps per shop-item pair and estimate the lost units."""
    return detect_stockouts(read_sales(spark, data_dir))


def unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items to forecast, flagging those with no sales history."""
    test_pairs = read_table(spark, data_dir, "test_pairs")
    return coverage.key_coverage(test_pairs, read_sales(spark, data_dir), ITEM)


def unseen_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shops to forecast, flagging those with no sales history."""
    test_pairs = read_table(spark, data_dir, "test_pairs")
    return coverage.key_coverage(test_pairs, read_sales(spark, data_dir), SHOP)


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the pairs to forecast are the Cartesian product of their shops and items."""
    return coverage.grid_figures(read_table(spark, data_dir, "test_pairs"))


def pair_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the pairs to forecast by available sales history, to identify cold starts."""
    test_pairs = read_table(spark, data_dir, "test_pairs")
    return coverage.with_history_segment(test_pairs, read_sales(spark, data_dir))
