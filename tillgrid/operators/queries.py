"""Predefined cleaning and dimension queries. Each takes a session and the data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CELL, COUNT, ITEM, NET_UNITS, PRICE, SALE_DATE, SHOP
from tillgrid.functions.numbers import null_to_zero
from tillgrid.operators.base_prices import base_prices
from tillgrid.operators.cleaning import (
    DUPLICATE_SHOPS,
    estimated_cutoffs,
    merge_shops,
    trim_outliers,
    with_date_parts,
)
from tillgrid.operators.dimensions import category_codes, item_codes, shop_codes
from tillgrid.operators.duplicates import group_duplicate_shops, with_merge_stats
from tillgrid.operators.narrowing import narrow, narrowing_report
from tillgrid.operators.ordering import first_per_key, with_label_codes
from tillgrid.operators.partitioning import repartition_by_size
from tillgrid.operators.reshape import union_with_source
from tillgrid.operators.totals import aggregate_sales
from tillgrid.sources.stored import write_table
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.timeline import DEFAULT_TIMELINE
from tillgrid.workspace import checkpoint, scratch_folder


def shop_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's city and its label-encoded value."""
    return shop_codes(read_table(spark, data_dir, "shops"))


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's type and subtype and their label-encoded values."""
    return category_codes(read_table(spark, data_dir, "item_categories"))


def item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item lookup for features: category, type and subtype codes, without names."""
    categories = read_table(spark, data_dir, "item_categories")
    return item_codes(read_table(spark, data_dir, "item_catalog"), categories)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode item names in sorted order. Their cardinality grows with the catalog."""
    items = read_table(spark, data_dir, "item_catalog")
    return with_label_codes(items, "item_name", "item_name_id").select(
        ITEM, "item_name_id"
    )


def monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unclipped net units and sales row counts per month, shop and item."""
    totals = aggregate_sales(read_sales(spark, data_dir), CELL)
    return totals.select(*CELL, F.col(NET_UNITS).alias("item_cnt_month"), "sale_rows")


def sale_date_parts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Add each sale's parsed date, date parts and labels. ``strict`` fails on an invalid date."""
    return with_date_parts(read_sales(spark, data_dir), strict)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's first sale, ordered by month, day, shop, price and count."""
    sort_cols = [BLOCK, SALE_DATE, SHOP, PRICE, COUNT]
    sales = with_date_parts(read_sales(spark, data_dir)).select(ITEM, *sort_cols)
    return first_per_key(sales, [ITEM], [F.asc_nulls_last(name) for name in sort_cols])


def outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales with non-positive or outlier prices, then apply the same filter to counts."""
    return trim_outliers(read_sales(spark, data_dir))


def approx_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales within approximate outlier cutoffs and report retained rows per month."""
    sales = read_sales(spark, data_dir)
    cutoffs = estimated_cutoffs(sales)
    write_table(
        sales.filter(cutoffs.keeps()), scratch_folder(spark, "trim"), "trimmed_sales"
    )
    return sales.groupBy(BLOCK).agg(
        F.count("*").alias("sale_rows"),
        F.lit(cutoffs.price).cast(sales.schema[PRICE].dataType).alias("price_cutoff"),
        F.lit(cutoffs.count).cast("double").alias("count_cutoff"),
        F.count_if(cutoffs.keeps()).alias("kept_rows"),
    )


def item_price_outlier_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the IQR rule to each item's prices repeatedly until no outliers remain."""
    return base_prices(read_sales(spark, data_dir))


def shop_id_merge(
    spark: SparkSession, data_dir: str, *, mapping: Mapping[int, int] = DUPLICATE_SHOPS
) -> DataFrame:
    """Aggregate sales and test pairs per cell, with duplicate shops mapped to a canonical id."""
    sales = read_sales(spark, data_dir).withColumn(COUNT, null_to_zero(COUNT))
    test_pairs = read_table(spark, data_dir, "test_pairs")
    test_pairs = test_pairs.withColumn(BLOCK, F.lit(DEFAULT_TIMELINE.test_block))
    combined = union_with_source(
        {"daily_sales": sales, "test_pairs": test_pairs}, "table_name"
    )
    # Merging shops leaves item and month unchanged, so both aggregations share one shuffle.
    per_source_shop = (
        repartition_by_size(combined, ITEM, BLOCK)
        .groupBy("table_name", *CELL)
        .agg(F.count("*").alias("row_count"), F.sum(COUNT).alias(NET_UNITS))
    )
    return (
        merge_shops(per_source_shop, mapping)
        .groupBy("table_name", *CELL)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").cast("int").alias("source_shops"),
            F.sum(NET_UNITS).alias(NET_UNITS),
        )
    )


def duplicate_shop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shops with similar names and count the months in which a merge would combine sales."""
    groups = group_duplicate_shops(read_table(spark, data_dir, "shops"))
    return with_merge_stats(groups, read_sales(spark, data_dir))


def narrow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales with safely downcast id columns and report overflows of the planned types."""
    sales = read_sales(spark, data_dir)
    report = checkpoint(narrowing_report(sales))
    types = dict(report.select("column_name", "stored_type").collect())
    write_table(narrow(sales, types), scratch_folder(spark, "narrow"), "daily_sales")
    return report
