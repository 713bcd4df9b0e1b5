"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillgrid.columns import PAIR

_SALE_SCHEMA = (
    "date_text string, date_block_num int, shop_id bigint, item_id bigint, "
    "item_price decimal(18,6), item_cnt_day double"
)

SCHEMAS = {
    "daily_sales": _SALE_SCHEMA,
    "item_catalog": "item_id bigint, item_name string, item_category_id bigint",
    "item_categories": "item_category_id bigint, item_category_name string",
    "shops": "shop_id bigint, shop_name string",
    "test_pairs": "pair_id bigint, shop_id bigint, item_id bigint",
    "sales_feed": f"sale_id bigint, posted_at timestamp_ntz, {_SALE_SCHEMA}",
    "sales_files": "file_id bigint, file_name string, csv_text string",
}

HISTORY_TABLES = ("daily_sales", "item_catalog", "item_categories", "shops")
INPUT_TABLES = (*HISTORY_TABLES, "test_pairs")


@dataclass(frozen=True)
class Inputs:
    """Input tables for the feature job. Jobs that use only historical data omit ``test_pairs``.

    Ids are never null and are unique in the three dimension tables. Shop-item pairs are unique in
    ``test_pairs``. Sales have no primary key and may reference unknown shops and items.
    """

    daily_sales: DataFrame
    item_catalog: DataFrame
    item_categories: DataFrame
    shops: DataFrame
    test_pairs: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.daily_sales.sparkSession

    def by_name(self) -> dict[str, DataFrame]:
        """Return the available tables, keyed by name."""
        tables = {name: getattr(self, name) for name in INPUT_TABLES}
        return {name: table for name, table in tables.items() if table is not None}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily sales table."""
    return read_table(spark, data_dir, "daily_sales")


def read_raw_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test pairs, preserving any extra source columns."""
    pairs = spark.read.parquet(table_path(data_dir, "test_pairs"))
    return pairs.withColumns({name: pairs[name].cast("bigint") for name in PAIR})


def read_inputs(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = INPUT_TABLES
) -> Inputs:
    """Read the input tables from Parquet."""
    return Inputs(**{name: read_table(spark, data_dir, name) for name in tables})
