"""Predefined ingestion queries. Each takes a session and the Parquet data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.columns import CATEGORY, CELL, COUNT, DATE_TEXT, PAIR_ID, PRICE, SALE_DATE
from tillgrid.operators.reshape import union_with_source
from tillgrid.sources.tables import read_table
from tillgrid.sources.uploads import NUMBER_FIELDS, OK, load_uploads
from tillgrid.workspace import scratch_folder


def sales_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw uploads and return every valid and quarantined line with its status."""
    uploads = read_table(spark, data_dir, "sales_files")
    loaded = load_uploads(uploads, scratch_folder(spark, "uploads"))
    return (
        loaded.sales.withColumn("status", F.lit(OK))
        .unionByName(loaded.quarantine, allowMissingColumns=True)
        .select("file_id", "line_no", "status", SALE_DATE, *NUMBER_FIELDS)
    )
