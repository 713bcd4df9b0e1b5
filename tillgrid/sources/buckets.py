"""Bucketed, compressed Parquet tables that Spark can join and aggregate without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillgrid import files
from tillgrid.sources.stored import FEATURE_CODEC


def write_bucketed(
    df: DataFrame,
    path: str,
    num_buckets: int,
    keys: Sequence[str],
    sort_keys: Sequence[str],
) -> str:
    """Overwrite the bucketed table at ``path`` and return the schema DDL for reading it back."""
    spark = df.sparkSession
    with _temporary_table(spark) as table:
        writer = (
            df.write.format("parquet").bucketBy(num_buckets, *keys).mode("overwrite")
        )
        writer = writer.sortBy(*sort_keys).options(compression=FEATURE_CODEC)
        writer.option("path", files.qualify_path(spark, path)).saveAsTable(table)
    return df.schema.toNullable().toDDL()


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    num_buckets: int,
    keys: Sequence[str],
) -> DataFrame:
    """Read a bucketed table. ``num_buckets`` and ``keys`` must match those used to write it."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as Spark keeps bucketing metadata only in its catalog.

    The table is dropped on exit. Its files are kept, and DataFrames created from it remain valid.
    """
    name = f"tillgrid_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
