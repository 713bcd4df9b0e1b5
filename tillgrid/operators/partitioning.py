"""Helpers for controlling partitioning and task parallelism."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession

from tillgrid.columns import BLOCK, CATEGORY, TYPE
from tillgrid.session import shuffle_partitions

# A task can sort or group this many rows in memory, even with fifty columns.
ROWS_PER_TASK = 1_000_000


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` using the session's shuffle partition count.

    An explicit count stops Spark from coalescing small shuffle partitions. This matters when small
    inputs are expensive to process, such as when each item-month explodes into one row per shop.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def repartition_by_size(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count ``df`` and repartition it by ``keys``, scaling the partition count with the row count.

    Use this before grouping by nearly unique keys. Spark would otherwise partially aggregate each
    input split in memory, with little reduction, and a split can hold tens of millions of sales.
    """
    return df.repartition(estimate_partition_count(df.sparkSession, df.count()), *keys)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``ROWS_PER_TASK``."""
    return max(shuffle_partitions(spark), -(-row_count // ROWS_PER_TASK))


def storage_sort_columns(columns: Collection[str]) -> list[str]:
    """Return the sort keys in ``columns`` that cluster cells with the same group values."""
    return [name for name in (BLOCK, TYPE, CATEGORY) if name in columns]
