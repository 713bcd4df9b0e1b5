"""Globally ordered row numbers, running totals and label codes, without a single-partition sort.

Rows are range-partitioned on the sort key and each partition is numbered independently. Only the
per-partition totals are combined, to compute each partition's offset. Range boundaries are sampled,
so the partitioned data is checkpointed: a retried task must see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.operators.joins import join_lookup
from tillgrid.workspace import checkpoint


def sort_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending by ``order``, with nulls last."""
    return rows.orderBy(*map(F.asc_nulls_last, order))


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add a row number in ascending ``order``, starting at ``first``. Ties break arbitrarily."""
    numbered = checkpoint(
        sort_rows(rows, order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first_serial")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    offsets = partition_stats.select(
        "_range", (preceding_rows - F.col("first_serial")).alias("_shift")
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of input size.
    return numbered.join(F.broadcast(offsets), "_range").select(
        *rows.columns, (F.col("_serial") + F.col("_shift") + first).alias(output_col)
    )


def with_running_totals(
    rows: DataFrame,
    order: Column,
    value_cols: Sequence[str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total and a group total for each of ``value_cols``.

    The new columns are ``<column>_through`` and ``<column>_total``. Groups may be of any size.
    ``group_keys`` must be non-null, and ``order`` must be unique within each group.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*group_keys, order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_keys)
    offset_window = group_window.orderBy("_range")
    partition_window = Window.partitionBy(*group_keys, "_range").orderBy(order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    partition_exprs, row_exprs = [], []
    for name in value_cols:
        sum_expr = F.sum(name)
        offset_col = f"_{name}_start"
        total_col = f"{name}_total"
        partition_exprs.append(
            (sum_expr.over(offset_window) - F.col(name)).alias(offset_col)
        )
        partition_exprs.append(sum_expr.over(group_window).alias(total_col))
        row_exprs += [
            (F.col(offset_col) + sum_expr.over(running_window)).alias(
                f"{name}_through"
            ),
            total_col,
        ]
    subtotals = partitioned.groupBy(*group_keys, "_range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = subtotals.select(*group_keys, "_range", *partition_exprs)
    return partitioned.join(offsets, [*group_keys, "_range"]).select(
        *rows.columns, *row_exprs
    )


def with_label_codes(rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Label-encode ``input_col`` as 0, 1, 2, ... in sorted order, preserving nulls."""
    vocabulary = rows.select(input_col).filter(F.col(input_col).isNotNull()).distinct()
    codes = with_row_number(vocabulary, [input_col], output_col, first=0)
    return join_lookup(rows, codes, [input_col]).select(*rows.columns, output_col)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def preview(rows: DataFrame, order: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in ascending ``order``, numbered by ``row_no``."""
    row_number = F.row_number().over(Window.orderBy(*map(F.asc_nulls_last, order)))
    return sort_rows(rows, order).limit(count).select(row_number.alias("row_no"), "*")
