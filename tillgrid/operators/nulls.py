"""Helpers for detecting, counting and filling nulls."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.numbers import sum_columns

LAG_MARKER = "lagged"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return functools.reduce(operator.and_, map(F.isnotnull, columns), F.lit(True))


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``."""
    return [name for name in df.columns if substring in name]


def fill_sentinels(df: DataFrame, sentinels: Mapping[str, float]) -> DataFrame:
    """Fill nulls with per-column sentinel values, preserving types. Raise on an unknown column."""
    schema = df.schema
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast(schema[name].dataType))
            for name, value in sentinels.items()
        }
    )


def zero_fill(df: DataFrame, substring: str = LAG_MARKER) -> DataFrame:
    """Fill nulls with 0 in every column whose name contains ``substring``."""
    return df.fillna(0, subset=columns_containing(df, substring))


def count_nulls(columns: Iterable[str]) -> Column:
    """Return an aggregate expression for the total null count across ``columns``."""
    names = list(columns)
    return F.count("*") * len(names) - sum_columns(map(F.count, names))


def count_nulls_per_column(df: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` with its ``null_count``, computed in a single pass."""
    row_count = F.count("*")
    null_counts = df.agg(
        *[(row_count - F.count(name)).alias(name) for name in df.columns]
    )
    return null_counts.unpivot([], df.columns, "column_name", "null_count")
