"""Helpers for unioning DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply ``union_all``, prepending ``source_col`` with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
