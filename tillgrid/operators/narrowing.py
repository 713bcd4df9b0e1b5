"""Lossless downcasting of integer columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, ITEM, SHOP

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# Default target types, wide enough for a small retail chain.
PLANNED_TYPES = {BLOCK: "tinyint", SHOP: "tinyint", ITEM: "smallint"}


def narrowing_report(
    df: DataFrame, planned_types: Mapping[str, str] = PLANNED_TYPES
) -> DataFrame:
    """Report each column's min, max, overflow count for its planned type, and storage type.

    The storage type is the planned type if every value fits, otherwise the narrowest safe type.
    """
    reports = [
        _build_column_report(column, dtype) for column, dtype in planned_types.items()
    ]
    return df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def narrow(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types``. An overflow fails the job, even without ANSI mode."""

    def checked_cast(column: str, dtype: str) -> Column:
        value = F.col(column)
        error = F.raise_error(
            F.format_string(f"{column} %d does not fit {dtype}", value)
        )
        return F.when(_overflows(value, dtype), error).otherwise(value.cast(dtype))

    return df.withColumns(
        {column: checked_cast(column, dtype) for column, dtype in types.items()}
    )


def _build_column_report(column: str, planned_type: str) -> Column:
    value = F.col(column).cast("bigint")
    min_value, max_value = F.min(value), F.max(value)
    candidate_types = [
        F.when(~_overflows(min_value, dtype) & ~_overflows(max_value, dtype), dtype)
        for dtype, bits in INTEGER_BITS.items()
        if bits >= INTEGER_BITS[planned_type]
    ]
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(planned_type).alias("planned_type"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        F.count_if(_overflows(value, planned_type)).alias("overflow_rows"),
        F.coalesce(*candidate_types, F.lit(planned_type)).alias("stored_type"),
    )


def _overflows(value: Column, dtype: str) -> Column:
    limit = 2 ** (INTEGER_BITS[dtype] - 1)
    return ~value.between(-limit, limit - 1)
