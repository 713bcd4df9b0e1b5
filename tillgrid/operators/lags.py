"""Lag and group mean features for arbitrary tables and columns.

These operators shuffle or sort their input. For target means over the dense panel,
``tillgrid.features.encodings`` computes the same values without that cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import ITEM, SHOP, TARGET
from tillgrid.functions.windows import lag_name, lag_by_months
from tillgrid.operators.joins import join_lookup
from tillgrid.workspace import checkpoint


def with_lags(
    df: DataFrame, column: str, lags: Sequence[int], keys: Sequence[str] = (ITEM, SHOP)
) -> DataFrame:
    """Add ``<column>_lagged_<k>``: the value for the same ``keys`` exactly k months earlier.

    The lag is null if that row is missing. Each key must have at most one row per month.
    """
    return df.withColumns(
        {lag_name(column, k): lag_by_months(column, k, keys) for k in lags}
    )


def with_group_mean(
    df: DataFrame, keys: Sequence[str], column: str = TARGET, name: str | None = None
) -> DataFrame:
    """Add the mean of ``column`` grouped by ``keys``. Rows with a null key get null.

    The means are aggregated and joined back, because a window would put a whole group in one task.
    """
    name = name or f"mean_{column}"
    means = checkpoint(df.groupBy(*keys).agg(F.avg(column).alias(name)))
    return join_lookup(df, means, keys).select(*df.columns, name)


def with_lagged_group_mean(
    df: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int],
    column: str = TARGET,
    name: str | None = None,
) -> DataFrame:
    """Add a group mean and its lags for each shop and item."""
    name = name or f"mean_{column}"
    return with_lags(with_group_mean(df, keys, column, name), name, lags)
