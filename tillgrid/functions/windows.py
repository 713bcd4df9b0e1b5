"""Time-series window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK


def monthly_window(*keys: str) -> WindowSpec:
    """Partition by ``keys`` and order by block, cast to bigint so frame bounds can't overflow."""
    return Window.partitionBy(*keys).orderBy(F.col(BLOCK).cast("bigint"))


def lag_name(column: str, months: int) -> str:
    """Return a lag column's name. The final null fill identifies lag columns by ``lagged``."""
    return f"{column}_lagged_{months}" if months else column


def lag_by_months(column: str, months: int, keys: Sequence[str]) -> Column:
    """Return the value for the same ``keys`` exactly ``months`` blocks earlier, or null if missing.

    Uses a range frame because a row offset would pick the wrong month when there are gaps.
    """
    if months < 1:
        raise ValueError(f"a lag must be at least one month, not {months}")
    return F.first(column).over(monthly_window(*keys).rangeBetween(-months, -months))


def trailing_mean(column: str, num_rows: int, window: WindowSpec) -> Column:
    """Return the rolling mean of ``num_rows`` rows ending at this one; null with fewer values."""
    frame = window.rowsBetween(1 - num_rows, Window.currentRow)
    return F.when(F.count(column).over(frame) == num_rows, F.avg(column).over(frame))
