"""Column arithmetic for quantities and monetary amounts.

Amounts stay decimal until the final division, so totals don't depend on summation order and
"no change" is exactly zero rather than floating-point noise.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The range of monthly units per shop and item used to evaluate forecasts.
TARGET_RANGE = (0.0, 20.0)


def clip(value: Column, bounds: tuple[float, float] = TARGET_RANGE) -> Column:
    """Clip a value to ``bounds``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower, upper = bounds
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def net_sum(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return functools.reduce(operator.add, columns, F.lit(0))


def line_revenue(price: Column, quantity: Column) -> Column:
    """Compute price times quantity as a decimal; negative for returns, null if either is null.

    The result has six decimal places and up to 32 integer digits. Overflow fails the job.
    """
    # Casting double to decimal goes through a string. Integer quantities, the common case, skip it.
    floored = F.floor(quantity)
    decimal_type = "decimal(38,6)"
    is_int = (quantity == floored) & (F.abs(quantity) < 2.0**53)
    return price * F.when(is_int, floored.cast(decimal_type)).otherwise(
        quantity.cast(decimal_type)
    )


def mean_from_total(total: Column, count: Column) -> Column:
    """Divide a decimal total by its count; ``avg`` would round the mean to a few decimal places."""
    return F.try_divide(total.cast("double"), count)


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base`` as a fraction, or null if ``base`` is 0."""
    change = F.try_divide((value - base).cast("double"), base.cast("double"))
    # Adding zero normalizes the -0.0 produced by a negative base to 0.0.
    return change + 0.0


def relative_mean_change(
    total: Column, count: Column, base_total: Column, base_count: Column
) -> Column:
    """Return the relative change between two means; exactly 0 if they are equal as fractions."""
    return relative_change(total * base_count, base_total * count)


def first_nonzero_change(changes: Sequence[Column]) -> Column:
    """Return the first nonzero change, 0 if all are zero, or null if a null is reached first."""
    result = F.lit(0.0)
    for change in reversed(changes):
        result = F.when(change == 0, result).otherwise(change)
    return result


def root_mean_squared(error: Column) -> Column:
    """Aggregate errors into the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))
