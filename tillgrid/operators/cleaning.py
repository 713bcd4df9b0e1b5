"""Cleaning of daily sales: dates, outliers, duplicate shops and superseded records."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import (
    COUNT,
    DATE_TEXT,
    POSTED_AT,
    PRICE,
    SALE_DATE,
    SALE_ID,
    SHOP,
)
from tillgrid.functions.dates import date_parts, format_day_first, parse_day_first
from tillgrid.operators.quantiles import (
    estimated_quantiles,
    ranked_values,
    value_at_or_above,
)

# Maps each duplicate shop id to its canonical id.
DUPLICATE_SHOPS = {57: 0, 58: 1, 10: 11}

OUTLIER_PROBABILITY = 0.999

Cutoff = Decimal | float | None


@dataclass(frozen=True)
class Cutoffs:
    """The price and count at or above which a sale is an outlier; None if there were no values."""

    price: Cutoff
    count: Cutoff

    def keeps(self) -> Column:
        """Return a filter for sales whose price and count are positive and below their cutoffs."""
        return _is_in_valid_range(PRICE, self.price) & _is_in_valid_range(
            COUNT, self.count
        )


def exact_cutoffs(
    sales: DataFrame, probability: float = OUTLIER_PROBABILITY
) -> Cutoffs:
    """Compute cutoffs that keep exactly the values below the quantiles."""

    def compute_cutoff(df: DataFrame, column: str) -> Cutoff:
        return ranked_values(df, column).agg(value_at_or_above(probability)).first()[0]

    return _compute_sequential_cutoffs(sales, compute_cutoff)


def estimated_cutoffs(
    sales: DataFrame,
    probability: float = OUTLIER_PROBABILITY,
    rank_error: float = 0.0001,
) -> Cutoffs:
    """Estimate cutoffs with a quantile sketch, which avoids shuffling the values."""

    def compute_cutoff(df: DataFrame, column: str) -> Cutoff:
        return df.agg(
            estimated_quantiles(column, [probability], rank_error)[0]
        ).first()[0]

    return _compute_sequential_cutoffs(sales, compute_cutoff)


def trim_outliers(
    sales: DataFrame, probability: float = OUTLIER_PROBABILITY
) -> DataFrame:
    """Drop the sales whose price or count is null, not positive, or at or above its quantile."""
    return sales.filter(exact_cutoffs(sales, probability).keeps())


def merge_shops(
    df: DataFrame, mapping: Mapping[int, int] = DUPLICATE_SHOPS
) -> DataFrame:
    """Remap shop ids using ``mapping``. Transitive mappings (1 -> 2 -> 3) are not followed."""
    replacements = [F.when(F.col(SHOP) == old, new) for old, new in mapping.items()]
    return df.withColumn(SHOP, F.coalesce(*replacements, F.col(SHOP)))


def normalize_date_separators(sales: DataFrame, separators: Iterable[str]) -> DataFrame:
    """Convert day-first dates that use any of ``separators`` to the format all reports expect."""
    text = F.col(DATE_TEXT)
    normalized = [
        format_day_first(parse_day_first(text, separator=sep)) for sep in separators
    ]
    return sales.withColumn(DATE_TEXT, F.coalesce(*normalized, text))


def with_date_parts(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``sale_date``, its parts and labels. Invalid dates yield nulls, or fail if ``strict``."""
    parsed = sales.withColumn(SALE_DATE, parse_day_first(F.col(DATE_TEXT), strict))
    return parsed.withColumns(date_parts(F.col(SALE_DATE)))


def filter_valid_dates(sales: DataFrame) -> DataFrame:
    """Add ``sale_date`` and drop rows without a valid date. Supports streaming input."""
    # Predicate pushdown would inline the expression into the filter and parse each date twice.
    # The explode blocks that pushdown.
    parsed = F.explode(F.array(parse_day_first(F.col(DATE_TEXT))))
    return sales.withColumn(SALE_DATE, parsed).filter(F.col(SALE_DATE).isNotNull())


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return each sale's latest record and when it was first posted. Supports streaming input."""
    record = F.struct(*[name for name in feed.columns if name != SALE_ID])
    sales = feed.groupBy(SALE_ID).agg(
        F.max_by(record, POSTED_AT).alias("latest"),
        F.min(POSTED_AT).alias("first_posted_at"),
    )
    return sales.select(SALE_ID, "latest.*", "first_posted_at")


def _compute_sequential_cutoffs(
    sales: DataFrame, compute_cutoff: Callable[[DataFrame, str], Cutoff]
) -> Cutoffs:
    """Compute the price cutoff on all sales, then the count cutoff on those with a valid price."""
    price_cutoff = compute_cutoff(sales, PRICE)
    return Cutoffs(
        price_cutoff,
        compute_cutoff(sales.filter(_is_in_valid_range(PRICE, price_cutoff)), COUNT),
    )


def _is_in_valid_range(column: str, cutoff: Cutoff) -> Column:
    return (F.col(column) > 0) & (F.col(column) < F.lit(cutoff))
