"""Distribution statistics for numeric columns. Nulls are excluded from all statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CATEGORY, COUNT, ITEM, PRICE
from tillgrid.concurrency import map_concurrently
from tillgrid.functions.numbers import net_sum
from tillgrid.operators.dimensions import get_categorized_items
from tillgrid.operators.joins import join_lookup
from tillgrid.operators.quantiles import (
    QUARTILES,
    estimated_quantiles,
    fences,
    quantile,
    ranked_values,
)
from tillgrid.operators.reshape import union_with_source
from tillgrid.workspace import checkpoint

AMOUNT_COLUMNS = (PRICE, COUNT)
REPORTED_PROBABILITIES = (0.25, 0.5, 0.75, 0.999)


class Distributions:
    """Exact statistics for selected columns. The input is scanned once per column."""

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        ranked = map_concurrently(
            df.sparkSession,
            lambda column: checkpoint(ranked_values(df, column)),
            columns,
        )
        self._ranked = dict(zip(columns, ranked))

    def quantiles(
        self,
        columns: Sequence[str],
        probabilities: Sequence[float] = REPORTED_PROBABILITIES,
    ) -> DataFrame:
        """Return exact quantiles, one row per column and probability."""
        values = F.array(*[quantile(p).cast("double") for p in probabilities]).alias(
            "values"
        )
        stats = self._per_column(columns, lambda ranked: ranked.agg(values))
        return stats.select("column_name", _explode_quantiles(probabilities))

    def box_plots(self, columns: Sequence[str]) -> DataFrame:
        """Return the quartiles, whiskers and outlier counts for each column."""
        return self._per_column(columns, _box_plot_stats)

    def summary(self, columns: Sequence[str]) -> DataFrame:
        """Return each column's count, mean, sample standard deviation, min, max and quartiles."""
        return self._per_column(columns, _summary_stats)

    def _per_column(
        self, columns: Sequence[str], stats_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return union_with_source(
            {column: stats_fn(self._ranked[column]) for column in columns},
            "column_name",
        )


def estimated_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = REPORTED_PROBABILITIES,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Return approximate quantiles, one row per column and probability.

    Runs in a single pass and shuffles only the quantile sketches.
    """

    def build_column_stats(column: str) -> Column:
        values = estimated_quantiles(column, probabilities, rank_error).cast(
            "array<double>"
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("value_count"),
            values.alias("values"),
        )

    return (
        df.agg(F.array(*map(build_column_stats, columns)).alias("figures"))
        .select(F.inline("figures"))
        .select("column_name", "value_count", _explode_quantiles(probabilities))
        .select("column_name", "probability", "value_count", "quantile_value")
    )


def estimated_price_quartiles(
    sales: DataFrame, items: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Return approximate sale price quartiles per month and category."""
    priced_sales = join_lookup(
        sales.filter(F.isnotnull(PRICE)), get_categorized_items(items), [ITEM], "inner"
    )
    estimates = estimated_quantiles(PRICE, list(QUARTILES.values()), rank_error)
    return priced_sales.groupBy(BLOCK, CATEGORY).agg(
        F.count("*").alias("value_count"),
        *[estimates[i].cast("double").alias(name) for i, name in enumerate(QUARTILES)],
    )


def _explode_quantiles(probabilities: Sequence[float]) -> Column:
    """Explode the ``values`` array into one row per probability."""
    decimal_probs = [Decimal(str(probability)) for probability in probabilities]
    scale = max(-probability.as_tuple().exponent for probability in decimal_probs)
    labels = (
        F.lit(decimal_probs)
        .cast(f"array<decimal({scale + 1},{scale})>")
        .alias("probability")
    )
    return F.inline(
        F.arrays_zip(labels, F.coalesce("values", F.array()).alias("quantile_value"))
    )


def _quartiles() -> list[Column]:
    return [quantile(p).cast("double").alias(name) for name, p in QUARTILES.items()]


def _box_plot_stats(ranked: DataFrame) -> DataFrame:
    limits = ranked.agg(F.struct(*fences(quantile(0.25), quantile(0.75)))).scalar()
    value, frequency = F.col("value"), F.col("rows")
    low = F.col("limits.low_fence")
    high = F.col("limits.high_fence")
    inlier_value = F.when(value.between(low, high), value.cast("double"))
    return ranked.withColumn("limits", limits).agg(
        *_quartiles(),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        net_sum(F.when(value < low, frequency)).alias("outliers_low"),
        net_sum(F.when(value > high, frequency)).alias("outliers_high"),
    )


def _summary_stats(ranked: DataFrame) -> DataFrame:
    # Centre on the median for numerical stability: squaring large ids would lose a small variance.
    centred = ranked.withColumn(
        "centre", ranked.agg(quantile(0.5).cast("double")).scalar()
    )
    frequency = F.col("rows")
    offset = F.col("value") - F.col("centre")
    n = F.sum(frequency)
    offset_sum = F.sum(frequency * offset)
    variance = F.try_divide(
        F.sum(frequency * offset * offset) - offset_sum * offset_sum / n, n - 1
    )
    return centred.agg(
        net_sum(frequency).alias("value_count"),
        (F.max("centre") + offset_sum / n).alias("mean_value"),
        F.sqrt(variance).alias("std_value"),
        F.min("value").cast("double").alias("min_value"),
        *_quartiles(),
        F.max("value").cast("double").alias("max_value"),
    )
