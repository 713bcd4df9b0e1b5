"""Robust base prices per item, computed by trimming IQR outliers until convergence.

Sales are first aggregated to a count per item and distinct price. Items with few distinct prices
run all iterations on an array in a single row. The rare high-cardinality items use distributed
iterations, which give the same result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import ITEM, PRICE
from tillgrid.functions.numbers import mean_from_total
from tillgrid.operators.joins import Lookup, join_lookup
from tillgrid.operators.partitioning import repartition_by_keys
from tillgrid.operators.quantiles import fences, quantile, rank_counts
from tillgrid.operators.reshape import union_all
from tillgrid.workspace import checkpoint

MAX_PRICES_IN_ONE_ROW = 10_000


def base_prices(
    sales: DataFrame, max_prices_in_row: int = MAX_PRICES_IN_ONE_ROW
) -> DataFrame:
    """Trim outliers from each item's positive prices and summarize the remaining prices.

    Also reports the row counts before and after, and the number of iterations that removed prices.
    Each iteration drops prices outside the Tukey fences of those remaining, using exact arithmetic.
    """
    counts = checkpoint(
        sales.filter(F.col(PRICE) > 0)
        .groupBy(ITEM, F.col(PRICE).alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    cardinalities = counts.groupBy(ITEM).count()
    high_cardinality_items = checkpoint(
        cardinalities.filter(F.col("count") > max_prices_in_row).select(ITEM)
    )
    if high_cardinality_items.isEmpty():
        inliers = _trim_within_rows(counts)
    else:
        lookup = Lookup.measure(high_cardinality_items)
        low_cardinality, high_cardinality = (
            lookup.join_to(counts, [ITEM], how) for how in ("anti", "semi")
        )
        inliers = _trim_within_rows(low_cardinality).unionByName(
            _trim_across_rows(high_cardinality)
        )
    return inliers.groupBy(ITEM).agg(
        F.max("priced_rows").alias("priced_rows"),
        F.sum("rows").alias("kept_rows"),
        F.max("trim_rounds").alias("trim_rounds"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        mean_from_total(F.sum(F.col("value") * F.col("rows")), F.sum("rows")).alias(
            "mean_price"
        ),
    )


def _trim_within_rows(counts: DataFrame) -> DataFrame:
    """Trim outliers from the price counts by folding over each item's sorted price array."""
    cumulative_count = F.sum("rows").over(Window.partitionBy(ITEM).orderBy("value"))
    price_arrays = (
        repartition_by_keys(counts, ITEM)
        .withColumn("rows_through", cumulative_count)
        .groupBy(ITEM)
        .agg(
            F.sum("rows").alias("priced_rows"),
            F.sort_array(
                F.collect_list(F.struct("value", "rows", "rows_through"))
            ).alias("prices"),
        )
    )

    def make_state(prices: Column, iterations: Column, converged: Column) -> Column:
        return F.struct(
            prices.alias("prices"),
            iterations.alias("passes"),
            converged.alias("settled"),
        )

    def trim_once(state: Column, _: Column) -> Column:
        inliers = _filter_within_fences(state.prices)
        next_state = make_state(
            inliers, state.passes + 1, F.size(inliers) == F.size(state.prices)
        )
        return F.when(state.settled, state).otherwise(next_state)

    # Every iteration but the last removes a price, so one fold step per price is always enough.
    final_state = F.aggregate(
        "prices", make_state(F.col("prices"), F.lit(0), F.lit(False)), trim_once
    )
    return (
        price_arrays.withColumn("end", final_state)
        .withColumn("trim_rounds", F.col("end.passes") - 1)
        .select(ITEM, "priced_rows", "trim_rounds", F.inline_outer("end.prices"))
        .drop("rows_through")
    )


def _filter_within_fences(prices: Column) -> Column:
    """Apply the IQR filter once to a sorted, contiguous slice of an item's price counts."""
    first_rank = prices[0].rows_through - prices[0].rows
    rank_span = F.element_at(prices, -1).rows_through - 1 - first_rank

    def get_value_at_rank(rank: Column) -> Column:
        return F.filter(prices, lambda price: price.rows_through > rank)[0].value

    def interpolate_quartile(rank_offset_x4: Column) -> Column:
        ranks = [
            first_rank + F.shiftright(rank_offset_x4 + round_up, 2)
            for round_up in (0, 3)
        ]
        fraction = (rank_offset_x4 % 4 / 4).cast("decimal(3,2)")
        endpoints = F.transform(F.array(*ranks), get_value_at_rank)
        return _evaluate_once(
            endpoints, lambda pair: pair[0] + (pair[1] - pair[0]) * fraction
        )

    def drop_outliers(bounds: Column) -> Column:
        return F.filter(
            prices, lambda p: p.value.between(bounds.low_fence, bounds.high_fence)
        )

    quartiles = F.transform(F.array(rank_span, rank_span * 3), interpolate_quartile)
    return _evaluate_once(
        _evaluate_once(quartiles, lambda q: F.struct(*fences(q[0], q[1]))),
        drop_outliers,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` at every reference in a fold."""
    return F.transform(F.array(value), func)[0]


def _trim_across_rows(counts: DataFrame) -> DataFrame:
    """Trim outliers from the price counts, distributing each item's prices across tasks."""
    totals = checkpoint(counts.groupBy(ITEM).agg(F.sum("rows").alias("priced_rows")))
    results = []
    for iteration in itertools.count():
        ranked = rank_counts(counts, ITEM)
        low, high = fences(quantile(0.25), quantile(0.75))
        has_outliers = ((F.min("value") < low) | (F.max("value") > high)).alias("trims")
        bounds = checkpoint(ranked.groupBy(ITEM).agg(low, high, has_outliers))
        joined = checkpoint(join_lookup(counts, bounds, [ITEM], "inner"))
        converged = joined.filter(~F.col("trims")).select(*counts.columns)
        results.append(converged.withColumn("trim_rounds", F.lit(iteration)))
        if bounds.filter("trims").isEmpty():
            break
        is_inlier = F.col("value").between(F.col("low_fence"), F.col("high_fence"))
        counts = joined.filter(F.col("trims") & is_inlier).select(*counts.columns)
    return join_lookup(union_all(results), totals, [ITEM], "inner")
