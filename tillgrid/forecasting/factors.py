"""Decompose demand into multiplicative item, shop and month factors.

Simple group means confound the three in an unbalanced panel: an item sold only in December looks
popular. Instead, each set of factors is fitted in turn with the other two held fixed.

A month's cells are the cross product of its shops and items, so a sum over cells factorizes into a
sum over shops times a sum over items. Each iteration therefore reads one row per item and per shop
instead of scanning the cells, and passes only one value per month between steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CELL, ITEM, NET_UNITS, SHOP
from tillgrid.concurrency import map_concurrently
from tillgrid.functions.numbers import clip, null_to_zero
from tillgrid.operators.reshape import union_with_source
from tillgrid.operators.totals import aggregate_sales
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint


def fit_demand_factors(
    sales: DataFrame, num_iterations: int = 10, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Fit the demand factors and return one row per item, shop and block in the panel.

    Factors start at 1. Each iteration updates items, then shops, then blocks. A factor is set to
    sum(target) / sum(product of the other two factors) over its cells, or 0 if the divisor is 0.
    """
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    totals = aggregate_sales(sales.filter(timeline.in_history()), CELL)
    cell_units = checkpoint(totals.select(*CELL, clip(F.col(NET_UNITS)).alias("units")))
    items, shops, blocks = map_concurrently(
        sales.sparkSession,
        lambda key: checkpoint(_aggregate_factor_levels(cell_units, key)),
        [ITEM, SHOP, BLOCK],
    )
    block_units = _sum_by_month(blocks, F.col("units"), timeline)

    block_factors = np.ones(timeline.months)
    shop_sums = _sum_by_month(shops, F.lit(1.0), timeline)
    for _ in range(num_iterations):
        item_factor = _estimate_factor(block_factors * shop_sums)
        item_sums = _sum_by_month(items, item_factor, timeline)
        shop_factor = _estimate_factor(block_factors * item_sums)
        shop_sums = _sum_by_month(shops, shop_factor, timeline)
        denoms = item_sums * shop_sums
        block_factors = np.divide(
            block_units, denoms, out=np.zeros_like(denoms), where=denoms != 0
        )

    factors = {
        "item": items.withColumn("factor", item_factor),
        "shop": shops.withColumn("factor", shop_factor),
        "block": blocks.withColumn("factor", _estimate_factor(denoms)),
    }
    return union_with_source(factors, "factor_kind").select(
        "factor_kind", "member_id", "factor"
    )


def _aggregate_factor_levels(cell_units: DataFrame, key: str) -> DataFrame:
    """Sum the target and collect the active months for each item, shop or block."""
    return cell_units.groupBy(F.col(key).cast("bigint").alias("member_id")).agg(
        F.sum("units").alias("units"),
        F.sort_array(F.collect_set(BLOCK)).alias("blocks"),
    )


def _estimate_factor(monthly_denoms: np.ndarray) -> Column:
    """Estimate a level's factor from the monthly summed products of the other two factors."""
    denoms = F.lit(monthly_denoms)
    total_denom = F.aggregate(
        "blocks", F.lit(0.0), lambda acc, block: acc + denoms[block]
    )
    return null_to_zero(F.try_divide("units", total_denom))


def _sum_by_month(levels: DataFrame, value: Column, timeline: Timeline) -> np.ndarray:
    """Sum ``value`` over the factor levels that are active in each month."""
    exploded = levels.withColumn("value", value).select(
        F.explode("blocks").alias(BLOCK), "value"
    )
    sums = dict(exploded.groupBy(BLOCK).agg(F.sum("value")).collect())
    return np.array([sums.get(block, 0.0) for block in range(timeline.months)])
