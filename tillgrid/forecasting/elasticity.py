"""Estimate the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CATEGORY, ITEM, NET_UNITS
from tillgrid.operators.dimensions import get_categorized_items
from tillgrid.operators.totals import mean_price, aggregate_sales
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline

# Minimum log-price variation; below this, the slope estimate is dominated by noise.
MIN_PRICE_VARIATION = 1e-6


def estimate_category_elasticities(
    sales: DataFrame, items: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Estimate the least-squares slope of log monthly units on log monthly price per category.

    Each observation is an item-month with positive units and price. Values are demeaned per item,
    so the slope reflects price changes rather than the tendency of cheaper items to sell more.
    """
    monthly_sales = aggregate_sales(sales.filter(timeline.in_history()), [ITEM, BLOCK])
    observations = monthly_sales.filter(
        (F.col(NET_UNITS) > 0) & (F.col("price_total") > 0)
    )
    log_price = F.log(mean_price())
    log_units = F.log(NET_UNITS)
    item_stats = observations.groupBy(ITEM).agg(
        F.count("*").alias("points"),
        F.regr_sxy(log_units, log_price).alias("covariation"),
        F.regr_sxx(log_units, log_price).alias("variation"),
    )
    variation = F.sum("variation")
    slope = F.when(
        variation >= MIN_PRICE_VARIATION, F.try_divide(F.sum("covariation"), variation)
    )
    return (
        item_stats.join(get_categorized_items(items), ITEM)
        .groupBy(CATEGORY)
        .agg(
            F.count("*").alias("item_count"),
            F.sum("points").alias("point_count"),
            slope.alias("elasticity"),
        )
    )
