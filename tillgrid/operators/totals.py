"""Aggregation of daily sales by arbitrary grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import COUNT, NET_UNITS, PRICE
from tillgrid.functions.numbers import line_revenue, mean_from_total, net_sum


def aggregate_sales(sales: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Compute net units, row count, price sum, non-null price count and revenue by ``keys``.

    Duplicates are included, returns are subtracted and nulls are ignored. All metrics are additive,
    and Spark prunes any that a query does not use.
    """
    return sales.groupBy(*keys).agg(*sales_aggregates())


def sales_aggregates() -> tuple[Column, ...]:
    """Return the aggregate expressions used by ``aggregate_sales``."""
    return (
        net_sum(COUNT).alias(NET_UNITS),
        F.count("*").alias("sale_rows"),
        F.sum(PRICE).alias("price_total"),
        F.count(PRICE).alias("priced_rows"),
        net_sum(line_revenue(F.col(PRICE), F.col(COUNT))).alias("revenue"),
    )


def mean_price() -> Column:
    """Return an aggregated row's mean price, not weighted by units; null if no sale had a price."""
    return mean_from_total(F.col("price_total"), F.col("priced_rows"))
