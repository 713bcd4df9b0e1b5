"""Aggregate daily sales into the two monthly tables that all features are computed from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CELL, ITEM, NET_UNITS, SHOP
from tillgrid.operators.partitioning import repartition_by_keys
from tillgrid.operators.totals import sales_aggregates, aggregate_sales
from tillgrid.workspace import checkpoint, materialize

UNITS_BY_SHOP = "units_by_shop"


def collect_map(key: str | Column, value: str | Column) -> Column:
    """Aggregate a group's rows into a map. Only for low-cardinality keys like shops or months."""
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


@dataclass(frozen=True)
class SalesHistory:
    """Sales aggregated by item-month and by shop-month, for every month with sales.

    ``item_months`` contains price totals and ``units_by_shop``, a map with one entry per shop that
    sold the item. Sales are pre-aggregated per shop, so row size is bounded by the number of
    shops, even for high-volume items. ``shop_months`` contains revenue.
    """

    item_months: DataFrame
    shop_months: DataFrame

    @classmethod
    def of(cls, sales_df: DataFrame) -> SalesHistory:
        """Build a lazy, single-use view that reads only the sales columns the query needs."""
        return cls(
            _aggregate_by_item_month(aggregate_sales(sales_df, CELL)),
            _aggregate_shop_revenue(sales_df),
        )

    @classmethod
    def of_revenue(cls, sales_df: DataFrame) -> SalesHistory:
        """Build a lazy view for revenue and recency. Its two tables read different columns."""
        return cls(
            sales_df.select(ITEM, BLOCK).distinct(), _aggregate_shop_revenue(sales_df)
        )

    @classmethod
    def of_prices(cls, sales_df: DataFrame) -> SalesHistory:
        """Aggregate only prices, for price trends and recency, in one scan with no cell shuffle."""
        totals_df = sales_df.groupingSets([[ITEM, BLOCK], [SHOP, BLOCK]], *CELL).agg(
            *sales_aggregates()
        )
        totals_df = checkpoint(totals_df.select(*CELL, "price_total", "priced_rows"))
        shop_months_df = totals_df.filter(F.isnull(ITEM)).select(SHOP, BLOCK)
        return cls(totals_df.filter(F.isnull(SHOP)).drop(SHOP), shop_months_df)

    @classmethod
    def of_counts(cls, sales_df: DataFrame) -> SalesHistory:
        """Aggregate only unit counts in one scan. Supports the target and its means, not trends."""
        return cls.of_units(aggregate_sales(sales_df, CELL))

    @classmethod
    def of_units(cls, units_df: DataFrame, by_item: bool = False) -> SalesHistory:
        """Build a history without prices or revenue in one pass over per-cell ``net_units``.

        Set ``by_item`` to skip repartitioning when ``units_df`` is already partitioned by item.
        """
        units_df = units_df if by_item else repartition_by_keys(units_df, ITEM)
        units_by_shop = collect_map(SHOP, NET_UNITS).alias(UNITS_BY_SHOP)
        item_months_df = checkpoint(units_df.groupBy(ITEM, BLOCK).agg(units_by_shop))
        shop_months_df = item_months_df.select(
            F.explode(F.map_keys(UNITS_BY_SHOP)).alias(SHOP), BLOCK
        )
        return cls(item_months_df, shop_months_df.distinct())

    @classmethod
    def summarize(cls, sales_df: DataFrame) -> SalesHistory:
        """Scan the sales once and materialize the summary in the shared folder for reuse."""
        summary_df = materialize(
            _aggregate_by_item_month(aggregate_sales(sales_df, CELL), "revenue"),
            "history",
        )
        revenue_by_shop = F.arrays_zip(F.map_keys(UNITS_BY_SHOP), "revenue")
        revenue_df = summary_df.select(
            BLOCK, F.inline(revenue_by_shop).alias(SHOP, "revenue")
        )
        shop_months_df = revenue_df.groupBy(SHOP, BLOCK).agg(
            F.sum("revenue").alias("revenue")
        )
        return cls(summary_df.drop("revenue"), checkpoint(shop_months_df))


def _aggregate_shop_revenue(sales_df: DataFrame) -> DataFrame:
    return aggregate_sales(sales_df, [SHOP, BLOCK]).select(SHOP, BLOCK, "revenue")


def _aggregate_by_item_month(cell_totals_df: DataFrame, *array_cols: str) -> DataFrame:
    """Aggregate (month, shop, item) totals into one row per item and month.

    Each column in ``array_cols`` becomes an array, ordered like the keys of ``units_by_shop``.
    """
    shop_totals = F.collect_list(F.struct(SHOP, NET_UNITS, *array_cols))
    return (
        repartition_by_keys(cell_totals_df, ITEM)
        .groupBy(ITEM, BLOCK)
        .agg(
            F.sum("price_total").alias("price_total"),
            F.sum("priced_rows").alias("priced_rows"),
            F.map_from_arrays(shop_totals[SHOP], shop_totals[NET_UNITS]).alias(
                UNITS_BY_SHOP
            ),
            *[shop_totals[name].alias(name) for name in array_cols],
        )
    )
