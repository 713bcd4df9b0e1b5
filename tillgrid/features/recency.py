"""Recency features: months since a pair was last seen, and the age of the pair and the item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, ITEM, SHOP
from tillgrid.features.history import UNITS_BY_SHOP, collect_map
from tillgrid.features.panel import Panel

LAST_BLOCK = "item_shop_last_sale_date"
SINCE_LAST = "mnths_since_last"
PAIR_AGE = "item_shop_mnths_since_first"
ITEM_AGE = "item_mnths_since_first"


def add_recency(panel: Panel) -> Panel:
    """Add recency features based on presence in the panel, regardless of sales.

    For a pair's first cell, the last block and the months since it are null, and the pair age is 0.
    """
    presence = panel.presence
    return panel.with_columns(
        _recency_columns(
            presence.since_last_cell(),
            presence.since_first_cell(),
            presence.since_item_launch(),
        )
    )


def add_sale_recency(panel: Panel) -> Panel:
    """Add recency features based on earlier cells with a positive target; null if none exist."""
    sales = panel.items.select(
        ITEM, BLOCK, F.explode(UNITS_BY_SHOP).alias(SHOP, "units")
    )
    # An item's row holds at most one entry per shop and month.
    pairs = (
        sales.filter("units > 0")
        .groupBy(ITEM, SHOP)
        .agg(F.collect_list(BLOCK).alias("months"))
    )
    items = pairs.groupBy(ITEM).agg(
        collect_map(SHOP, "months").alias("_sold"),
        F.min(F.array_min("months")).alias("_first_sold"),
    )
    block = F.col(BLOCK)
    sale_months = F.col("_sold")[F.col(SHOP)]
    last_sale_month = F.array_max(F.filter(sale_months, lambda month: month < block))

    def months_since(month: Column) -> Column:
        return F.when(month < block, block - month)

    ages = (
        months_since(last_sale_month),
        months_since(F.array_min(sale_months)),
        months_since(F.col("_first_sold")),
    )
    return panel.with_item_values(items).with_columns(_recency_columns(*ages))


def _recency_columns(
    since_last: Column, pair_age: Column, item_age: Column
) -> dict[str, Column]:
    return {
        LAST_BLOCK: F.col(BLOCK) - since_last,
        SINCE_LAST: since_last,
        PAIR_AGE: pair_age,
        ITEM_AGE: item_age,
    }
