"""Shop, category and item dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import CATEGORY, CITY, ITEM, SHOP, SUB_TYPE, TYPE
from tillgrid.concurrency import map_concurrently
from tillgrid.functions.names import city_of, sub_type_of, type_of
from tillgrid.operators.joins import Lookup, join_lookups


def shop_codes(shops: DataFrame) -> DataFrame:
    """Extract each shop's ``city`` from its name and label-encode it."""
    cities = shops.select(SHOP, city_of(F.col("shop_name")).alias("city"))
    return cities.withColumn(CITY, _label_encode("city"))


def category_codes(categories: DataFrame) -> DataFrame:
    """Extract and label-encode each category's type and subtype. Subtype codes are global."""
    name = F.col("item_category_name")
    parsed = categories.select(
        CATEGORY,
        type_of(name).alias("item_type"),
        sub_type_of(name).alias("item_sub_type"),
    )
    return parsed.withColumns(
        {TYPE: _label_encode("item_type"), SUB_TYPE: _label_encode("item_sub_type")}
    )


def item_codes(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each item's category, type and subtype codes."""
    codes = category_codes(categories).select(CATEGORY, TYPE, SUB_TYPE)
    return (
        Lookup.keep(codes)
        .join_to(items, [CATEGORY])
        .select(ITEM, CATEGORY, TYPE, SUB_TYPE)
    )


def get_categorized_items(items: DataFrame) -> DataFrame:
    """Return the id and category of every item with a non-null category."""
    return items.select(ITEM, CATEGORY).filter(F.col(CATEGORY).isNotNull())


class DimensionLookups:
    """The raw item, category and shop tables, checkpointed and sized once for reuse in joins."""

    def __init__(
        self, items: DataFrame, categories: DataFrame, shops: DataFrame
    ) -> None:
        categories, shops = map_concurrently(
            items.sparkSession, Lookup.keep, [categories, shops]
        )
        self._lookups = {
            ITEM: Lookup.keep(categories.join_to(items, [CATEGORY])),
            SHOP: shops,
        }

    def attach_to(self, sales: DataFrame) -> DataFrame:
        """Left-join the item name, category id, category name and shop name onto ``sales``."""
        dimension_columns = ["item_name", CATEGORY, "item_category_name", "shop_name"]
        return join_lookups(sales, self._lookups).select(
            *sales.columns, *dimension_columns
        )


def _label_encode(column: str) -> Column:
    """Label-encode ``column`` in sorted order.

    Ranking runs in a single task, which is fine because the shop and category tables don't grow
    with sales or items. ``with_label_codes`` gives the same codes for high-cardinality columns.
    """
    rank = F.dense_rank().over(Window.orderBy(F.asc_nulls_last(column)))
    return F.when(F.col(column).isNotNull(), rank - 1)
