"""Shapes, value counts and cardinalities of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import CATEGORY, ITEM, PRICE, SHOP
from tillgrid.functions.names import city_of, sub_type_of, type_of
from tillgrid.operators.reshape import union_with_source


def shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""

    def get_shape(df: DataFrame) -> DataFrame:
        column_count = F.lit(len(df.columns))
        return df.agg(
            F.count("*").alias("row_count"), column_count.alias("column_count")
        )

    return union_with_source(
        {name: get_shape(df) for name, df in tables.items()}, "table_name"
    )


def dimension_value_counts(shops: DataFrame, categories: DataFrame) -> DataFrame:
    """Count rows per shop name, city, category name, type and subtype, including nulls."""
    shop = F.col("shop_name")
    category = F.col("item_category_name")
    shop_attrs = {"shop_name": shop, "city": city_of(shop)}
    category_attrs = {
        "item_category_name": category,
        "item_type": type_of(category),
        "item_sub_type": sub_type_of(category),
    }
    values = _unpivot_attributes(shops, shop_attrs).union(
        _unpivot_attributes(categories, category_attrs)
    )
    return values.groupBy("attribute", "value_text").agg(
        F.count("*").alias("row_count")
    )


def cardinalities(sales: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Count distinct shops, items, prices and categories in ``sales``, and cities in ``shops``.

    Counts are exact and treat null as a distinct value.
    """
    sold_items = sales.select(ITEM).distinct()
    column_dfs = {
        SHOP: sales.select(SHOP),
        ITEM: sold_items,
        PRICE: sales.select(PRICE),
        CATEGORY: sold_items.join(items, ITEM, "left").select(CATEGORY),
        "city": shops.select(city_of(F.col("shop_name"))),
    }
    return union_with_source(
        {name: _cardinality(df) for name, df in column_dfs.items()}, "attribute"
    )


def _unpivot_attributes(df: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    wide_df = df.withColumns(dict(attributes))
    return wide_df.unpivot([], list(attributes), "attribute", "value_text")


def _cardinality(column_df: DataFrame) -> DataFrame:
    values = column_df.toDF("value").distinct()
    has_null = F.count("*") > F.count("value")
    return values.agg(F.count("*").alias("distinct_count"), has_null.alias("has_null"))
