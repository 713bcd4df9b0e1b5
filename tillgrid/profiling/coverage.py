"""Reports on how well the sales history covers the shop-item pairs to forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, ITEM, PAIR, SHOP
from tillgrid.functions.numbers import net_sum, null_to_zero
from tillgrid.operators.joins import join_lookup
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint


def key_coverage(test_pairs: DataFrame, sales: DataFrame, key: str) -> DataFrame:
    """Count test and sales rows per test item or shop, and flag and count keys with no sales."""
    test_counts = test_pairs.groupBy(key).agg(F.count("*").alias("test_rows"))
    sale_counts = sales.groupBy(key).agg(F.count("*").alias("sale_rows"))
    coverage = checkpoint(
        test_counts.join(sale_counts, key, "left").withColumns(
            {
                "sale_rows": null_to_zero("sale_rows"),
                "unseen": F.col("sale_rows").isNull(),
            }
        )
    )
    totals = F.struct(
        F.count_if("unseen").alias("unseen_total"), F.count("*").alias("test_total")
    )
    with_totals = coverage.withColumn("totals", coverage.agg(totals).scalar())
    return with_totals.select(*coverage.columns, "totals.*")


def grid_figures(pairs: DataFrame) -> DataFrame:
    """Report in one row whether ``pairs`` is a full shop-item cross product without duplicates."""
    pair_counts = pairs.groupBy(*PAIR).count()
    summary = pair_counts.agg(
        F.count_distinct(SHOP).alias("shop_count"),
        F.count_distinct(ITEM).alias("item_count"),
        net_sum("count").alias("row_count"),
        F.count("*").alias("pair_count"),
    )
    missing_count = F.col("shop_count") * F.col("item_count") - F.col("pair_count")
    is_full_grid = (missing_count == 0) & (F.col("row_count") == F.col("pair_count"))
    return summary.withColumns(
        {"missing_pairs": missing_count, "is_full_grid": is_full_grid}
    )


def with_history_segment(
    test_pairs: DataFrame, sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Segment pairs by available history and add the last sales month of each pair and its item."""
    history = sales.filter(timeline.in_history())
    pairs = checkpoint(
        history.groupBy(*PAIR).agg(F.max(BLOCK).alias("pair_last_block"))
    )
    items = pairs.groupBy(ITEM).agg(F.max("pair_last_block").alias("item_last_block"))
    shops = checkpoint(
        pairs.groupBy(SHOP).agg(F.max("pair_last_block").alias("shop_last_block"))
    )

    is_known_item = F.isnotnull("item_last_block")
    is_known_shop = F.isnotnull("shop_last_block")
    segment = (
        F.when(F.isnotnull("pair_last_block"), "known_pair")
        .when(is_known_shop & is_known_item, "new_pair")
        .when(is_known_shop, "new_item")
        .when(is_known_item, "new_shop")
        .otherwise("new_both")
    )
    return (
        join_lookup(test_pairs, shops, [SHOP])
        .join(pairs, list(PAIR), "left")
        .join(items, ITEM, "left")
        .select(
            *test_pairs.columns,
            segment.alias("segment"),
            "pair_last_block",
            "item_last_block",
        )
    )
