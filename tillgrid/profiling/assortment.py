"""Reports on the product assortment and how it changes from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CATEGORY, CELL, COUNT, ITEM, NET_UNITS, PAIR, SHOP
from tillgrid.functions.numbers import TARGET_RANGE, clip, net_sum
from tillgrid.operators.joins import join_lookup
from tillgrid.operators.ordering import with_running_totals
from tillgrid.operators.partitioning import repartition_by_size
from tillgrid.operators.reshape import union_all
from tillgrid.operators.totals import aggregate_sales
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint

# 2**15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15


def assortment_growth(
    sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count active, new and cumulative items and shops for every month of the history."""
    history = sales.filter(timeline.in_history())
    months = sales.sparkSession.range(timeline.months).select(
        F.col("id").cast("int").alias(BLOCK)
    )
    count_cols = ["active_items", "active_shops", "new_items", "new_shops"]
    running_window = Window.orderBy(BLOCK)
    return (
        union_all(
            [
                months,
                _monthly_activity(history, ITEM, "items"),
                _monthly_activity(history, SHOP, "shops"),
            ]
        )
        .groupBy(BLOCK)
        .agg(*[net_sum(name).alias(name) for name in count_cols])
        .withColumn("cumulative_items", F.sum("new_items").over(running_window))
        .withColumn("cumulative_shops", F.sum("new_shops").over(running_window))
    )


def estimated_assortment_growth(
    sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Estimate active and cumulative items and pairs, and panel size, for each month with sales.

    One pass builds a HyperLogLog sketch per month; merging sketches gives the cumulative counts.
    """
    monthly_sketches = (
        sales.filter(timeline.in_history())
        .groupBy(BLOCK)
        .agg(
            F.size(F.collect_set(SHOP)).cast("bigint").alias("active_shops"),
            F.hll_sketch_agg(ITEM, SKETCH_BITS).alias("items"),
            F.hll_sketch_agg(F.xxhash64(*PAIR), SKETCH_BITS).alias("pairs"),
        )
    )
    running_window = Window.orderBy(BLOCK)
    return monthly_sketches.select(
        BLOCK,
        "active_shops",
        _estimate_cardinality(F.col("items")).alias("active_items"),
        _estimate_cardinality(F.col("pairs")).alias("active_pairs"),
        _estimate_cardinality(F.hll_union_agg("items").over(running_window)).alias(
            "cumulative_items"
        ),
        _estimate_cardinality(F.hll_union_agg("pairs").over(running_window)).alias(
            "cumulative_pairs"
        ),
    ).withColumn("panel_cells", F.col("active_shops") * F.col("active_items"))


def density(sales: DataFrame, timeline: Timeline = DEFAULT_TIMELINE) -> DataFrame:
    """Count the dense panel's zero-filled and clipped cells per month, without building it."""
    units, (lower_bound, upper_bound) = F.col(NET_UNITS), TARGET_RANGE
    shop_count = F.count_distinct(SHOP)
    item_count = F.count_distinct(ITEM)
    cell_count = shop_count * item_count
    return (
        aggregate_sales(
            repartition_by_size(sales.filter(timeline.in_history()), ITEM, BLOCK), CELL
        )
        .groupBy(BLOCK)
        .agg(
            shop_count.alias("shop_count"),
            item_count.alias("item_count"),
            cell_count.alias("cell_count"),
            (cell_count - F.count("*")).alias("filled_cells"),
            (cell_count - F.count_if(clip(units) != 0)).alias("zero_cells"),
            F.count_if(units < lower_bound).alias("clipped_low"),
            F.count_if(units > upper_bound).alias("clipped_high"),
            F.sum(units).alias(NET_UNITS),
            (F.sum(clip(units)) / cell_count).alias("mean_target"),
        )
    )


def best_sellers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` items by sales row count, with the month's total row count.

    The counts are exact. Each task partially aggregates before the shuffle and keeps only its local
    top N after it, so hot items and high-volume months do not cause skew.
    """
    item_counts = sales.groupBy(BLOCK, ITEM).agg(F.count("*").alias("sale_rows"))
    monthly_totals = item_counts.groupBy(BLOCK).agg(
        F.sum("sale_rows").alias("block_rows")
    )
    rank = F.row_number().over(
        Window.partitionBy(BLOCK).orderBy(F.desc("sale_rows"), ITEM)
    )
    top_items = item_counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    return top_items.join(monthly_totals, BLOCK).select(
        BLOCK, ITEM, "block_rows", "sale_rows"
    )


def rank_items_in_category(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Return each sold item's units, category total and category rank. Ties share a rank."""
    item_units = sales.groupBy(ITEM).agg(net_sum(COUNT).alias("item_units"))
    sold_items = checkpoint(item_units.join(items.select(ITEM, CATEGORY), ITEM, "left"))
    categorized = sold_items.filter(F.col(CATEGORY).isNotNull())
    totals = categorized.groupBy(CATEGORY).agg(
        F.sum("item_units").alias("category_units")
    )

    # Rank distinct totals by a running count to avoid processing a large category in one task.
    tie_counts = categorized.groupBy(CATEGORY, "item_units").agg(
        F.count("*").alias("tied")
    )
    running_counts = with_running_totals(
        tie_counts, F.desc("item_units"), ["tied"], [CATEGORY]
    )
    rank = (F.col("tied_through") - F.col("tied") + 1).alias("category_rank")
    ranks = running_counts.join(totals, CATEGORY).select(
        CATEGORY, "item_units", "category_units", rank
    )
    ranked = join_lookup(sold_items, checkpoint(ranks), [CATEGORY, "item_units"])
    return ranked.select(ITEM, *ranks.columns)


def _monthly_activity(history: DataFrame, key: str, suffix: str) -> DataFrame:
    """Return one row per active month of each item or shop, flagging its first month."""
    is_first_month = F.col(BLOCK) == F.min(BLOCK).over(Window.partitionBy(key))
    active_months = history.select(key, BLOCK).distinct()
    return active_months.select(
        BLOCK,
        F.lit(1).alias(f"active_{suffix}"),
        is_first_month.cast("int").alias(f"new_{suffix}"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    The self-union forces an estimate from the registers alone, making it independent of row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
