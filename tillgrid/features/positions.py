"""Row numbers for the panel's two sort orders, computed from counts without sorting the cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, ITEM, SHOP
from tillgrid.features.panel import Panel
from tillgrid.functions.numbers import null_to_zero
from tillgrid.operators.ordering import with_running_totals


def add_positions(panel: Panel) -> Panel:
    """Number historical cells from 1 in (block, shop, item) and (shop, item, block) order.

    In month order, a cell follows all earlier shop-months and the lower item IDs in its month. In
    pair order, it follows all lower shop IDs, the lower item IDs in every month its shop was open,
    and its pair's earlier cells. Counting these only requires sorting the item list. The counts are
    cumulative across months, so a cell needs one subtraction per run of consecutive open months.
    """
    blocks = range(panel.timeline.months)
    panel = panel.for_blocks(blocks).checkpointed()

    def count_preceding_items(first_block: Column, last_block: Column) -> Column:
        return (
            F.col("_lesser_items")[last_block + 1] - F.col("_lesser_items")[first_block]
        )

    def add_interval_count(acc: Column, interval: Column) -> Column:
        return acc + count_preceding_items(interval["first"], interval["last"])

    month_offset = F.col("_before_shop_month") + count_preceding_items(
        F.col(BLOCK), F.col(BLOCK)
    )
    pair_offset = (
        F.aggregate("_spells", "_before_shop", add_interval_count)
        + panel.presence.earlier_cells()
    )
    shop_selections = {
        name: (name, 0) for name in ("_before_shop_month", "_before_shop", "_spells")
    }
    return (
        panel.with_item_values(_lesser_items(panel.items, blocks))
        .with_shop_history(_compute_shop_offsets(panel, blocks), shop_selections)
        .with_columns(
            {"month_position": month_offset + 1, "pair_position": pair_offset + 1}
        )
    )


def _lesser_items(items: DataFrame, blocks: range) -> DataFrame:
    """For each item, count the active months of lower item IDs before each block and in total."""
    count_exprs = {f"to_{block}": F.count_if(F.col(BLOCK) <= block) for block in blocks}
    active_counts = items.groupBy(ITEM).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    prefix_sums = F.array(
        F.lit(0), *[F.col(f"{name}_through") - F.col(name) for name in count_exprs]
    )
    running_totals = with_running_totals(active_counts, F.col(ITEM), list(count_exprs))
    return running_totals.select(ITEM, prefix_sums.alias("_lesser_items"))


def _compute_shop_offsets(panel: Panel, blocks: range) -> DataFrame:
    """Compute each shop-month's row offset in both sort orders and the intervals the shop was open.

    There is one row per shop and month regardless of item count, so single-partition windows are safe.
    """
    item_counts = panel.items.groupBy(BLOCK).agg(F.count("*").alias("cells"))
    cell_count = F.sum("cells")
    shop_window = Window.partitionBy(SHOP)
    preceding_window = Window.orderBy(BLOCK, SHOP).rowsBetween(
        Window.unboundedPreceding, -1
    )
    shop_months = panel.shop_months().join(item_counts, BLOCK)
    open_blocks = F.sort_array("open_blocks")
    interval_starts = F.filter(
        open_blocks, lambda block: ~F.array_contains("open_blocks", block - 1)
    )
    interval_ends = F.filter(
        open_blocks, lambda block: ~F.array_contains("open_blocks", block + 1)
    )
    return shop_months.withColumn(
        "open_blocks", F.collect_list(BLOCK).over(shop_window)
    ).withColumns(
        {
            "_before_shop_month": null_to_zero(cell_count.over(preceding_window)),
            "_before_shop": cell_count.over(Window.orderBy(SHOP))
            - cell_count.over(shop_window),
            "_spells": F.arrays_zip(
                interval_starts.alias("first"), interval_ends.alias("last")
            ),
        }
    )
