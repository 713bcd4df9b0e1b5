"""Incremental merge of late-arriving and corrected sales into a stored training panel.

A clipped target can't be corrected by applying a delta, so the store also keeps the unclipped units
of the original sales and a log of all postings. A merge rebuilds only the affected months from
those two tables, which makes it idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.columns import (
    BLOCK,
    CELL,
    COUNT,
    NET_UNITS,
    POSTED_AT,
    SALE_ID,
    SHOP,
    TARGET,
)
from tillgrid.concurrency import map_concurrently
from tillgrid.features.history import UNITS_BY_SHOP, SalesHistory
from tillgrid.features.panel import Panel
from tillgrid.functions.numbers import net_sum, null_to_zero
from tillgrid.operators.cleaning import get_latest_versions
from tillgrid.operators.totals import aggregate_sales
from tillgrid.sources.stored import MonthlyTable
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint

# Merged months also store each cell's target from before their latest merge.
_PREVIOUS_COUNT = "previous_cnt"


class PanelStore:
    """A directory holding the training panel, partitioned by month, and its source data."""

    def __init__(
        self, spark: SparkSession, store_dir: str, timeline: Timeline = DEFAULT_TIMELINE
    ) -> None:
        self._spark = spark
        self._timeline = timeline
        self._panel = MonthlyTable(spark, f"{store_dir}/panel")
        self._booked_units = MonthlyTable(spark, f"{store_dir}/booked_units")
        self._postings_path = f"{store_dir}/postings"

    def create(self, sales: DataFrame) -> None:
        """Build the panel from daily sales and write it to the store."""
        totals = aggregate_sales(sales.filter(self._timeline.in_history()), CELL)
        units = checkpoint(totals.select(*CELL, NET_UNITS))
        outputs = {
            self._panel: Panel.of(
                SalesHistory.of_units(units), timeline=self._timeline
            ).cells(),
            self._booked_units: units.hint("rebalance", BLOCK),
        }
        last_block = self._timeline.valid_block
        map_concurrently(
            self._spark, lambda table: table.create(outputs[table], last_block), outputs
        )

    def merge(self, feed: DataFrame) -> DataFrame:
        """Apply the latest version of every posted sale and report how each cell changed.

        Return the stored panel with ``previous_cnt`` and ``change_kind``.
        """
        postings = self._record(feed)
        blocks = self._touched_blocks(postings, feed)
        is_affected = F.col(BLOCK).isin(blocks)
        if blocks:
            late_units = get_latest_versions(postings).select(
                *CELL, F.col(COUNT).alias(NET_UNITS)
            )
            combined = (
                self._booked_units.read().unionByName(late_units).filter(is_affected)
            )
            units = combined.groupBy(*CELL).agg(net_sum(NET_UNITS).alias(NET_UNITS))
            rebuilt_panel = Panel.of(
                SalesHistory.of_units(units), timeline=self._timeline
            )
            old_panel = Panel.from_cells(
                self.panel().filter(is_affected), self._timeline
            )
            self._panel.replace(
                _with_previous_targets(rebuilt_panel, old_panel).cells(), blocks
            )

        unaffected = (
            self.panel().filter(~is_affected).withColumn(_PREVIOUS_COUNT, F.col(TARGET))
        )
        merged = (
            unaffected.unionByName(self._panel.read(blocks)) if blocks else unaffected
        )
        return _with_change_kind(merged)

    def panel(self) -> DataFrame:
        """Read the stored panel."""
        return self._panel.read().select(*CELL, TARGET)

    def _record(self, feed: DataFrame) -> DataFrame:
        """Append the feed to the postings log and return the full log. Duplicates are harmless."""
        postings = feed.select(SALE_ID, POSTED_AT, *CELL, COUNT)
        postings.write.mode("append").parquet(self._postings_path)
        return self._spark.read.schema(postings.schema).parquet(self._postings_path)

    def _touched_blocks(self, postings: DataFrame, feed: DataFrame) -> list[int]:
        """Return the months of all versions of the feed's sales, as corrections can change them."""
        sale_months = (
            postings.filter(self._timeline.in_history())
            .select(SALE_ID, BLOCK)
            .distinct()
        )
        affected_months = sale_months.join(feed.select(SALE_ID).distinct(), SALE_ID)
        return [
            block for (block,) in affected_months.select(BLOCK).distinct().collect()
        ]


def _with_previous_targets(panel: Panel, old_panel: Panel) -> Panel:
    """Add each cell's target from ``old_panel``, or null for new cells.

    A cell existed if both its item and its shop did, which avoids a cell-level join.
    """
    old_shops = old_panel.shops.withColumn("open", F.lit(True))
    panel = panel.with_item_history(old_panel.items, {"_old_units": (UNITS_BY_SHOP, 0)})
    panel = panel.with_shop_history(old_shops, {"_was_open": ("open", 0)})
    old_units = F.col("_old_units")
    old_target = F.when(
        old_units.isNotNull() & F.col("_was_open"), null_to_zero(old_units[F.col(SHOP)])
    )
    return panel.with_columns({_PREVIOUS_COUNT: old_target})


def _with_change_kind(cells: DataFrame) -> DataFrame:
    old_target = F.col(_PREVIOUS_COUNT)
    change_kind = F.when(old_target.isNull(), "inserted").when(
        old_target != F.col(TARGET), "updated"
    )
    return cells.withColumn("change_kind", change_kind.otherwise("unchanged"))
