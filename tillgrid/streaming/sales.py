"""Streaming jobs that incrementally update tables from daily sales."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import (
    BLOCK,
    CELL,
    COUNT,
    ITEM,
    NET_UNITS,
    PAIR,
    SALE_DATE,
    SHOP,
    TARGET,
)
from tillgrid.features.history import SalesHistory
from tillgrid.features.panel import Panel, net_units
from tillgrid.features.recency import SINCE_LAST
from tillgrid.functions.numbers import net_sum
from tillgrid.operators.cleaning import filter_valid_dates
from tillgrid.profiling.trends import TOTAL_UNITS, with_moving_average_units
from tillgrid.sources.tables import SCHEMAS
from tillgrid.streaming.job import AggregateJob, StreamJob
from tillgrid.streaming.tables import SumTable


class TrainingPanelStream(StreamJob):
    """Maintains the dense monthly panel.

    Only unclipped totals for cells with sales are stored. Zero-filling and clipping happen on
    read, so a shop that opens mid-month adds one row instead of one per item. Each batch adds its
    partial sums to the stored totals, which avoids duplicating them in the state store.
    """

    source_table = "daily_sales"
    table_name = "monthly_units"

    @cached_property
    def table(self) -> SumTable:
        empty_df = self.spark.createDataFrame([], SCHEMAS[self.source_table])
        path = f"{self.folder}/{self.table_name}"
        schema = _aggregate_cell_units(empty_df).schema.toDDL()
        return SumTable(self.spark, path, schema, (ITEM, BLOCK, SHOP))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(self.timeline.in_history()).select(*CELL, COUNT)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(_aggregate_cell_units(batch_df), batch_id)

    def result(self) -> DataFrame:
        history = SalesHistory.of_units(self.table.read(), by_item=True)
        panel = Panel.of(history, timeline=self.timeline)
        return (
            panel.with_columns({NET_UNITS: net_units()})
            .cells()
            .select(*CELL, NET_UNITS, TARGET)
        )


class ShopDailyTrendStream(AggregateJob):
    """Tracks each shop's daily units and their moving average over seven trading days.

    The average is computed on read because a late sale also affects the next six trading days.
    """

    source_table = "daily_sales"
    table_name = "daily_totals"
    keys = (SHOP, SALE_DATE)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        daily_groups = filter_valid_dates(stream_df).groupBy(SHOP, SALE_DATE)
        return daily_groups.agg(net_sum(COUNT).alias(TOTAL_UNITS))

    def result(self) -> DataFrame:
        return with_moving_average_units(self.table.read(), [SHOP])


class PairRecencyStream(AggregateJob):
    """Tracks each pair's first, previous and latest months with sales, ignoring product returns."""

    source_table = "daily_sales"
    table_name = "pair_recency"
    keys = PAIR

    def transform(self, stream_df: DataFrame) -> DataFrame:
        positive_sales = stream_df.filter(
            self.timeline.in_history() & (F.col(COUNT) > 0)
        )
        # State per pair is a set of months, so its size is bounded by the timeline length.
        pair_blocks = positive_sales.groupBy(*PAIR).agg(
            F.sort_array(F.collect_set(BLOCK)).alias("blocks")
        )
        return pair_blocks.select(
            *PAIR,
            F.size("blocks").alias("selling_blocks"),
            F.array_min("blocks").alias("first_block"),
            F.try_element_at("blocks", F.lit(-2)).alias("previous_block"),
            F.array_max("blocks").alias("last_block"),
        )

    def result(self) -> DataFrame:
        months_since_last_sale = self.timeline.test_block - F.col("last_block")
        return self.table.read().withColumn(SINCE_LAST, months_since_last_sale)


def _aggregate_cell_units(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*CELL).agg(net_sum(COUNT).alias(NET_UNITS))
