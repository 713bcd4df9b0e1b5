"""Streaming jobs that maintain tables from the feed of posted sales.

Postings may be duplicated or arrive out of order: a correction, which replaces a sale's entire row,
may arrive before the original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.columns import (
    BLOCK,
    COUNT,
    DATE_TEXT,
    POSTED_AT,
    PRICE,
    SALE_DATE,
    SALE_ID,
    SHOP,
)
from tillgrid.features.trends import compute_revenue_levels
from tillgrid.functions.dates import parse_day_first, year_month
from tillgrid.functions.numbers import line_revenue, net_sum
from tillgrid.operators.cleaning import get_latest_versions
from tillgrid.operators.dimensions import DimensionLookups
from tillgrid.sources.tables import SCHEMAS, read_table
from tillgrid.streaming.job import AggregateJob, StreamJob
from tillgrid.streaming.revisions import SIGN, build_changelog
from tillgrid.streaming.tables import AppendTable, TotalsTable
from tillgrid.workspace import cached


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; partial aggregation merges
    them within each task first. Spark logs the batch timestamp, so it is stable across retries.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")


class EnrichedSalesStream(StreamJob):
    """Deduplicates postings and enriches them with item attributes, shop attributes and revenue."""

    source_table = "sales_feed"

    def __init__(self, spark: SparkSession, folder: str, dimensions_dir: str) -> None:
        """``dimensions_dir`` holds the static item, category and shop tables."""
        super().__init__(spark, folder)
        names = ("item_catalog", "item_categories", "shops")
        self._attributes = DimensionLookups(
            *(read_table(spark, dimensions_dir, name) for name in names)
        )
        schema = (
            f"{SCHEMAS['sales_feed']}, item_name string, item_category_id bigint, "
            "item_category_name string, shop_name string, revenue double"
        )
        self._sales = AppendTable(spark, f"{folder}/enriched_sales", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Join per batch, not in the stream, so that a catalog too large to broadcast can be salted.
        revenue = line_revenue(F.col(PRICE), F.col(COUNT)).cast("double")
        with cached(batch_df) as postings:
            enriched = self._attributes.attach_to(postings)
            self._sales.write(enriched.withColumn("revenue", revenue), batch_id)

    def result(self) -> DataFrame:
        return self._sales.read()


class CurrentSalesStream(AggregateJob):
    """Maintains the latest version of each sale and the time it was first posted."""

    source_table = "sales_feed"
    table_name = "current_sales"
    keys = (SALE_ID,)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_versions(stream)


class ShopRevenueStream(StreamJob):
    """Maintains monthly revenue per shop from the latest version of each sale.

    Each batch adds new versions to the totals and retracts the versions they replace.
    Revenue is decimal, so retractions cancel exactly.
    """

    source_table = "sales_feed"

    @property
    def _totals(self) -> TotalsTable:
        schema = "date_block_num int, shop_id bigint, sale_count bigint, revenue decimal(38,6)"
        aggregations = {"sale_count": F.sum, "revenue": net_sum}
        return TotalsTable(
            self.spark, f"{self.folder}/shop_revenue", schema, aggregations
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        revenue = line_revenue(F.col(PRICE), F.col(COUNT)).alias("revenue")
        changes = build_changelog(
            stream.select(SALE_ID, POSTED_AT, BLOCK, SHOP, revenue)
        )
        signed_revenue = (F.col("revenue") * F.col(SIGN)).alias("revenue")
        return changes.select(
            BLOCK, SHOP, F.col(SIGN).alias("sale_count"), signed_revenue
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        active_shop_months = self._totals.read().filter(F.col("sale_count") > 0)
        return compute_revenue_levels(active_shop_months, "sale_count").drop(
            "shop_avg_revenue"
        )


class FeedLatenessStream(StreamJob):
    """Tracks posting counts and the delay from sale to posting, per posting date."""

    source_table = "sales_feed"

    @property
    def _days(self) -> TotalsTable:
        sum_columns = ["postings", "undated", "after_month_end", "delay_days"]
        schema = (
            "posted_day date, postings bigint, undated bigint, after_month_end bigint, "
            "delay_days bigint, max_delay_days int"
        )
        aggregations = dict.fromkeys(sum_columns, net_sum) | {"max_delay_days": F.max}
        return TotalsTable(self.spark, f"{self.folder}/lateness", schema, aggregations)

    def transform(self, stream: DataFrame) -> DataFrame:
        postings = deduplicate_stream(stream.select(SALE_ID, POSTED_AT, DATE_TEXT))
        posted_date = F.col(POSTED_AT).cast("date")
        sale_date = F.col(SALE_DATE)
        return postings.withColumn(SALE_DATE, parse_day_first(F.col(DATE_TEXT))).select(
            posted_date.alias("posted_day"),
            F.lit(1).alias("postings"),
            sale_date.isNull().cast("int").alias("undated"),
            (year_month(sale_date) < year_month(posted_date))
            .cast("int")
            .alias("after_month_end"),
            F.datediff(posted_date, sale_date).alias("delay_days"),
            F.datediff(posted_date, sale_date).alias("max_delay_days"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        mean_delay = F.try_divide("delay_days", F.col("postings") - F.col("undated"))
        daily_df = self._days.read().withColumn("delay_days", mean_delay)
        return daily_df.withColumnRenamed("delay_days", "mean_delay_days")
