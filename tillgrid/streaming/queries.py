"""Entry points that replay each streaming job end to end over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgrid.streaming.feed import (
    CurrentSalesStream,
    EnrichedSalesStream,
    FeedLatenessStream,
    ShopRevenueStream,
)
from tillgrid.streaming.sales import (
    PairRecencyStream,
    ShopDailyTrendStream,
    TrainingPanelStream,
)
from tillgrid.streaming.uploads import UploadStream
from tillgrid.workspace import scratch_folder


def stream_sales_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as they arrive and return the per-file load log."""
    return UploadStream(spark, scratch_folder(spark, "upload-stream")).replay(data_dir)


def stream_sales_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated postings enriched with revenue and item, category and shop attributes."""
    job = EnrichedSalesStream(spark, scratch_folder(spark, "enrich-stream"), data_dir)
    return job.replay(data_dir)


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each posted sale."""
    return CurrentSalesStream(spark, scratch_folder(spark, "upsert-stream")).replay(
        data_dir
    )


def stream_shop_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's monthly revenue from posted sales, net of corrections."""
    return ShopRevenueStream(spark, scratch_folder(spark, "revenue-stream")).replay(
        data_dir
    )


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily posting delay metrics, used to decide when a month is safe to close."""
    return FeedLatenessStream(spark, scratch_folder(spark, "lateness-stream")).replay(
        data_dir
    )


def stream_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense monthly panel, with each cell's units before and after clipping."""
    return TrainingPanelStream(spark, scratch_folder(spark, "panel-stream")).replay(
        data_dir
    )


def stream_shop_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily units and their moving average over seven trading days."""
    return ShopDailyTrendStream(spark, scratch_folder(spark, "trend-stream")).replay(
        data_dir
    )


def stream_pair_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop-item pair's first and latest months with sales, ready for scoring."""
    return PairRecencyStream(spark, scratch_folder(spark, "recency-stream")).replay(
        data_dir
    )
