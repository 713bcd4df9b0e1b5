"""Entry points for running the batch jobs on a directory of Parquet tables.

Each writes to a new directory under the session's shared directory and returns the saved output.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.columns import DATE_TEXT
from tillgrid.features.builder import (
    FEATURE_STEPS,
    FeatureBuilder,
    FeatureOptions,
    Step,
)
from tillgrid.operators.nulls import count_nulls
from tillgrid.operators.reshape import union_all
from tillgrid.plans.consolidation import SALES_SOURCES, consolidate_sales
from tillgrid.plans.enrich_job import enrich_sales
from tillgrid.plans.late_sales import PanelStore
from tillgrid.plans.profile_job import HEADLINE, run_profile_job
from tillgrid.sources.tables import HISTORY_TABLES, read_inputs, read_sales, read_table
from tillgrid.timeline import DEFAULT_TIMELINE
from tillgrid.workspace import scratch_folder

# Pinned to the first day of the forecast month so table names don't depend on when a query runs.
RUN_DATE = date(2024, 11, 1)


def late_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving sales into the training panel and return it with per-cell changes."""
    store = PanelStore(spark, scratch_folder(spark, "panel-store"))
    store.create(read_sales(spark, data_dir))
    return store.merge(read_table(spark, data_dir, "sales_feed"))


def sales_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the history, feed and uploads into one table with parsed dates and lineage."""
    tables = [read_table(spark, data_dir, name) for name in SALES_SOURCES]
    return consolidate_sales(*tables, scratch_folder(spark, "consolidated")).drop(
        DATE_TEXT
    )
