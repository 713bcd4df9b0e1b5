"""Consolidation of the sales history, sales feed and uploads into one daily sales table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import CELL, COUNT, DATE_TEXT, PRICE, SALE_DATE, SALE_ID
from tillgrid.concurrency import map_concurrently
from tillgrid.functions.dates import format_day_first, parse_any_date
from tillgrid.operators.cleaning import get_latest_versions
from tillgrid.operators.joins import Lookup
from tillgrid.operators.ordering import preview
from tillgrid.operators.reshape import union_with_source
from tillgrid.sources.stored import write_table
from tillgrid.sources.uploads import BAD_DATE, OK, bad_lines, validate_lines
from tillgrid.workspace import checkpoint, materialize

DATE_SEPARATORS = (".", "/", "-")
SALES_SOURCES = ("daily_sales", "sales_feed", "sales_files")
SALES_TABLE = "daily_sales.parquet"

# Lines that fail only date validation are still accepted as sales.
_ACCEPTED_STATUSES = (OK, BAD_DATE)


def consolidate_sales(
    history: DataFrame,
    feed: DataFrame,
    uploads: DataFrame,
    output_dir: str,
    separators: Sequence[str] = DATE_SEPARATORS,
) -> DataFrame:
    """Write all sales to the ``daily_sales`` table used by the feature job, and read it back.

    The table includes every history row, the latest version of each feed sale and all uploaded
    lines with valid numeric fields. Uploads are deduplicated by file name and content, but sales
    are never deduplicated across sources. Each row keeps its lineage in ``source_name``,
    ``source_id`` and ``line_no``. Dates must be ISO or day-first with one of ``separators``;
    otherwise the sale is kept with a null date.

    Rejected lines are written to ``quarantine``, and five raw rows per source to
    ``<source>_preview``. All outputs overwrite those of previous runs.
    """
    lines = materialize(validate_lines(_deduplicate_uploads(uploads)), "upload-lines")
    accepted_lines = lines.filter(F.col("status").isin(*_ACCEPTED_STATUSES))
    sources = {
        "history": history,
        "feed": get_latest_versions(feed).withColumnRenamed(SALE_ID, "source_id"),
        "upload": accepted_lines.withColumnRenamed("file_id", "source_id"),
    }
    sale_date = parse_any_date(F.col(DATE_TEXT), separators).alias(SALE_DATE)
    lineage_cols = ("source_name", "source_id", "line_no")
    sales = union_with_source(sources, "source_name").select(
        *lineage_cols, sale_date, *CELL, PRICE, COUNT
    )

    raw_sources = dict(zip(sources, (history, feed, uploads)))
    tables = {
        SALES_TABLE: sales.withColumn(DATE_TEXT, format_day_first(F.col(SALE_DATE))),
        "quarantine": bad_lines(lines, _ACCEPTED_STATUSES),
        **{
            f"{name}_preview": preview(df, df.columns)
            for name, df in raw_sources.items()
        },
    }
    written_tables = map_concurrently(
        history.sparkSession,
        lambda name: write_table(tables[name], output_dir, name),
        tables,
    )
    return written_tables[0]


def _deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the lowest file id per file name and content, grouping by hash instead of full text."""
    file_groups = uploads.groupBy("file_name", F.sha2("csv_text", 256))
    min_file_ids = checkpoint(
        file_groups.agg(F.min("file_id").alias("file_id")).select("file_id")
    )
    return uploads.join(Lookup.measure(min_file_ids).hinted(), "file_id", "semi")
