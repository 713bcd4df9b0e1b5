"""Streaming ingestion of raw sales uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import COUNT, NET_UNITS
from tillgrid.concurrency import map_concurrently
from tillgrid.sources.uploads import (
    NUMBER_FIELDS,
    OK,
    bad_lines,
    get_valid_lines,
    validate_lines,
)
from tillgrid.streaming.job import StreamJob
from tillgrid.streaming.tables import AppendTable
from tillgrid.workspace import cached

_LINE_KEY_SCHEMA = "file_id bigint, line_no int"
_NUMBER_FIELDS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, (_, data_type) in NUMBER_FIELDS.items()
)
_LOG_SCHEMA = "file_id bigint, file_name string, ok_lines bigint, bad_lines bigint, net_units double"


class UploadStream(StreamJob):
    """Appends valid lines to ``sales`` and invalid lines to ``quarantine``, and logs every file."""

    source_table = "sales_files"

    @property
    def sales(self) -> AppendTable:
        return self._table(
            "sales", f"{_LINE_KEY_SCHEMA}, sale_date date, {_NUMBER_FIELDS_SCHEMA}"
        )

    @property
    def quarantine(self) -> AppendTable:
        return self._table(
            "quarantine", f"{_LINE_KEY_SCHEMA}, raw_line string, status string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_lines(batch_df)) as lines:
            lines_by_table = {
                self.sales: get_valid_lines(lines),
                self.quarantine: bad_lines(lines),
            }
            map_concurrently(
                self.spark,
                lambda table: table.write(lines_by_table[table], batch_id),
                lines_by_table,
            )
            # Write the log last so that a file is only logged once its lines are stored.
            self._table("file_log", _LOG_SCHEMA).write(
                _build_file_log(batch_df, lines), batch_id
            )

    def result(self) -> DataFrame:
        return self._table("file_log", _LOG_SCHEMA).read()

    def _table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)


def _build_file_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    is_valid = F.col("status") == OK
    file_stats = lines.groupBy("file_id").agg(
        F.count_if(is_valid).alias("ok_lines"),
        F.count_if(~is_valid).alias("bad_lines"),
        F.sum(F.when(is_valid, F.col(COUNT))).alias(NET_UNITS),
    )
    return (
        files.select("file_id", "file_name")
        .join(file_stats, "file_id", "left")
        .fillna(0)
    )
