"""Base classes for streaming jobs with a Parquet file source, a checkpoint and an output table."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillgrid.sources.tables import SCHEMAS, read_table
from tillgrid.streaming.tables import UpsertTable
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline

# Keys are never evicted, so the state store must be able to grow beyond the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder`` and resumes from its checkpoint there.

    Jobs use no watermark because late sales must always be counted. State therefore grows with
    the number of keys, and is stored in RocksDB unless the session configures another provider.
    """

    source_table: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, timeline: Timeline = DEFAULT_TIMELINE
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.timeline = timeline

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query. Spark maintains its state across micro-batches."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the query's output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll ``input_dir`` every ``interval`` (e.g. "1 minute"), or use ``availableNow``."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table])
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _apply_state_defaults(self.spark):
            return writer.start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, and stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def replay(self, data_dir: str, num_chunks: int = 3) -> DataFrame:
        """Replay the stored source table through the job in chunks and return the result.

        The job stops after each chunk and resumes for the next. Rows are assigned round-robin by
        row index, so duplicates and corrections of a sale arrive separately and in any order.
        """
        source_df = read_table(self.spark, data_dir, self.source_table)
        input_dir = f"{self.folder}/inbox"
        chunk_col = F.pmod("_metadata.row_index", F.lit(num_chunks))
        for chunk_id in range(num_chunks):
            source_df.filter(chunk_col == chunk_id).write.mode("append").parquet(
                input_dir
            )
            self.catch_up(input_dir)
        return self.result()


class AggregateJob(StreamJob):
    """A streaming job that aggregates by ``keys`` and upserts the changed groups in each batch."""

    table_name: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    @cached_property
    def table(self) -> UpsertTable:
        empty_df = self.spark.createDataFrame([], SCHEMAS[self.source_table])
        schema = self.transform(empty_df).schema.toDDL()
        return UpsertTable(
            self.spark, f"{self.folder}/{self.table_name}", schema, self.keys
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set missing state store options while a new query copies the session config."""
    with _start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
