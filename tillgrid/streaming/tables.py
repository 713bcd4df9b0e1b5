"""Parquet sinks for streaming micro-batches.

Each batch is written to its own directory. A retried batch overwrites its previous output, and
readers skip incomplete directories, which gives exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.operators.partitioning import repartition_by_size
from tillgrid.sources.stored import list_completed_tables, write_table

BATCH_ID = "batch_id"

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its rows, read back from storage."""
        write_table(batch_df, self.path, f"{BATCH_ID}={batch_id}")
        return self.batches([batch_id]).drop(BATCH_ID)

    def read(self) -> DataFrame:
        """Read all completed batches."""
        return self.batches(self.batch_ids()).drop(BATCH_ID)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of completed batches, optionally only those below ``before``."""
        partition_names = list_completed_tables(self.spark, self.path, f"{BATCH_ID}=*")
        completed_ids = sorted(int(name.partition("=")[2]) for name in partition_names)
        return [
            batch_id
            for batch_id in completed_ids
            if before is None or batch_id < before
        ]

    def batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, {BATCH_ID} bigint")
        if not batch_ids:
            return reader.parquet()
        partition_paths = [
            f"{self.path}/{BATCH_ID}={batch_id}" for batch_id in batch_ids
        ]
        return reader.option("basePath", self.path).parquet(*partition_paths)


class UpsertTable:
    """A merge-on-read table with one current row per key, updated by batch upserts.

    Each batch writes only its changes, so its cost is independent of table size. Every
    ``compact_every`` batches, compaction also writes a full snapshot that readers start from.
    Older directories are no longer read after that, and the caller is responsible for cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 50,
    ) -> None:
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._full_copies = AppendTable(spark, f"{path}/full", schema)
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch, which must contain at most one row per key."""
        written_df = self._changes.write(batch_df, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            changes_df = written_df.withColumn(BATCH_ID, F.lit(batch_id))
            snapshot_df = self._current(
                self._versions(before=batch_id).unionByName(changes_df)
            )
            self._full_copies.write(snapshot_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._versions())

    def _versions(self, before: int | None = None) -> DataFrame:
        snapshot_ids = self._full_copies.batch_ids(before)[-1:]
        change_ids = [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
        changes_df = self._changes.batches(change_ids)
        return (
            changes_df.unionByName(self._full_copies.batches(snapshot_ids))
            if snapshot_ids
            else changes_df
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        value_cols = versions_df.drop(*self._keys, BATCH_ID).columns
        agg_exprs = [F.max_by(name, BATCH_ID).alias(name) for name in value_cols]
        return versions_df.groupBy(*self._keys).agg(*agg_exprs)


class SumTable(UpsertTable):
    """Running sums over high-cardinality keys. Upserts increment values instead of replacing them.

    On read, rows are repartitioned by the first key column into partitions of bounded size.
    """

    def _current(self, versions_df: DataFrame) -> DataFrame:
        partial_sums_df = versions_df.drop(BATCH_ID)
        agg_exprs = [
            F.sum(name).alias(name)
            for name in partial_sums_df.drop(*self._keys).columns
        ]
        return (
            repartition_by_size(partial_sums_df, self._keys[0])
            .groupBy(*self._keys)
            .agg(*agg_exprs)
        )


class TotalsTable:
    """Running totals over low-cardinality keys (e.g. shop and month), snapshotted every batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        aggregations: Mapping[str, Aggregate],
    ) -> None:
        """``aggregations`` maps totals to aggregate functions. All other columns form the key."""
        self._versions = AppendTable(spark, path, schema)
        self._combine = aggregations

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's changes into the totals from the last snapshot before that batch."""
        combined_df = self.read(before=batch_id).unionByName(changes_df)
        groups = combined_df.groupBy(
            *[name for name in combined_df.columns if name not in self._combine]
        )
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self._combine.items()
        ]
        self._versions.write(groups.agg(*agg_exprs), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest totals, optionally from before a given batch."""
        return self._versions.batches(self._versions.batch_ids(before)[-1:]).drop(
            BATCH_ID
        )
