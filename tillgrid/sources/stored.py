"""Parquet tables that the jobs write and read back."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid import files
from tillgrid.columns import BLOCK
from tillgrid.errors import InvalidRunError
from tillgrid.operators.reshape import union_all

# Feature values repeat across items, a pattern this codec compresses best.
FEATURE_CODEC = "zstd"

_SUCCESS_MARKER = "_SUCCESS"
_MAX_SCANS = 4


def write_table(
    df: DataFrame, folder: str, name: str, codec: str | None = None
) -> DataFrame:
    """Write ``df`` as the table ``name``, overwriting any existing data, and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_scan_tasks(df: DataFrame, path: str) -> DataFrame:
    """Read the unpartitioned table at ``path`` in several tasks per core if it has enough files.

    Spark packs files by size into about one scan task per core. With 100x compression these tasks
    run for a long time, and a single extra task becomes a straggler that leaves other cores idle.
    """
    spark = df.sparkSession
    names = sorted(file.name for file in files.glob(spark, f"{path}/*"))
    part_files = [f"{path}/{name}" for name in names if not name.startswith(("_", "."))]
    num_scans = min(
        -(-len(part_files) // spark.sparkContext.defaultParallelism), _MAX_SCANS
    )
    if num_scans < 2:
        return df
    reader = spark.read.schema(df.schema)
    return union_all(
        reader.parquet(*part_files[offset::num_scans]) for offset in range(num_scans)
    )


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by month block that supports overwriting individual partitions.

    A partition is visible only once it is committed with a success marker. New partitions are
    staged and then moved into place. Old versions move to ``_replaced``, where readers fall back to
    them if a run fails mid-swap. The table's owner is responsible for expiring these backups.
    Only one writer at a time is supported.
    """

    spark: SparkSession
    path: str

    def create(self, df: DataFrame, last_block: int) -> None:
        """Write the table, which must not exist yet.

        ``last_block`` gets a partition even if it has no rows. This records the last month the
        table covers and preserves the schema of an empty table.
        """
        self._write_months(df, self.path, [last_block])
        for block in self._months_in(self.path):
            self._mark_finished(block)

    def replace(self, df: DataFrame, blocks: Collection[int]) -> None:
        """Overwrite ``blocks`` in one pass over ``df``. Blocks with no rows become empty."""
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        self._write_months(
            df.filter(F.col(BLOCK).isin(list(blocks))), staging_dir, blocks
        )
        backup_dir = f"{self.path}/_replaced/{max(self._shelves(), default=0) + 1}"
        existing_blocks = self._months_in(self.path)
        for block in sorted(blocks):
            if block in existing_blocks:
                files.rename(
                    self.spark,
                    _partition_path(self.path, block),
                    _partition_path(backup_dir, block),
                )
            files.rename(
                self.spark,
                _partition_path(staging_dir, block),
                _partition_path(self.path, block),
            )
            self._mark_finished(block)

    def read(self, blocks: Collection[int] | None = None) -> DataFrame:
        """Read the committed partitions, optionally limited to ``blocks``."""
        paths: dict[str, list[str]] = {}
        for block, folder in self._homes().items():
            if blocks is None or block in blocks:
                paths.setdefault(folder, []).append(_partition_path(folder, block))
        if not paths:
            raise InvalidRunError(f"{self.path} has no finished month to read")
        df = union_all(
            self.spark.read.option("basePath", folder).parquet(*paths[folder])
            for folder in paths
        )
        return df.select(F.col(BLOCK).cast("int"), *df.drop(BLOCK).columns)

    def blocks(self) -> list[int]:
        """Return the blocks that have a committed partition."""
        return sorted(self._homes())

    def _homes(self) -> dict[int, str]:
        """Map each block to the base directory of its latest committed partition."""
        backup_dirs = [
            f"{self.path}/_replaced/{version}" for version in self._shelves()
        ]
        return {
            _parse_partition_block(name): folder
            for folder in (*backup_dirs, self.path)
            for name in list_completed_tables(self.spark, folder, f"{BLOCK}=*")
        }

    def _shelves(self) -> list[int]:
        return sorted(
            int(path.name)
            for path in files.glob(self.spark, f"{self.path}/_replaced/*")
        )

    def _months_in(self, folder: str) -> list[int]:
        return sorted(
            _parse_partition_block(path.name)
            for path in files.glob(self.spark, _partition_path(folder, "*"))
        )

    def _write_months(
        self, df: DataFrame, folder: str, required_blocks: Collection[int]
    ) -> None:
        df.write.partitionBy(BLOCK).parquet(folder)
        for block in set(required_blocks) - set(self._months_in(folder)):
            df.limit(0).drop(BLOCK).write.parquet(_partition_path(folder, block))

    def _mark_finished(self, block: int) -> None:
        marker = f"{_partition_path(self.path, block)}/{_SUCCESS_MARKER}"
        if not files.glob(self.spark, marker):
            files.write_bytes(self.spark, marker, b"")


def list_completed_tables(
    spark: SparkSession, folder: str, name_pattern: str
) -> list[str]:
    """Return the names of the tables in ``folder`` that match a glob and have a success marker."""
    markers = files.glob(spark, f"{folder}/{name_pattern}/{_SUCCESS_MARKER}")
    return [marker.parent.name for marker in markers]


def _partition_path(folder: str, block: int | str) -> str:
    return f"{folder}/{BLOCK}={block}"


def _parse_partition_block(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])
