"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillgrid.errors import InvalidRunError
from tillgrid.session import shuffle_partitions
from tillgrid.sources.buckets import read_bucketed, write_bucketed

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_setup_lock = threading.RLock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    If none is configured, a local session uses a temporary directory that lasts until Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise InvalidRunError(
            f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
        )
    with _setup_lock:
        return _local_temp_folder().name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage to truncate lineage, if not already done."""
    if rows in _checkpoints:
        return rows
    sc = rows.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_folder(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    _checkpoints.add(checkpointed_df)
    return checkpointed_df


def checkpoint_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint as bucketed Parquet, so ``repartition_by_keys`` on ``key`` needs no shuffle."""
    if rows in _checkpoints:
        return rows
    spark = rows.sparkSession
    path = scratch_folder(spark, "buckets")
    num_buckets = shuffle_partitions(spark)
    columns = write_bucketed(
        rows.repartition(num_buckets, key), path, num_buckets, [key], [key]
    )
    checkpointed_df = read_bucketed(spark, path, columns, num_buckets, [key])
    _checkpoints.add(checkpointed_df)
    return checkpointed_df


def materialize(rows: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Checkpoint as Parquet, so readers benefit from column pruning and predicate pushdown."""
    path = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillgrid-", ignore_cleanup_errors=True)
