"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgrid.shipping import ship_package
from tillgrid.workspace import checkpoint

Batches = Iterable[pa.RecordBatch]
# The columns of one output batch in schema order, as lists, NumPy arrays or Arrow arrays.
Columns = Sequence

CHUNK_BYTES = 1 << 20


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes`` of ``text``, without splitting any text."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield from func(chunk)

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    A batch can be as large as an Arrow batch plus one group, so the caller must bound group sizes.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches after each row where cumulative ``text`` size crosses a ``chunk_bytes`` boundary."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in zip(
            *find_run_bounds(
                (np.cumsum(text_sizes, dtype=np.int64) - text_sizes) // chunk_bytes
            )
        ):
            yield batch.slice(start, stop - start)


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of equal values."""
    bounds = np.flatnonzero(
        np.r_[True, values[1:] != values[:-1], True][: len(values) + 1]
    )
    return bounds[:-1], bounds[1:]


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a small result and delete its large upstream shuffle files to free disk space."""
    checkpointed_df = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def _rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending
