"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by key.

A store is a directory that all executors can access through PyArrow:

``tokens/N.bin``
    Raw little-endian token ids, in ascending ``doc_id`` order across all shards.
``index/N.hash``, ``index/N.slots``
    One index partition: a perfect hash function and a slot table with each key's fingerprint,
    shard, offset and length. The index omits the keys; unknown keys are rejected by fingerprint.
``keys/``
    A Parquet table used to list the keys.
``manifest.json``
    The token id dtype and the sizes of the shards and index partitions. It is written last.

A key is a ``doc_id`` and a ``copy`` number, which is 0 unless rows share the id. File writes are
atomic and deterministic, so failed tasks are safe to retry.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.llm import corpus
from tillgrid.llm.encoding import TokenizerConfig
from tillgrid.llm.perfect_hash import PerfectHash
from tillgrid.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    find_run_bounds,
    iter_text_chunks,
)
from tillgrid.session import shuffle_partitions

KEYS_PER_PART = 1 << 18

_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")]
)
_KEY_SCHEMA = "doc_id bigint, copy bigint"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, shard int, offset bigint, length bigint"
_ENCODE_BYTES = 6 << 20
_READ_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``get`` doesn't require Spark, so data loaders can call it."""

    path: str
    id_type: str
    shard_tokens: Sequence[int]
    part_keys: Sequence[int]
    version: str

    @classmethod
    def open(cls, path: str) -> TokenStore:
        return cls(path, **json.loads(_read(f"{path}/manifest.json")))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """Return a document's token ids, using one slot read and one shard read."""
        hashes = _hash_keys([doc_id], [copy])
        records, found = self._look_up(
            int(_assign_index_parts(hashes, len(self.part_keys))[0]), hashes
        )
        if not found[0]:
            raise KeyError((doc_id, copy))
        _, shard, offset, length = records[0].tolist()
        return self._read_ids(shard, offset, length)

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.path}/keys")

    def fetch(self, keys: DataFrame, id_type: str | None = None) -> DataFrame:
        """Return ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each key found.

        ``keys`` has ``doc_id`` and ``copy``. ``ids`` is binary, in the stored dtype or ``id_type``.
        Keys are repartitioned by index partition and then by shard; token ids are never shuffled.
        """
        num_parts = len(self.part_keys)
        shards = len(self.shard_tokens)
        keys = keys.select(corpus.doc_id(), F.col("copy").cast("bigint"))
        locations = map_partitions(
            _partition_by_index_part(keys, _KEY_SCHEMA, num_parts),
            self._locate,
            _LOCATION_SCHEMA,
        )
        ordered = locations.repartitionById(shards, "shard").sortWithinPartitions(
            "offset"
        )
        read_shard = functools.partial(self._read_shard, id_type or self.id_type)
        return map_partitions(
            ordered,
            read_shard,
            f"{_KEY_SCHEMA}, start bigint, n_tokens bigint, ids binary",
        )

    def _look_up(self, part: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching records in index partition ``part`` and a mask of the keys found."""
        if not self.part_keys[part]:
            return np.zeros(0, _RECORD_DTYPE), np.zeros(len(hashes), bool)
        slots = _load_perfect_hash(
            f"{self.path}/index/{part}.hash", self.version
        ).slots(hashes)
        # Map keys without a slot to slot 0, where the fingerprint check rejects them.
        slots = np.maximum(slots, 0)
        uri = f"{self.path}/index/{part}.slots"
        min_slot = slots.min()
        records = _read_values(uri, _RECORD_DTYPE, min_slot, np.ptp(slots) + 1)[
            slots - min_slot
        ]
        found = records["fingerprint"] == hashes[:, 1]
        return records[found], found

    def _locate(self, batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            records, found = self._look_up(batch["part"][0].as_py(), _hash_rows(batch))
            matched = batch.filter(found)
            yield matched["doc_id"], matched["copy"], *(
                records[n].copy() for n in _RECORD_DTYPE.names[1:]
            )

    def _read_shard(self, id_type: str, batches: Batches) -> Iterator[Columns]:
        """Read documents from a shard, coalescing nearby ranges into a single read."""
        shard_starts = [0, *accumulate(self.shard_tokens)]
        for batch in batches:
            for start, stop in zip(
                *find_run_bounds(batch["offset"].to_numpy() // _READ_TOKENS)
            ):
                rows = batch.slice(start, stop - start)
                shard = rows["shard"][0].as_py()
                offsets, lengths = rows["offset"].to_numpy(), rows["length"].to_numpy()
                starts = offsets - offsets[0]
                ids = self._read_ids(
                    shard, offsets[0], starts[-1] + lengths[-1]
                ).astype(id_type)
                payloads = [
                    ids[pos : pos + length].tobytes()
                    for pos, length in zip(starts, lengths)
                ]
                yield rows["doc_id"], rows["copy"], shard_starts[
                    shard
                ] + offsets, lengths, payloads

    def _read_ids(self, shard: int, offset: int, length: int) -> np.ndarray:
        return _read_values(
            f"{self.path}/tokens/{shard}.bin", self.id_type, offset, length
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerConfig,
    shards: int | None = None,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize every text in full into a new store at ``path``, which must not already contain one.

    Writes ``shards`` shards, by default one per shuffle partition, and enough index partitions for
    about ``keys_per_part`` keys each. Texts are shuffled once and streamed through their shard's
    task.

    A null or empty text is stored as just the end-of-text token. A null ``doc_id`` is a valid key
    and sorts first. Rows with duplicate ids are all stored, ordered by text, as copies 0, 1 and so
    on. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    id_type = tokenizer.id_type()
    shards = shards or shuffle_partitions(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_shard(batches: Batches) -> Iterator[Columns]:
        return _write_shard(path, broadcast_tokenizer.value, id_type, batches)

    texts = docs.select(corpus.doc_id(), F.make_valid_utf8(corpus.text()).alias("text"))
    ordered = texts.repartitionByRange(shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_partitions(ordered, write_shard, _LOCATION_SCHEMA).write.parquet(f"{path}/keys")

    locations = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{path}/keys")
    token_counts = dict(locations.groupBy("shard").sum("length").collect())
    num_parts = max(shards, -(-locations.count() // keys_per_part))
    write_part = functools.partial(_write_index_part, path)
    partitioned = _partition_by_index_part(locations, _LOCATION_SCHEMA, num_parts)
    key_counts = dict(
        map_partitions(partitioned, write_part, "part int, keys bigint").collect()
    )

    manifest = {
        "id_type": id_type,
        "shard_tokens": [token_counts.get(shard, 0) for shard in range(shards)],
        "part_keys": [key_counts.get(part, 0) for part in range(num_parts)],
        "version": uuid.uuid4().hex,
    }
    with _atomic_write(f"{path}/manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore.open(path)


def _write_shard(
    path: str, tokenizer: TokenizerConfig, id_type: str, batches: Batches
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    prev_doc_id = object()
    copy = 0
    with _atomic_write(f"{path}/tokens/{shard}.bin") as file:
        for chunk in iter_text_chunks(batches, _ENCODE_BYTES):
            ids, lengths = tokenizer.encode(chunk["text"])
            file.write(ids.astype(id_type))
            copies = []
            for doc_id in chunk["doc_id"].to_pylist():
                prev_doc_id, copy = doc_id, copy + 1 if doc_id == prev_doc_id else 0
                copies.append(copy)
            offsets = tokens_written + np.cumsum(lengths, dtype=np.int64) - lengths
            tokens_written += len(ids)
            yield chunk["doc_id"], copies, [shard] * len(chunk), offsets, lengths


def _write_index_part(path: str, batches: Batches) -> Iterator[Columns]:
    batches = list(filter(len, batches))
    if not batches:
        return
    rows = pa.concat_batches(batches)
    part = rows["part"][0].as_py()
    hashes = _hash_rows(rows)
    perfect_hash = PerfectHash.build(hashes)
    records = np.zeros(len(rows), _RECORD_DTYPE)
    slots = perfect_hash.slots(hashes)
    values = chain(
        [hashes[:, 1]], (rows[name].to_numpy() for name in _RECORD_DTYPE.names[1:])
    )
    for name, column in zip(_RECORD_DTYPE.names, values):
        records[name][slots] = column
    for extension, content in [
        ("hash", perfect_hash.to_bytes()),
        ("slots", records.tobytes()),
    ]:
        with _atomic_write(f"{path}/index/{part}.{extension}") as file:
            file.write(content)
    yield [part], [len(rows)]


@functools.lru_cache(maxsize=512)
def _load_perfect_hash(uri: str, version: str) -> PerfectHash:
    """Load a perfect hash. ``version`` prevents stale cache hits after a store is rewritten."""
    return PerfectHash.from_bytes(_read(uri))


def _partition_by_index_part(df: DataFrame, schema: str, num_parts: int) -> DataFrame:
    """Add each key's index ``part`` and repartition into one Spark partition per part."""

    def add_part_column(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, _assign_index_parts(_hash_rows(batch), num_parts)

    return map_partitions(df, add_part_column, f"{schema}, part int").repartitionById(
        num_parts, "part"
    )


def _hash_keys(doc_ids: Sequence[int | None], copies: Sequence[int]) -> np.ndarray:
    """Return two 64-bit hashes per key: the index partitioning hash, then the fingerprint."""
    keys = (f"{doc_id}/{copy}" for doc_id, copy in zip(doc_ids, copies))
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(
        -1, 2
    )


def _hash_rows(batch: pa.RecordBatch) -> np.ndarray:
    return _hash_keys(batch["doc_id"].to_pylist(), batch["copy"].to_pylist())


def _assign_index_parts(hashes: np.ndarray, num_parts: int) -> np.ndarray:
    return (hashes[:, 0] % np.uint64(num_parts)).astype(np.int32)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*|[^:]*)", uri)
    if local_match:
        return LocalFileSystem(), local_match[1]
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _read(uri: str) -> bytes:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path) as stream:
        return stream.read()


def _read_values(
    uri: str, dtype: np.dtype | str, offset: int, count: int
) -> np.ndarray:
    (fs, path), itemsize = _resolve_filesystem(uri), np.dtype(dtype).itemsize
    with fs.open_input_file(path) as file:
        return np.frombuffer(file.read_at(count * itemsize, offset * itemsize), dtype)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to the target path on success."""
    fs, path = _resolve_filesystem(uri)
    directory, _, name = path.rpartition("/")
    fs.create_dir(directory)
    temp_path = f"{directory}/.{name}-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)
