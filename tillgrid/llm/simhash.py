"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

When split into ``d + 2`` blocks, two fingerprints that differ in at most ``d`` bits match in at
least two blocks. Bucketing by every pair of blocks therefore puts them in a common bucket, where
their Hamming distance is checked.

Fingerprints are deduplicated first, and oversized buckets are split recursively on the bits not yet
in their key. This bounds the bucket size without missing any matches. Each bucket emits at most one
edge per member rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.errors import InvalidRunError
from tillgrid.llm import corpus
from tillgrid.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    compute_star_edges,
)
from tillgrid.llm.tasks import Columns, map_groups, map_partitions, map_texts
from tillgrid.operators.joins import join_lookup, salted_join
from tillgrid.operators.ordering import first_per_key
from tillgrid.operators.reshape import union_all
from tillgrid.workspace import checkpoint, materialize

_BITS = 64
_SHARED_BLOCKS = 2
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    Buckets larger than ``bucket_limit`` are split further, which does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    bucket_limit: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= 2**self.max_distance <= self.bucket_limit:
            raise InvalidRunError(
                "SimHash needs shingles, and buckets of 2^max_distance or more"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

        The text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
        shingle is treated as a single shingle. Returns 0 for a text with no words.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[words[offset:] for offset in range(shingle_size)])
        )
        digests = map(xxhash.xxh64_digest, shingles, repeat(self.seed))
        bit_counts = np.zeros(_BITS, np.int64)
        while chunk := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, _BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint32)
        return int(
            np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view(">i8")[0]
        )


def find_near_duplicate_groups(
    docs_df: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the minimum ID in the row's connected component. Rows with a null ID are
    also matched, and a component containing only such rows has a null ``component_id``.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. Other columns are ignored. Empty input produces empty output.
    """
    grouped_df = _assign_groups(docs_df, simhash)
    component_ids_df = grouped_df.groupBy("group").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    labeled_df = salted_join(grouped_df, component_ids_df, ["group"], row_id=["doc"])
    return labeled_df.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs_df: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum ID is kept (nulls last), with ties broken by content hashes. Only rows
    with identical ID and text are sorted, and only after each task has deduplicated its own rows
    locally.
    """
    grouped_df = _assign_groups(docs_df, simhash)
    key_counts_df = grouped_df.groupBy("doc", "group").agg(F.count("*").alias("rows"))
    first_doc = F.min(F.struct(F.isnull("doc.doc_id"), "doc", "rows")).alias("first")
    canonical_df = checkpoint(
        key_counts_df.groupBy("group").agg(first_doc).select("first.doc", "first.rows")
    )
    unique_keys_df, duplicate_keys_df = (
        canonical_df.filter(condition).select("doc")
        for condition in ("rows = 1", "rows > 1")
    )
    excluded_keys_df = corpus.join_on_doc_key(
        grouped_df.select("doc").distinct(), unique_keys_df, "anti"
    )
    retained_df = corpus.exclude_documents(docs_df, excluded_keys_df)
    if duplicate_keys_df.isEmpty():
        return retained_df
    duplicates_df = join_lookup(
        corpus.to_keyed_rows(docs_df), duplicate_keys_df, ["doc"], "semi"
    )
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    return retained_df.union(
        first_per_key(duplicates_df, ["doc"], [tiebreaker]).select("row.*")
    )


def find_fingerprint_roots(
    fingerprints_df: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the minimum in its connected component."""
    refine_fn = partial(_refine_buckets, simhash.max_distance)
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    ).distinct()
    bucket_key = F.xxhash64("mask", F.expr("fingerprint & mask"))
    salt_columns = ["fingerprint"]
    bounded_dfs = []
    while True:
        bucketed_df = map_partitions(
            pending_df, refine_fn, "fingerprint bigint, mask bigint"
        )
        bucketed_df = materialize(bucketed_df, "blocks").withColumn(
            "bucket", bucket_key
        )
        bucket_sizes_df = bucketed_df.groupBy("bucket").agg(
            F.count_distinct("fingerprint").alias("members")
        )
        hot_buckets_df = checkpoint(
            bucket_sizes_df.filter(F.col("members") > simhash.bucket_limit).select(
                "bucket"
            )
        )
        if not hot_buckets_df.count():
            break
        bounded_dfs.append(
            salted_join(bucketed_df, hot_buckets_df, ["bucket"], "anti", salt_columns)
        )
        pending_df = (
            salted_join(bucketed_df, hot_buckets_df, ["bucket"], "semi", salt_columns)
            .drop("bucket")
            .distinct()
        )

    bucketed_df = union_all([*bounded_dfs, bucketed_df]).select("bucket", "fingerprint")
    edges_df = map_groups(
        bucketed_df,
        "bucket",
        partial(_find_similar_pairs, simhash.max_distance),
        EDGE_SCHEMA,
    )
    return find_connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def block_masks(fixed_mask: int, max_distance: int) -> list[int]:
    """Split the bits outside ``fixed_mask`` into blocks and OR each pair with ``fixed_mask``."""
    free_bits = [bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    num_blocks = max_distance + _SHARED_BLOCKS
    blocks = [
        sum(1 << bit for bit in free_bits[offset::num_blocks])
        for offset in range(num_blocks)
    ]
    return sorted(
        {fixed_mask | sum(pair) for pair in combinations(blocks, _SHARED_BLOCKS)}
    )


def _assign_groups(docs_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``group`` (its component's minimum fingerprint)."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["doc"], [
            simhash.fingerprint(text) for text in batch["text"].to_pylist()
        ]

    texts_df = docs_df.select(corpus.doc_key(), corpus.text_bytes())
    fingerprints_df = materialize(
        map_texts(
            texts_df,
            compute_fingerprints,
            f"{corpus.DOC_KEY_SCHEMA}, fingerprint bigint",
        ),
        "signed",
    )
    roots_df = find_fingerprint_roots(fingerprints_df, simhash)
    joined_df = salted_join(fingerprints_df, roots_df, ["fingerprint"], row_id=["doc"])
    group = F.coalesce("root", "fingerprint").alias("group")
    return materialize(joined_df.select("doc", "fingerprint", group), "groups")


def _refine_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy()
        for mask in np.unique(masks):
            refined_masks = np.array(
                block_masks(int(mask) % 2**_BITS, max_distance), np.uint64
            )
            members = fingerprints[masks == mask]
            yield np.repeat(members, len(refined_masks)), np.tile(
                refined_masks.view(np.int64), len(members)
            )


def _find_similar_pairs(max_distance: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compare all pairs within each bucket, vectorized across buckets, and yield star edges."""
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    indices = np.arange(len(buckets))
    offset = 1
    pairs = []
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        left = fingerprints[indices]
        right = fingerprints[indices + offset]
        is_similar = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        pairs.append((left[is_similar], right[is_similar]))
        offset += 1
    if pairs:
        yield compute_star_edges(*map(np.concatenate, zip(*pairs)))
