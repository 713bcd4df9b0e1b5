"""Exact substring deduplication across a corpus using partitioned suffix sorting.

A global suffix array would need one row per byte. Instead, suffixes are bucketed by an anchor hash
that identical windows share (see ``anchors``), and each bucket is sorted independently:

1. Shuffle the anchors without their text. Anchors that occur only once cannot match and are
   dropped.
2. Extract the fragments for the remaining anchors. Identical fragments within a batch are marked
   as duplicates immediately, and only the first is kept for further comparison.
3. Deduplicate the fragments in oversized buckets and rebucket them by wider anchors, so that even
   a very common passage does not skew a single task.
4. Sort each bucket's suffixes block by block (see ``suffix_sort``). Adjacent suffixes that share a
   prefix of a full window are duplicates.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.errors import InvalidRunError
from tillgrid.llm import corpus
from tillgrid.llm.anchors import iter_fragments
from tillgrid.llm.suffix_sort import SuffixSorter, substrings
from tillgrid.llm.tasks import (
    Columns,
    map_groups,
    map_texts,
    checkpoint_and_release_shuffles,
)
from tillgrid.llm.words import mix64
from tillgrid.operators.joins import Lookup, join_lookup
from tillgrid.operators.reshape import union_all
from tillgrid.workspace import checkpoint, materialize

MIN_BYTES = 200
BUCKET_LIMIT = 1024

_FRAGMENTS_PER_BATCH = 1 << 16
_ANCHOR_PIECE_BYTES = 4 << 20
# Periodic text has a fragment at nearly every byte, so candidates are tracked per 32-byte region.
_REGION_BITS = 5
_ANCHOR_SCHEMA = f"{corpus.DOC_KEY_SCHEMA}, start int, anchor bigint, recurs boolean"
_FRAGMENT_SCHEMA = (
    f"{corpus.DOC_KEY_SCHEMA}, start int, anchor bigint, text binary, copied_bytes int"
)
_SPAN_SCHEMA = f"{corpus.DOC_KEY_SCHEMA}, start int, end int"
_POSITION_COLUMNS = ("doc", "start")


def remove_repeated_spans(
    docs_df: DataFrame, min_bytes: int = MIN_BYTES, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and
    the remaining bytes in ``kept``.

    Duplicates may be in the same document or different ones. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. A span's ``start`` and ``end``
    are UTF-8 byte offsets and may split a character, so ``kept`` is binary. Buckets with more than
    ``bucket_limit`` fragments are split further, which does not affect the result.

    ``docs_df`` is scanned three times, so it should be a stored table with deterministic row order.

    Null text is treated as empty. Every row counts as an occurrence regardless of its ID, so
    duplicate rows match each other. Other columns are ignored. Empty input produces empty output.
    """
    if min_bytes < 1 or bucket_limit < 1:
        raise InvalidRunError(
            "the length of a repeat and the bucket limit must be positive"
        )
    texts_df = docs_df.select(corpus.doc_key(), corpus.text_bytes())
    anchor_widths = sorted({-(-min_bytes // 2), min_bytes - min_bytes // 10, min_bytes})

    candidates_df = corpus.join_on_doc_key(
        texts_df,
        _find_candidate_regions(texts_df, min_bytes, anchor_widths[0]),
        "inner",
    )
    split_fn = partial(_split_documents, min_bytes, anchor_widths[0])
    fragments, known_spans_df = _materialize_fragments(
        map_texts(candidates_df, split_fn, _FRAGMENT_SCHEMA)
    )
    fragments, duplicate_span_dfs = _thin_buckets(
        fragments, min_bytes, anchor_widths[1:], bucket_limit
    )

    repeated_spans_df = map_groups(
        fragments, "anchor", partial(_find_repeated_spans, min_bytes), _SPAN_SCHEMA
    )
    doc_spans_df = checkpoint_and_release_shuffles(
        _collect_spans_by_document(
            union_all([repeated_spans_df, known_spans_df, *duplicate_span_dfs]),
            min_bytes,
        )
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary"
    return map_texts(
        corpus.join_on_doc_key(texts_df, doc_spans_df), _remove_spans, schema
    )


def _find_candidate_regions(
    texts_df: DataFrame, window: int, anchor_width: int
) -> DataFrame:
    """Return each document's regions (``stretches``) where a fragment with a repeated anchor starts."""

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        salts = batch["doc"].field("text_hash").to_numpy()
        for rows, anchors, starts, _ in _iter_fragment_batches(
            batch["text"].to_pylist(), window, anchor_width
        ):
            _, first_indices, inverse, counts = np.unique(anchors, True, True, True)
            # Only an anchor's first occurrence in the batch needs global matching. Salt the rest.
            shuffle_keys = mix64(
                (salts[rows] + np.arange(len(rows))).view(np.uint64)
            ).view(np.int64)
            shuffle_keys[first_indices] = anchors[first_indices]
            yield batch["doc"].take(rows), starts, shuffle_keys, counts[inverse] > 1

    anchors_df = map_texts(
        texts_df, extract_anchors, _ANCHOR_SCHEMA, _ANCHOR_PIECE_BYTES
    )
    is_repeated = F.count("*").over(Window.partitionBy("anchor")) > 1
    repeated_df = anchors_df.withColumn("recurs", F.col("recurs") | is_repeated).filter(
        "recurs"
    )
    regions = F.collect_set(F.shiftright("start", _REGION_BITS)).alias("stretches")
    return checkpoint_and_release_shuffles(repeated_df.groupBy("doc").agg(regions))


def _iter_fragment_batches(
    texts: Iterable[bytes], window: int, anchor_width: int
) -> Iterator[Iterator[np.ndarray]]:
    """Yield batches of fragments as arrays of text index, anchor, start offset and end offset."""
    batch, batch_size = [], 0
    for row, text in enumerate(texts):
        for anchors, starts, ends in iter_fragments(text, window, anchor_width):
            batch.append((np.full(len(starts), row), anchors, starts, ends))
            batch_size += len(starts)
            if batch_size >= _FRAGMENTS_PER_BATCH:
                yield map(np.concatenate, zip(*batch))
                batch, batch_size = [], 0
    if batch:
        yield map(np.concatenate, zip(*batch))


def _split_documents(
    window: int, anchor_width: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Extract the fragments that start in each document's candidate regions (``stretches``)."""
    texts = batch["text"].to_pylist()
    regions = batch["stretches"]
    region_rows = np.repeat(np.arange(len(batch)), regions.value_lengths().to_numpy())
    candidate_keys = (region_rows << 32) + regions.flatten().to_numpy()
    for rows, anchors, starts, ends in _iter_fragment_batches(
        texts, window, anchor_width
    ):
        is_candidate = np.isin((rows << 32) + (starts >> _REGION_BITS), candidate_keys)
        rows = rows[is_candidate]
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        yield batch["doc"].take(rows), starts, anchors[
            is_candidate
        ], *_deduplicate_slices(texts, rows, starts, ends)


def _split_fragments(
    window: int, anchor_width: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Split fragments into smaller ones using a wider anchor."""
    texts = batch["text"].to_pylist()
    base_offsets = batch["start"].to_numpy()
    for rows, anchors, starts, ends in _iter_fragment_batches(
        texts, window, anchor_width
    ):
        content_columns = _deduplicate_slices(texts, rows, starts, ends)
        yield batch["doc"].take(rows), base_offsets[
            rows
        ] + starts, anchors, *content_columns


def _deduplicate_slices(texts: list[bytes], *index_arrays: np.ndarray) -> Columns:
    """Return each slice's bytes (None after the first occurrence) and length (None if unique)."""
    slices = [
        texts[row][start:end]
        for row, start, end in zip(*(array.tolist() for array in index_arrays))
    ]
    counts = Counter(slices)
    duplicate_lengths = [
        len(content) if counts[content] > 1 else None for content in slices
    ]
    return [
        content if counts.pop(content, 0) else None for content in slices
    ], duplicate_lengths


def _materialize_fragments(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize fragments and return those left to compare and the spans of known duplicates."""
    materialized_df = materialize(df, "fragments")
    end = (F.col("start") + F.col("copied_bytes")).alias("end")
    known_spans_df = materialized_df.filter(F.isnotnull("copied_bytes")).select(
        *_POSITION_COLUMNS, end
    )
    return (
        materialized_df.filter(F.isnotnull("text")).drop("copied_bytes"),
        known_spans_df,
    )


def _thin_buckets(
    fragments: DataFrame, window: int, anchor_widths: list[int], bucket_limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized buckets and return the resulting fragments and the duplicate spans found.

    Each pass deduplicates the fragments in oversized buckets and splits them at the next anchor
    width, preserving every distinct window. At the last width a fragment is a single window, so
    deduplication leaves one per anchor.
    """
    bounded_dfs, duplicate_span_dfs = [], []
    for anchor_width in [*anchor_widths, None]:
        bucket_sizes_df = fragments.groupBy("anchor").count()
        hot_anchors_df = checkpoint(
            bucket_sizes_df.filter(F.col("count") > bucket_limit).select("anchor")
        )
        if not hot_anchors_df.count():
            break
        lookup = Lookup.measure(hot_anchors_df)
        bounded_dfs.append(
            lookup.join_to(fragments, ["anchor"], "anti", _POSITION_COLUMNS)
        )
        skewed_df = lookup.join_to(fragments, ["anchor"], "semi", _POSITION_COLUMNS)

        first_position = F.min(F.struct(*_POSITION_COLUMNS)).alias("first")
        deduped_df = skewed_df.groupBy("anchor", "text").agg(
            first_position, F.count("*").alias("copies")
        )
        deduped_df = materialize(
            deduped_df.select("first.*", "anchor", "text", "copies"), "merged"
        )
        duplicate_texts_df = deduped_df.filter(F.col("copies") > 1).select("text")
        end = (F.col("start") + F.length("text")).alias("end")
        duplicate_span_dfs.append(
            join_lookup(
                skewed_df, duplicate_texts_df, ["text"], "semi", _POSITION_COLUMNS
            ).select(*_POSITION_COLUMNS, end)
        )

        fragments = deduped_df.drop("copies")
        if anchor_width:
            split_fn = partial(_split_fragments, window, anchor_width)
            fragments, known_spans_df = _materialize_fragments(
                map_texts(fragments, split_fn, _FRAGMENT_SCHEMA)
            )
            duplicate_span_dfs.append(known_spans_df)
    return union_all([*bounded_dfs, fragments]), duplicate_span_dfs


def _find_repeated_spans(window: int, block: pa.RecordBatch) -> Iterator[Columns]:
    """Find the spans of repeated windows in a batch of complete fragment buckets."""
    encoded = block["text"].dictionary_encode()
    unique_texts = encoded.dictionary.to_pylist()
    text_ids = encoded.indices.to_numpy()
    data = b"".join(unique_texts)
    lengths = np.array([len(text) for text in unique_texts])
    offsets = np.cumsum(lengths) - lengths
    # Identical fragments share one set of suffixes, so each of those has multiple occurrences.
    suffix_text_ids, suffixes = _expand_ranges(offsets, lengths - window + 1)
    is_repeated = np.zeros(len(data) + 1, bool)
    is_repeated[suffixes] = (np.bincount(text_ids) > 1)[suffix_text_ids]

    windows = substrings(data, window)
    previous_suffix = suffixes[:0]
    for bucket in SuffixSorter(data).buckets(suffixes):
        sorted_suffixes = np.concatenate([previous_suffix, bucket])
        prefixes = windows[sorted_suffixes]
        matches = np.flatnonzero(prefixes[1:] == prefixes[:-1])
        is_repeated[sorted_suffixes[matches]] = is_repeated[
            sorted_suffixes[matches + 1]
        ] = True
        previous_suffix = sorted_suffixes[-1:]

    suffix_text_ids = suffix_text_ids[is_repeated[suffixes]]
    suffixes = suffixes[is_repeated[suffixes]]
    is_span_start = (np.diff(suffixes, prepend=-2) > 1) | (
        np.diff(suffix_text_ids, prepend=-1) > 0
    )
    first_suffixes = suffixes[is_span_start]
    last_suffixes = suffixes[np.roll(is_span_start, -1)]
    span_bounds = np.searchsorted(
        suffix_text_ids[is_span_start], np.arange(len(unique_texts) + 1)
    )
    rows, span_indices = _expand_ranges(
        span_bounds[text_ids], np.diff(span_bounds)[text_ids]
    )
    shifts = block["start"].to_numpy()[rows] - offsets[text_ids[rows]]
    yield block["doc"].take(rows), first_suffixes[span_indices] + shifts, last_suffixes[
        span_indices
    ] + shifts + window


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def _collect_spans_by_document(spans_df: DataFrame, window: int) -> DataFrame:
    """Collect each document's spans into a sorted array.

    Spans that start in the same ``window``-sized bin always overlap, so they are merged first.
    """
    binned_spans = spans_df.groupBy("doc", F.floor(F.col("start") / window))
    merged_df = binned_spans.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merged_df.groupBy("doc").agg(sorted_spans.alias("spans"))


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    texts = batch["text"].to_pylist()
    removed_spans = []
    cleaned_texts = []
    for text, doc_spans in zip(texts, batch["spans"]):
        spans = _merge_spans(doc_spans.values) if doc_spans.is_valid else []
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        removed_spans.append(spans)
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    yield batch["doc"].field("doc_id"), list(
        map(len, texts)
    ), removed_spans, cleaned_texts


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted by start offset."""
    starts, ends = (field.to_numpy() for field in spans.flatten())
    max_ends = np.maximum.accumulate(ends)
    is_span_start = np.concatenate(([True], starts[1:] > max_ends[:-1]))
    return list(
        zip(
            starts[is_span_start].tolist(),
            max_ends[np.roll(is_span_start, -1)].tolist(),
        )
    )
