"""Benchmark contamination detection using a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles. With shingles ordered by ascending corpus
frequency, full containment needs a prefix of only one: a document without the rarest shingle can't
contain the window. Documents are joined to windows on that token alone, length and position filters
prune invalid alignments, and the remaining candidates are verified word for word. Windows shared by
many items, such as an instruction before every question, are deduplicated before the search.

Texts are never shuffled. Each task filters its shingles through a fixed-size bitmap and emits only
the matches. A larger benchmark lets more through, which affects run time but not accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.numbers import null_to_zero
from tillgrid.llm import corpus
from tillgrid.llm.expressions import covered_length
from tillgrid.llm.tasks import Columns, map_texts
from tillgrid.llm.words import TokenizedTexts, shingle_hashes
from tillgrid.operators.joins import join_lookup
from tillgrid.workspace import checkpoint, materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Log2 of the shingle filter's size in bits: 2^26 bits is 8 MiB.
BITMAP_SIZE_LOG2 = 26

_PROBES_PER_BATCH = 20_000
_PROBE_SCHEMA = f"{corpus.DOC_KEY_SCHEMA}, n_words int, position int, shingle bigint, lead int, context binary"


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = 5,
    sieve_power: int = BITMAP_SIZE_LOG2,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``items`` and ``contaminated`` per row.

    ``benchmark`` has ``item_id`` and ``text``. Words are split by ``TokenizedTexts``. A window is
    any ``window_words`` consecutive words of an item, or the whole item if it is shorter. A word is
    a hit if it lies within an occurrence of a window. A document is contaminated if it has hits
    covering at least ``min_hit_percent`` of its words. ``items`` holds item IDs as sorted strings.

    Null or empty text in either input has no words. Items that share an ID count once, and items
    with a null ID produce hits but aren't listed. Duplicate rows in ``docs`` get duplicate results,
    including those with null IDs. Other columns are ignored, and empty input gives empty output.
    """
    overlap = _compute_overlap(
        docs, benchmark, window_words, min_hit_percent, sieve_power
    )
    return overlap.select("doc.doc_id", "n_words", "n_hit", "items", "contaminated")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    overlap = _compute_overlap(
        docs, benchmark, window_words, min_hit_percent, BITMAP_SIZE_LOG2
    )
    return corpus.exclude_documents(docs, overlap.filter("contaminated"))


class _ShingleFilter:
    """A broadcast bitmap for shingle membership, with few false positives and no false negatives."""

    def __init__(
        self, shingles: DataFrame, widths: Sequence[int], size_log2: int
    ) -> None:
        bit_index = F.shiftrightunsigned("shingle", 64 - size_log2)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        # At most one row per 64 bits of the bitmap is collected to the driver.
        sparse_bitmap = (
            shingles.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(mask)).toArrow()
        )
        bitmap = np.zeros(max(1 << size_log2 >> 6, 1), "<i8")
        bitmap[sparse_bitmap[0].to_numpy()] = sparse_bitmap[1].to_numpy()
        self._bitmap = shingles.sparkSession.sparkContext.broadcast(
            bitmap.view(np.uint8)
        )
        self._shift = np.uint64(64 - size_log2)
        self._widths = widths

    def sift(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each width with the text indices, word offsets and hashes of matching shingles."""
        hashes = words.hashes()
        for width in self._widths:
            shingles = shingle_hashes(hashes, width)
            bit_indices = (shingles >> self._shift).view(np.int64)
            starts = np.flatnonzero(
                (self._bitmap.value[bit_indices >> 3] >> (bit_indices & 7)) & 1
            )
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            valid = starts + width <= words.bounds[text_indices + 1]
            yield width, text_indices[valid], starts[valid], shingles[
                starts[valid]
            ].view(np.int64)


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_hit_percent: float,
    size_log2: int,
) -> DataFrame:
    texts = docs.select(corpus.doc_key(), corpus.text_bytes())
    windows = _build_benchmark_windows(benchmark, window_words)
    exploded_shingles = F.posexplode("shingles").alias("offset", "shingle")
    tokens = (
        windows.drop("item_id").distinct().select("window", "length", exploded_shingles)
    )
    widths = windows.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct()
    widths = [width for (width,) in widths.collect()]

    prefixes = _select_prefix_tokens(
        tokens, texts, _ShingleFilter(tokens, widths, size_log2)
    )
    probe_batch = partial(
        _probe_shingles, _ShingleFilter(prefixes, widths, size_log2), window_words
    )
    probes = materialize(map_texts(texts, probe_batch, _PROBE_SCHEMA), "probes")

    hits = _aggregate_hits(
        _find_occurrences(probes.filter(F.isnotnull("position")), prefixes), windows
    )
    n_words = F.col("n_words").cast("bigint")
    n_hit = null_to_zero("n_hit")
    doc_lengths = probes.filter(F.isnull("position"))
    return corpus.join_on_doc_key(doc_lengths, hits).select(
        "doc",
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` per ``item_id``, with its word ``length`` and ``shingles``."""

    def extract_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"].to_pylist())
        hashes, rows = words.hashes(), []
        for item_id, item_start, item_end in zip(
            batch["item_id"], words.bounds, words.bounds[1:]
        ):
            length = min(item_end - item_start, window_words)
            width = min(length, SHINGLE_WORDS)
            for start in range(
                item_start, item_end - length + 1 if length else item_start
            ):
                shingles = shingle_hashes(hashes[start : start + length], width).view(
                    np.int64
                )
                rows.append(
                    (item_id, words.phrase(start, start + length), length, shingles)
                )
        if rows:
            yield zip(*rows)

    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), corpus.text_bytes()
    )
    schema = "item_id string, window binary, length int, shingles array<bigint>"
    return checkpoint(map_texts(items, extract_windows, schema).distinct())


def _select_prefix_tokens(
    tokens: DataFrame, texts: DataFrame, prefilter: _ShingleFilter
) -> DataFrame:
    """Select each window's prefix token: its least frequent shingle across ``texts``."""

    def count_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for *_, shingles in prefilter.sift(TokenizedTexts(batch["text"].to_pylist())):
            yield np.unique(shingles, return_counts=True)

    counts = map_texts(
        texts.select("text"), count_shingles, "shingle bigint, times bigint"
    )
    counts = checkpoint(counts.groupBy("shingle").agg(F.sum("times").alias("times")))
    tokens_with_counts = join_lookup(tokens, counts, ["shingle"], row_id=["window"])
    rarest = F.min(F.struct(null_to_zero("times"), "shingle", "offset")).alias("rarest")
    prefixes = tokens_with_counts.groupBy("window", "length").agg(rarest)
    return checkpoint(
        prefixes.select("*", "rarest.shingle", "rarest.offset").drop("rarest")
    )


def _probe_shingles(
    prefilter: _ShingleFilter, window_words: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit one null-position row per text, plus one row per candidate prefix shingle.

    Each candidate's ``context`` has the words a window around it could cover; ``lead`` precede it.
    """
    words = TokenizedTexts(batch["text"].to_pylist())
    doc_lengths = np.diff(words.bounds)
    yield batch["doc"], doc_lengths, *[[None] * len(batch)] * 4
    for width, *matches in prefilter.sift(words):
        margin = window_words - width if width == SHINGLE_WORDS else 0
        for i in range(0, len(matches[0]), _PROBES_PER_BATCH):
            text_indices, starts, shingles = (
                column[i : i + _PROBES_PER_BATCH] for column in matches
            )
            context_starts = np.maximum(starts - margin, words.bounds[text_indices])
            context_ends = np.minimum(
                starts + width + margin, words.bounds[text_indices + 1]
            )
            contexts = list(
                map(words.phrase, context_starts.tolist(), context_ends.tolist())
            )
            keys = batch["doc"].take(text_indices)
            positions = starts - words.bounds[text_indices]
            yield keys, doc_lengths[
                text_indices
            ], positions, shingles, starts - context_starts, contexts


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates and return the word ``span`` of each exact ``window`` match per ``doc``."""
    candidates = join_lookup(
        probes, prefixes, ["shingle"], "inner", row_id=["doc", "position"]
    )
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    is_long_enough = F.col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    context = F.split(F.col("context").cast("string"), " ")
    aligned_text = F.array_join(
        F.slice(context, F.col("lead") - F.col("offset") + 1, length), " "
    )
    is_match = F.when(
        is_long_enough & in_bounds, aligned_text == F.col("window").cast("string")
    )
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    return candidates.filter(is_match).select("doc", "window", span.alias("span"))


def _aggregate_hits(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate occurrences per ``doc`` into ``n_hit`` and the matched benchmark ``items``."""
    window_items = windows.select("window", "item_id")
    item_hits = join_lookup(
        occurrences, window_items, ["window"], "inner", row_id=["doc", "span"]
    )
    return item_hits.groupBy("doc").agg(
        covered_length(F.collect_set("span")).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
