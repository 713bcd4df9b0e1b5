"""Deduplicate boilerplate lines shared by many documents, such as menus and licence notices.

Lines are shuffled as hashes, range-partitioned and sorted by hash, document and position, so the
first occurrence of each line is processed first. Only a compressed bitmap of the lines to keep is
joined back to each document. All steps use built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.llm import corpus
from tillgrid.llm.expressions import ascii_lower, index_range, let, strip_whitespace
from tillgrid.session import shuffle_partitions
from tillgrid.workspace import checkpoint, materialize

_HASH_BYTES = 16
_SLICES_PER_PARTITION = 4


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep_last: bool = False,
) -> DataFrame:
    """Build a run-length encoded keep bitmap, ``flips``, for each ``doc`` with lines to drop.

    The bitmap starts in the keep state and toggles at each zero-based line number in ``flips``:
    ``[2, 4]`` drops lines 2 and 3.

    A line's deduplication key is the line with whitespace trimmed and A-Z lowercased. A key of at
    least ``min_chars`` code points that appears in at least ``min_documents`` documents is dropped
    from all but the document with the lowest ``doc_id`` (the highest with ``keep_last``), which
    keeps every occurrence. Null ids sort lowest. Rows with the same id and text count as one
    document, and ties between different texts with the same id are broken by a hash of the text.
    """
    lines = materialize(_hash_lines(docs, min_chars), "lines")
    duplicates = _with_first_document(lines, keep_last).filter(
        (F.col("documents") >= min_documents) & (F.col("doc") != F.col("first"))
    )
    dropped_positions = duplicates.groupBy("doc").agg(
        F.collect_set("position").alias("dropped")
    )
    successors = F.transform("dropped", lambda position: position + 1)
    flips = F.concat(
        F.array_except("dropped", successors), F.array_except(successors, "dropped")
    )
    return dropped_positions.select("doc", F.sort_array(flips).alias("flips"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines using its keep bitmap.

    Returns ``doc_id``, the original ``n_lines``, ``n_dropped`` and the remaining ``text`` per row.
    Null or empty text counts as one empty line. Duplicate rows produce duplicate results, other
    columns are ignored, and empty input produces empty output.
    """

    def rebuild_text(lines: Column) -> Column:
        def build_result(positions: Column) -> Column:
            return F.struct(
                F.size(lines).cast("bigint").alias("n_lines"),
                (F.size(lines) - F.size(positions)).cast("bigint").alias("n_dropped"),
                F.array_join(
                    F.transform(positions, lambda i: F.get(lines, i)), "\n"
                ).alias("text"),
            )

        return let(_kept_positions(F.col("flips"), F.size(lines)), build_result)

    joined = corpus.join_on_doc_key(
        docs.select(corpus.doc_key(), corpus.text()), bitmaps
    )
    return joined.select(
        "doc.doc_id", F.inline(F.array(let(F.split("text", "\n"), rebuild_text)))
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    exploded_lines = F.posexplode(F.split(corpus.text(), "\n")).alias(
        "position", "line"
    )
    lines = docs.select(corpus.doc_key(), corpus.text()).select("doc", exploded_lines)
    key = strip_whitespace(F.col("line"))
    digest = F.unhex(F.substring(F.sha2(ascii_lower(key), 256), 1, 2 * _HASH_BYTES))
    return lines.filter(F.length(key) >= min_chars).select(
        digest.alias("hash"), "doc", "position"
    )


def _with_first_document(lines: DataFrame, keep_last: bool) -> DataFrame:
    """Add the ``first`` document containing each line and the count of ``documents`` containing it.

    Hot hashes that would skew a partition are salted into slices across several partitions. A
    window then covers only one slice, so both values are precomputed for those hashes.
    """
    # There are fewer hot hashes than shuffle partitions, which bounds the broadcast size.
    joined = lines.join(F.broadcast(_find_hot_hashes(lines, keep_last)), "hash", "left")
    n_slices = F.coalesce("slices", F.lit(1))
    salted = joined.withColumn("slice", F.pmod(F.xxhash64("doc", "position"), n_slices))

    doc_order = F.desc("doc") if keep_last else F.asc("doc")
    window = Window.partitionBy("hash", "slice").orderBy(doc_order, "position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = salted.repartitionByRange("hash", "slice").withColumn(
        "opens_document", ~F.col("doc").eqNullSafe(F.lag("doc").over(window))
    )
    return partitioned.select(
        "doc",
        "position",
        F.coalesce("first", F.first("doc").over(full_window)).alias("first"),
        F.coalesce("documents", F.count_if("opens_document").over(full_window)).alias(
            "documents"
        ),
    )


def _find_hot_hashes(lines: DataFrame, keep_last: bool) -> DataFrame:
    """Find hashes with more rows than an average partition and aggregate them before shuffling."""
    rows_per_partition = max(lines.count() / shuffle_partitions(lines.sparkSession), 1)
    hot_counts = (
        lines.groupBy("hash").count().filter(F.col("count") > rows_per_partition)
    )
    n_slices = F.ceil(
        F.col("count") / rows_per_partition * _SLICES_PER_PARTITION
    ).alias("slices")
    hot_lines = lines.join(F.broadcast(hot_counts.select("hash", n_slices)), "hash")
    first_doc = F.max("doc") if keep_last else F.min("doc")
    return checkpoint(
        hot_lines.groupBy("hash", "slices").agg(
            first_doc.alias("first"), F.count_distinct("doc").alias("documents")
        )
    )


def _kept_positions(flips: Column, n_lines: Column) -> Column:
    def decode_runs(boundaries: Column) -> Column:
        def expand_run(start: Column, i: Column) -> Column:
            return index_range(
                start, F.when(i % 2 == 0, F.get(boundaries, i + 1)).otherwise(start)
            )

        return F.flatten(F.transform(boundaries, expand_run))

    inner_boundaries = F.coalesce(flips, F.array().cast("array<int>"))
    return let(
        F.concat(F.array(F.lit(0)), inner_boundaries, F.array(n_lines)), decode_runs
    )
