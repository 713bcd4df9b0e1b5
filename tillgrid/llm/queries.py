"""Predefined report queries that run each operator on ``documents`` with production settings.

Texts and ids returned by an operator are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.llm import corpus
from tillgrid.llm.corpus import read_corpus
from tillgrid.llm.decontamination import benchmark_overlap
from tillgrid.llm.encoding import TokenizerConfig, resolve_tokenizer_path
from tillgrid.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tillgrid.llm.mixing import CorpusMix, MixSettings, cyclic_weights
from tillgrid.llm.quality import REPETITIVE, TOO_SHORT, quality_report
from tillgrid.llm.repeated_spans import remove_repeated_spans
from tillgrid.llm.sharding import assign_shards, uniform_shard_weights, rendezvous_shard
from tillgrid.llm.simhash import find_near_duplicate_groups
from tillgrid.llm.token_counts import count_tokens, read_vocabulary
from tillgrid.llm.token_store import write_token_store
from tillgrid.llm.toxicity import DEFAULT_THRESHOLD, toxicity_report
from tillgrid.workspace import scratch_folder

SHARDS = 40
MIX = MixSettings(cyclic_weights((5, 2, 1)), budget=1.5, max_passes=2, shards=SHARDS)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
WORD_PIECE_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the matching items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return benchmark_overlap(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read each one back through the store's index."""
    config = TokenizerConfig.from_file(
        resolve_tokenizer_path(TOKENIZER_FILE), END_ID, by_word=True
    )
    store = write_token_store(
        read_corpus(spark, data_dir), scratch_folder(spark, "ids"), config
    )
    fetched = store.fetch(store.keys(spark), id_type="<u4")
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic quality metrics and whether it passes the rule cascade."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    report = quality_report(read_corpus(spark, data_dir), measures=metrics)
    metric_cols = {name: F.col(name) for name in metrics}
    base_failed = TOO_SHORT.rejects(metric_cols) | REPETITIVE.rejects(metric_cols)
    return report.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's assignment across 40 shards and its shard if one more were added."""
    digests = read_corpus(spark, data_dir).select(
        corpus.doc_id(),
        (F.octet_length(corpus.text()).cast("bigint") + 16).alias("size"),
        F.crc32(corpus.text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = rendezvous_shard(F.col("doc_id"), uniform_shard_weights(SHARDS + 1))
    return assign_shards(digests, uniform_shard_weights(SHARDS)).withColumn(
        "grown_shard", new_shard
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate group.

    Groups are connected components, linking fingerprints within a Hamming distance of 2.
    """
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, weighted 5:2:1."""
    return CorpusMix(read_corpus(spark, data_dir), MIX).report()


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(WORD_PIECE_FILE))
    return count_tokens(read_corpus(spark, data_dir), vocabulary)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_spans(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the ids in training."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity_report(read_corpus(spark, data_dir), train_labels).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after line deduplication.

    Long lines shared by five or more documents are kept only in the last of them.
    """
    docs = read_corpus(spark, data_dir)
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, keep_last=True))
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def _is_held_out() -> Column:
    return F.crc32(corpus.doc_id().cast("string")) % 3 == 1
