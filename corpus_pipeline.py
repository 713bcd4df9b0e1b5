"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes the session, the previous stage's output and the input table directory. Its result
is written to Parquet and read back, so losing an executor never recomputes an earlier stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillgrid.llm.corpus import read_corpus
from tillgrid.llm.decontamination import drop_contaminated
from tillgrid.llm.mixing import CorpusMix
from tillgrid.llm.quality import drop_low_quality
from tillgrid.llm.queries import MIX, SHARDS
from tillgrid.llm.sharding import assign_shards, uniform_shard_weights
from tillgrid.llm.simhash import drop_near_duplicates
from tillgrid.session import build_session
from tillgrid.workspace import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are dropped as too short."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, also removing exact duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents without words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, to meet per-source targets.

    Null is treated as a separate source.
    """
    return CorpusMix(docs, MIX).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``. A document sampled twice gets two slots in the same shard."""
    return assign_shards(docs, uniform_shard_weights(SHARDS))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing one table each to ``output`` or shared storage.

    Extra columns in ``documents`` are passed through. Empty input produces empty output.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
