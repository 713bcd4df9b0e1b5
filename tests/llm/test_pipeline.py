"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import (
    BENCHMARK_TEXT,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {i: generate_text(i, 50) for i in range(30)}
    dirty = {
        30: None,
        31: "too short",
        32: "spam " * 99,
        33: clean[4],
        34: clean[5] + " \n",
    }
    texts = clean | dirty | {35: f"{generate_text(35, 40)} {BENCHMARK_TEXT}"}
    data_dir = write_corpus(
        tmp_path, [(i, texts[i], "en", "abc"[i % 3]) for i in texts]
    )
    result = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    stages = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [stage.columns for stage in stages] == [
        *[columns] * 4,
        [*columns, "shard", "slot"],
    ]
    filtered, deduped, decontaminated, mixed, sharded = (
        sorted(row.doc_id for row in stage.collect()) for stage in stages
    )
    assert (filtered, deduped, decontaminated) == (
        [*clean, 33, 34, 35],
        [*clean, 35],
        [*clean],
    )
    # The budget is 45 documents: the first source is capped at 20, the others split the rest 2:1.
    assert Counter(i % 3 for i in mixed) == pytest.approx(
        {0: 20, 1: 50 / 3, 2: 25 / 3}, abs=0.99
    )
    assert sharded == mixed and all(row.text == texts[row.doc_id] for row in result)
    assert brute_force.has_contiguous_slots((row.shard, row.slot) for row in result)


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.filter_quality, set(range(9000, 9009))),
        (corpus_pipeline.remove_near_duplicates, {9001, 9002, 9003}),
        (corpus_pipeline.decontaminate, {9005}),
        (corpus_pipeline.mix_sources, {9000, 9001, 9002, 9003}),
        (corpus_pipeline.shard, set()),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd_corpus_dir, stage, lost):
    docs = documents(spark, [(*row, None) for row in make_edge_case_rows()], "source")
    result = stage(spark, docs, odd_corpus_dir)
    assert result.columns[: len(docs.columns)] == docs.columns
    output_rows = {(row.doc_id, row.text) for row in result.collect()}
    assert output_rows == {row for row in make_edge_case_rows() if row[0] not in lost}


def test_empty_corpus_produces_no_shards(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
