"""End-to-end tests of the report queries against SQL definitions or brute-force references."""

import hashlib
import inspect
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.llm import brute_force
from tests.test_recovery import losing_shuffle_files
from tillgrid.definitions import load_sql_definition
from tillgrid.llm import queries
from tillgrid.llm.encoding import resolve_tokenizer_path

ALL_QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(params=["tiny_dir", "odd_corpus_dir"])
def data_dir(request, spark):
    """Yield realistic data, or edge-case data with broadcasts disabled and shuffle file loss."""
    if request.param == "tiny_dir":
        yield request.getfixturevalue("tiny_dir")
        return
    request.getfixturevalue("as_if_large")
    with losing_shuffle_files(spark):
        yield request.getfixturevalue("odd_corpus_dir")


def column(data_dir, name, table="documents") -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id")
    return dict(zip(rows["doc_id"].to_pylist(), rows[name].to_pylist()))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.quality_verdicts,
        queries.common_line_removal,
    ],
)
def test_query_matches_sql_definition(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_sql_definition(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected)


def test_stored_token_ids_match_tokenizer_output(spark, data_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    expected, offset = [], 0
    for doc_id, text in column(data_dir, "text").items():
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_sorted_tuples(queries.stored_token_ids(spark, data_dir)) == expected


def test_all_documents_are_assigned_and_resharding_moves_only_to_new_shard(
    spark, data_dir
):
    rows = to_sorted_tuples(queries.shard_placement(spark, data_dir))
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in column(data_dir, "text").items()
    }
    digests = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in rows] == digests
    assert brute_force.has_contiguous_slots(row[4:6] for row in rows)
    assert all(
        shard in range(40) and new_shard in (shard, 40)
        for *_, shard, _, new_shard in rows
    )


def test_fingerprints_and_components_match_brute_force(spark, data_dir):
    simhashes = {
        i: brute_force.fingerprint(text) for i, text in column(data_dir, "text").items()
    }
    groups = brute_force.group_by_hamming_distance(simhashes.values(), 2)
    expected = [
        (
            doc_id,
            f"{simhash:016x}",
            min(i for i in simhashes if simhashes[i] in groups[simhash]),
        )
        for doc_id, simhash in simhashes.items()
    ]
    assert to_sorted_tuples(queries.simhash_groups(spark, data_dir)) == expected


def test_sources_meet_their_targets(spark, data_dir):
    source_by_doc = column(data_dir, "source")
    sizes = Counter()
    sampled_tokens = Counter()
    for doc_id, text in column(data_dir, "text").items():
        sizes[source_by_doc[doc_id]] += len(brute_force.words(text))
    sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(sources, [5, 2, 1] * len(sizes))), 1.5, 2
    )
    for row in queries.source_mix(spark, data_dir).collect():
        source = source_by_doc[row.doc_id]
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[source], targets[source])
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[source] += row.taken
    assert sampled_tokens == pytest.approx(targets, rel=0.005, abs=1)


def test_token_count_is_at_least_word_count(spark, data_dir):
    rows = to_sorted_tuples(queries.word_piece_counts(spark, data_dir))
    assert [row[0] for row in rows] == list(column(data_dir, "text"))
    assert all(unknown <= words <= tokens for _, words, tokens, unknown in rows)


def test_repeated_span_counts_and_digests_match_brute_force(spark, data_dir):
    deduped_docs = brute_force.without_repeats(
        list(column(data_dir, "text").items()), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in deduped_docs
    ]
    assert to_sorted_tuples(queries.repeated_span_removal(spark, data_dir)) == expected


def test_toxicity_classifier_exceeds_f1_threshold_on_holdout(spark, medium_dir):
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    labels = column(medium_dir, "toxic", "labels")
    holdout = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted * labels[row.doc_id] for row in holdout)
    assert (
        2 * true_positives / sum(row.predicted + labels[row.doc_id] for row in holdout)
        > 0.75
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_produces_empty_report(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
