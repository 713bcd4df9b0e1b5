from collections import Counter
from dataclasses import replace

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tillgrid.llm.mixing import (
    CorpusMix,
    MixSettings,
    weights_by_source,
    cyclic_weights,
)

# Sources are listed in code point order, with null last.
DOC_COUNTS_BY_SOURCE = {"": 4, "B": 30, "a": 90, "é": 25, None: 40}
DOC_SOURCES = [
    source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [(i, generate_text(i, i % 37), source) for i, source in enumerate(DOC_SOURCES)]
SOURCE_SIZES = {
    name: sum(i % 37 for i, _, source in ROWS if source == name)
    for name in DOC_COUNTS_BY_SOURCE
}
TARGETS = brute_force.compute_mix_targets(
    SOURCE_SIZES, dict(zip(SOURCE_SIZES, [5, 2, 1, 5, 2])), 1.5, 2
)

BLOCK_TOKENS = 8
SETTINGS = MixSettings(
    cyclic_weights([5, 2, 1]), 1.5, 2, 7, block_tokens=BLOCK_TOKENS, min_blocks=1
)


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMix(documents(spark, ROWS, "source"), SETTINGS)


def test_each_source_is_within_one_block_of_target(mix):
    sampled_tokens = Counter()
    for row in mix.report().collect():
        source = DOC_SOURCES[row.doc_id]
        assert (row.size, row.source_size) == (row.doc_id % 37, SOURCE_SIZES[source])
        assert row.target == pytest.approx(TARGETS[source])
        assert (
            row.size * (row.target > row.source_size + BLOCK_TOKENS)
            <= row.taken
            <= 2 * row.size
        )
        sampled_tokens[source] += row.taken
    assert sampled_tokens == pytest.approx(TARGETS, abs=BLOCK_TOKENS)


def test_quotas_match_sainte_lague_allocation(mix):
    num_blocks = round(sum(TARGETS.values()) / BLOCK_TOKENS)
    block_caps = {
        name: -(-2 * size // BLOCK_TOKENS) for name, size in SOURCE_SIZES.items()
    }
    block_sources = brute_force.allocate_sainte_lague(TARGETS, num_blocks, block_caps)
    expected = Counter(
        (i * 7 // num_blocks, source) for i, source in enumerate(block_sources)
    )
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas().collect()
    } == expected


def test_blocks_are_full_unless_source_is_exhausted(mix):
    blocks = mix.slices().groupBy("block", "source").sum("tokens").collect()
    assert sorted(block for block, *_ in blocks) == list(range(len(blocks)))
    partial_block_sources = [
        source for _, source, tokens in blocks if tokens != BLOCK_TOKENS
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    assert all(
        TARGETS[source] == 2 * SOURCE_SIZES[source] for source in partial_block_sources
    )


def test_samples_whole_documents_without_python_udfs(spark, mix):
    sampled_df = mix.documents()
    assert sampled_df.columns == documents(spark, [], "source").columns
    counts = Counter(normalize_rows(sampled_df.select("doc_id", "text", "source")))
    assert set(counts) <= set(ROWS) and max(counts.values()) == 2
    for name, target in TARGETS.items():
        words = sum(
            i % 37 * count for (i, _, source), count in counts.items() if source == name
        )
        assert words == pytest.approx(target, abs=36 + BLOCK_TOKENS)
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_report_documents_and_quotas_are_consistent_with_slices(mix):
    tokens = Counter()
    midpoint_counts = Counter()
    blocks = set()
    for span in mix.slices().collect():
        tokens[span.doc_id] += span.tokens
        midpoint_counts[span.doc_id] += (
            span.start <= span.doc_id % 37 // 2 < span.start + span.tokens
        )
        blocks.add((span.shard, span.source, span.block))
    assert Counter({row.doc_id: row.taken for row in mix.report().collect()}) == tokens
    assert Counter(row.doc_id for row in mix.documents().collect()) == midpoint_counts
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas().collect()}
    assert Counter(block[:2] for block in blocks) == quotas


def test_samples_whole_documents_without_shuffle(mix, capsys):
    mix.documents().explain("formatted")
    assert ") Exchange" not in capsys.readouterr().out


def test_samples_same_documents_without_broadcast(mix, request):
    expected = normalize_rows(mix.documents())
    request.getfixturevalue("as_if_large")
    assert normalize_rows(mix.documents()) == expected


@pytest.mark.usefixtures("as_if_large")
def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    docs = documents(spark, ROWS[::-1], "source", partitions=1)
    assert normalize_rows(CorpusMix(docs, SETTINGS).report()) == normalize_rows(
        mix.report()
    )
    assert normalize_rows(
        CorpusMix(docs, replace(SETTINGS, seed=1)).report()
    ) != normalize_rows(mix.report())


def test_single_epoch_samples_each_edge_case_row_of_weighted_source_once(spark):
    rows = [(*row, "web") for row in make_edge_case_rows()]
    docs = documents(
        spark, [*rows, (1, "never taken", "spam"), (2, None, None)], "source"
    )
    edge_case_mix = CorpusMix(docs, MixSettings(weights_by_source({"web": 0.3})))
    rows_with_words = [row for row in rows if brute_force.words(row[1])]
    sampled_df = edge_case_mix.documents().select("doc_id", "text", "source")
    assert normalize_rows(sampled_df) == normalize_rows(rows_with_words)
    report = edge_case_mix.report().collect()
    assert len(report) == len(rows) + 2
    assert all(row.taken == (0 if row.doc_id == 1 else row.size) for row in report)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]], ids=["no rows", "no words"])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    empty_mix = CorpusMix(documents(spark, rows, "source"), SETTINGS)
    assert normalize_rows(empty_mix.report()) == [(1, 0, 0, 0.0, 0)] * len(rows)
    assert empty_mix.documents().count() == 0
