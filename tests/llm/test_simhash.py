import random
import re
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.sample_tables import make_dataframe
from tillgrid.llm.components import EDGE_SCHEMA, find_connected_components
from tillgrid.llm.simhash import (
    SimHash,
    block_masks,
    drop_near_duplicates,
    find_fingerprint_roots,
    find_near_duplicate_groups,
)

BASE_TEXT = generate_text(1, 900)
ROWS = [
    *((i, f"{BASE_TEXT} {generate_text(i, i % 4)}") for i in range(20, 60)),
    (7, BASE_TEXT.replace("\n", " \t").replace("k", "K")),
    (None, BASE_TEXT),
    *make_edge_case_rows(),
]


def expected_groups():
    fingerprints = [brute_force.fingerprint(text) for _, text in ROWS]
    groups = brute_force.group_by_hamming_distance(fingerprints, 2)
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        ids = [
            row[0]
            for row, other in zip(ROWS, fingerprints)
            if other in groups[fingerprint]
        ]
        yield doc_id, fingerprint, min(set(ids) - {None}, default=None), groups[
            fingerprint
        ]


def test_groups_match_brute_force(spark):
    result = find_near_duplicate_groups(documents(spark, ROWS)).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result
    ]
    assert normalize_rows(unsigned_rows) == normalize_rows(
        row[:3] for row in expected_groups()
    )
    assert (
        len({fingerprint for _, fingerprint, component in result if component == 7}) > 3
    )


def test_keeps_one_row_per_group_and_shuffles_texts_once(spark, capsys):
    docs = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    min_id_by_group = {group: (min_id,) for *_, min_id, group in expected_groups()}
    assert normalize_rows(deduped_df.select("doc_id")) == normalize_rows(
        min_id_by_group.values()
    )
    deduped_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput.*(?:row|text)#", capsys.readouterr().out))
        == 1
    )


@pytest.mark.parametrize("large", [False, True])
def test_texts_with_unique_ids_are_never_sorted(spark, capsys, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    deduped_df = drop_near_duplicates(
        documents(spark, [(i, generate_text(i % 4, 50)) for i in range(12)])
    )
    deduped_df.explain("formatted")
    plan_nodes = re.findall(
        r"\) (Exchange|Sort)\nInput.*(?:row|text)#", capsys.readouterr().out
    )
    assert plan_nodes == ["Exchange"] * large
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2, 3]


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_heavily_repeated_row(spark):
    rows = [(i, generate_text(i, 30)) for i in range(5)]
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, *[rows[2]] * 300, *[(9, rows[3][1])] * 2])
    )
    assert normalize_rows(deduped_df.select("doc_id", "text")) == normalize_rows(rows)


@pytest.mark.parametrize("fixed", [0, 2**64 - 1 - 0b10111])
def test_any_two_differing_bits_leave_a_matching_block(fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    masks = block_masks(fixed, 2)
    assert all(
        any(not mask & sum(pair) for mask in masks)
        for pair in combinations(free_bits, 2)
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(0)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(24), 4)) for _ in range(250)
    }
    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    roots = dict(
        find_fingerprint_roots(fingerprints_df, SimHash(bucket_limit=24)).collect()
    )
    groups = brute_force.group_by_hamming_distance(fingerprints, 2)
    assert len(set(groups.values())) > 5
    assert roots == {
        value: min(group) for value, group in groups.items() if value != min(group)
    }


@pytest.mark.usefixtures("as_if_large")
def test_long_paths_are_connected_across_partitions(spark):
    path = random.Random(0).sample(range(400), 400)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(501, 500)]
    expected = {node: 0 for node in range(1, 400)} | {501: 500}
    assert normalize_rows(
        find_connected_components(make_dataframe(spark, EDGE_SCHEMA, edges))
    ) == normalize_rows(expected.items())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
