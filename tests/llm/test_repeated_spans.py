import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tillgrid.llm import repeated_spans
from tillgrid.llm.anchors import WINDOWS_PER_CHUNK, iter_fragments
from tillgrid.llm.repeated_spans import remove_repeated_spans
from tillgrid.llm.suffix_sort import COVER, PERIOD, SuffixSorter

BYTE_RUN_STRATEGY = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abc\0"]), st.integers(1, 150)
)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=60, deadline=None, derandomize=True)
@example([(b"\0", 150)] * 3, 7)
@given(st.lists(BYTE_RUN_STRATEGY, max_size=8), st.sampled_from([7, 100, 10_000]))
def test_concatenated_buckets_equal_suffix_array(runs, size):
    data = b"".join(pattern * repeats for pattern, repeats in runs)
    buckets = list(SuffixSorter(data).buckets(np.arange(len(data)), size))
    assert max(map(len, buckets)) <= size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_identical_windows_share_anchor_regardless_of_offset():
    text = bytes(random.Random(0).choices(b"ab", k=WINDOWS_PER_CHUNK + 500))
    anchor_by_window, starts = {}, []
    for chunk in iter_fragments(text, 12, 6):
        for anchor, start, end in zip(*chunk):
            for offset in range(start, end - 11):
                starts.append(offset)
                assert (
                    anchor_by_window.setdefault(text[offset : offset + 12], anchor)
                    == anchor
                )
    assert starts == list(range(len(text) - 11))


def test_span_removal_matches_brute_force(spark):
    passage = generate_text(1, 80)
    letters = "".join(random.Random(0).choices("abcdefgh", k=800))
    rows = [
        (1, f"{generate_text(2, 50)} {passage} {generate_text(3, 50)} {passage[:300]}"),
        (2, passage),
        (3, f"1{letters[:199]}2{letters[200:400]}3"),
        (4, f"4{letters[:199]}5{letters[200:400]}6"),
        (5, letters[400:550]),
        (6, letters[550:700]),
        (7, letters[400:700]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "é" + "\0" * 300 + "è"),
        (11, generate_text(9100, 30_000)[26_000:34_000]),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_spans(documents(spark, rows))
    assert normalize_rows(result) == normalize_rows(
        brute_force.without_repeats(rows, 200)
    )


@pytest.mark.usefixtures("as_if_large")
def test_repartitioning_oversized_buckets_preserves_results(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(0)
    passage = generate_text(1, 9)

    def make_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 40)))

    rows = [
        (i, make_noise() + passage[: rng.choice([22, 38, 60])] + make_noise())
        for i in range(150)
    ]
    rows += [*((i, generate_text(2, 30)) for i in range(200, 260)), (300, "ab" * 500)]
    result = remove_repeated_spans(documents(spark, rows), min_bytes=40, bucket_limit=4)
    assert normalize_rows(result) == normalize_rows(
        brute_force.without_repeats(rows, 40)
    )


def test_bucketed_fragment_count_does_not_grow_with_duplicates(spark, monkeypatch):
    fragment_counts = []
    original_thin_buckets = repeated_spans._thin_buckets

    def spy_thin_buckets(fragments, *args):
        fragment_counts.append(fragments.count())
        return original_thin_buckets(fragments, *args)

    monkeypatch.setattr(repeated_spans, "_thin_buckets", spy_thin_buckets)
    for copies in (60, 600):
        rows = [
            *((i, generate_text(1, 80)) for i in range(copies)),
            (copies, generate_text(1, 80)[30:300]),
        ]
        result = remove_repeated_spans(documents(spark, rows))
        assert normalize_rows(result) == normalize_rows(
            brute_force.without_repeats(rows, 200)
        )
    assert fragment_counts[0] == fragment_counts[1]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
