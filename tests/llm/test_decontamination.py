import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tillgrid.llm.decontamination import benchmark_overlap, drop_contaminated

PASSAGE = generate_text(1, 30, per_line=30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[10:25]) + " " + generate_text(2, 5)),
    (9, "Short item of five words"),
    (3, "two, WORDS"),
    (4, "one"),
    (5, "la " * 14),
    (6, None),
    (7, " ?! "),
    (None, "an item without any id"),
]
DOCS = [
    (0, " ".join(PASSAGE).upper()),
    (
        1,
        generate_text(3, 20)
        + " "
        + " -- ".join(PASSAGE[2:26])
        + "!\n"
        + generate_text(4, 20),
    ),
    (2, " ".join(PASSAGE[:12]) + " broken " + " ".join(PASSAGE[12:24])),
    (3, " ".join(reversed(PASSAGE))),
    (4, generate_text(5, 247) + " " + " ".join(PASSAGE[:13])),
    (5, " ".join(PASSAGE[:13]) + " " + generate_text(5, 248)),
    (6, "short ITEM of five words; short item of"),
    (7, "five words " + "La " * 40),
    (8, "an item without any id"),
    *make_edge_case_rows(),
    *[(9, " ".join(PASSAGE))] * 2,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_overlap_matches_brute_force(spark):
    result = benchmark_overlap(documents(spark, DOCS), benchmark(spark))
    assert normalize_rows(result) == normalize_rows(
        brute_force.compute_benchmark_overlap(DOCS, BENCHMARK_ITEMS)
    )


@pytest.mark.usefixtures("as_if_large")
def test_overlap_handles_saturated_prefilter_and_skewed_ngrams(spark):
    docs = [*DOCS[:9], *((i, f"{i} {' '.join(PASSAGE[:9])}") for i in range(100, 160))]
    result = benchmark_overlap(
        documents(spark, docs), benchmark(spark), 6, sieve_power=6
    )
    assert normalize_rows(result) == normalize_rows(
        brute_force.compute_benchmark_overlap(docs, BENCHMARK_ITEMS, 6)
    )


def test_shared_instruction_matches_all_benchmark_items(spark):
    instruction = generate_text(6, 15)
    items = [(i, f"{instruction} {generate_text(i, 4)}") for i in range(100, 400)]
    docs = [
        (0, f"{instruction} and {instruction}"),
        (1, items[7][1]),
        (2, generate_text(6, 12)),
    ]
    result = benchmark_overlap(
        documents(spark, docs), benchmark(spark, items)
    ).collect()
    assert normalize_rows(result) == normalize_rows(
        brute_force.compute_benchmark_overlap(docs, items)
    )
    assert {row.doc_id: len(row["items"]) for row in result} == {0: 300, 1: 300, 2: 0}


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = documents(spark, DOCS)
    clean_df = drop_contaminated(docs, benchmark(spark))
    expected = [
        doc
        for doc, overlap in zip(
            DOCS, brute_force.compute_benchmark_overlap(DOCS, BENCHMARK_ITEMS)
        )
        if not overlap[-1]
    ]
    assert DOCS[5] in expected and DOCS[4] not in expected
    assert clean_df.columns == docs.columns
    assert normalize_rows(clean_df.select("doc_id", "text")) == normalize_rows(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert benchmark_overlap(documents(spark, []), benchmark(spark)).count() == 0
    result = benchmark_overlap(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert normalize_rows(result) == [(1, 2, 0, [], False)]
