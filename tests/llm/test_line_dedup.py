import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tillgrid.llm.line_dedup import apply_bitmaps, build_keep_bitmaps

BOILERPLATE_LINE = "Forty code points, with an É, a 🙂 and so"


def deduplicate_lines(docs, **options):
    return normalize_rows(apply_bitmaps(docs, build_keep_bitmaps(docs, **options)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keep_last", [False, True])
@pytest.mark.parametrize("partitions", ["1", "48"], ids=["whole", "sliced"])
def test_line_dedup_matches_brute_force(spark, configure, keep_last, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    rare_line = generate_text(1, 12)
    common_line = generate_text(2, 12)
    footer = f"\t{BOILERPLATE_LINE.upper()}\r\n{BOILERPLATE_LINE[1:]}"
    rows = [
        *(
            (i, f"{BOILERPLATE_LINE}\n{generate_text(i, 12)}\n{footer}")
            for i in range(10, 60)
        ),
        *((i, f"{rare_line}\n{rare_line}\n{common_line}") for i in range(4)),
        (4, common_line),
        (5, BOILERPLATE_LINE.lower()),
        (6, f"\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n"),
        *make_edge_case_rows(),
    ]
    expected = brute_force.remove_common_lines(rows, 40, 5, max if keep_last else min)
    assert deduplicate_lines(
        documents(spark, rows), keep_last=keep_last
    ) == normalize_rows(expected)


def test_bitmaps_store_only_run_boundaries(spark):
    docs = documents(spark, [(1, "x"), (2, "a\nx\nx\nx\nb\nx"), (3, "c")])
    bitmaps = build_keep_bitmaps(docs, min_chars=1, min_documents=2)
    assert normalize_rows(bitmaps.select("doc.doc_id", "flips")) == [(2, [1, 4, 5, 6])]
    plan = apply_bitmaps(docs, bitmaps)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document(spark):
    docs = documents(spark, [(None, "x"), (1, "x\ny"), (1, "x\ny")])
    expected = [(None, 1, 0, "x"), (1, 2, 1, "y"), (1, 2, 1, "y")]
    assert deduplicate_lines(docs, min_chars=1, min_documents=2) == normalize_rows(
        expected
    )


def test_removes_alternating_lines_from_large_document(spark):
    docs = documents(spark, [(1, "x"), (2, "x\ny\n" * 100_000)])
    expected = [(1, 1, 0, "x"), (2, 200_001, 100_000, "y\n" * 100_000)]
    assert deduplicate_lines(docs, min_chars=1, min_documents=2) == expected


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])) == []
