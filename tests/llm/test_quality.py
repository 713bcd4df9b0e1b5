from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tillgrid.llm import quality
from tillgrid.llm.quality import Rule, RuleEstimate

BASIC_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic texts, keyed by the quality rule that each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repetitive": generate_text(2, 30) + " and " + generate_text(2, 30, per_line=7),
    "many_symbols": generate_text(3, 40).replace(" ", "# "),
    "repeated_lines": "".join(
        f"{line}\nmenu\nhome\nback\n" for line in generate_text(4, 99).split("\n")
    ),
    "shouting": generate_text(5, 40).upper(),
    "few_letters": " ".join(str(number**3) for number in range(10, 50)),
    "odd_words": " ".join(
        generate_text(seed, 8).replace(" ", "") for seed in range(25)
    ),
}


def test_metrics_match_brute_force(spark):
    rows = [
        *enumerate(
            [*LOW_QUALITY_TEXTS.values(), "a " * 8, "a " * 9, "x\n x\nx\n \n \nx"]
        ),
        *make_edge_case_rows(),
    ]
    rows.append((99, generate_text(9, 20_000) + " " + generate_text(9, 5_000)))
    report = quality.quality_report(documents(spark, rows), measures=BASIC_METRICS)
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert normalize_rows(report.select("doc_id", *BASIC_METRICS)) == normalize_rows(
        expected
    )


def test_rules_reject_low_quality_texts_and_keep_clean_texts(spark):
    rows = list(
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), generate_text(8, 20), generate_text(9, 500)]
        )
    )
    report = quality.quality_report(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.failed_rule for row in report] == [*LOW_QUALITY_TEXTS, None, None]
    assert [row.kept for row in report] == [False] * len(LOW_QUALITY_TEXTS) + [
        True,
        True,
    ]


def test_filter_preserves_valid_rows_without_python_udfs_or_shuffle(spark):
    docs = documents(spark, make_edge_case_rows())
    filtered_df = quality.drop_low_quality(docs, sample_rows=5)
    assert filtered_df.columns == docs.columns
    expected = [
        row for row in make_edge_case_rows() if len(brute_force.words(row[1])) >= 20
    ]
    assert normalize_rows(filtered_df.select("doc_id", "text")) == normalize_rows(
        expected
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_rules_are_ordered_by_rejection_rate_per_unit_cost():
    stats = {
        "strict_but_slow": (0.5, 10),
        "idle": (0, 1),
        "cheap": (0.1, 1),
        "free": (0.01, 0),
    }
    estimates = [RuleEstimate(Rule(name, F.lit), *pair) for name, pair in stats.items()]
    order = [rule.name for rule in quality.order_rules_by_efficiency(estimates)]
    assert order == ["free", "cheap", "strict_but_slow", "idle"]


def test_selectivity_is_estimated_independently_per_rule(spark):
    docs = documents(
        spark,
        list(enumerate(["a " * 10, "b", generate_text(1, 30), generate_text(2, 30)])),
    )
    estimates = quality.estimate_rules(docs, [quality.TOO_SHORT, quality.REPETITIVE])
    assert [estimate.selectivity for estimate in estimates] == [0.5, 0.25]


def test_rules_short_circuit_after_first_failure(spark):
    raising_rule = Rule(
        "fails", lambda metrics: F.raise_error(metrics.text).cast("boolean")
    )
    failed_rule_col = quality.first_failed_rule([quality.TOO_SHORT, raising_rule])
    assert (
        documents(spark, [(1, "short")]).select(failed_rule_col).first()[0]
        == "too_short"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.quality_report(documents(spark, []), measures=BASIC_METRICS).count()
        == 0
    )
