"""Quality filtering with a short-circuiting rule cascade whose order is learned from a sample.

All rules are row-level built-in Spark expressions, so they need no shuffle and run no Python on the
executors. The sample affects only the evaluation order, never whether a text is rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm import corpus
from tillgrid.llm.expressions import (
    covered_length,
    index_range,
    let,
    strip_whitespace,
    split_words,
)
from tillgrid.workspace import cached

REPEAT_WINDOW = 8
SAMPLE_ROWS = 1000

# Lower bound on a rule's estimated cost, since timings of short jobs are noisy.
_MIN_SECONDS = 0.01


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: strip_whitespace(line) != "")
    return let(lines, _count_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams of ``REPEAT_WINDOW`` words.

    A hash check skips the many texts with no repeats. Only the rest need an exact comparison.
    """

    def build_span(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *[F.get(words, start + i) for i in range(REPEAT_WINDOW)]
        )
        end = start + REPEAT_WINDOW
        return F.struct(ngram.alias("phrase"), start.alias("start"), end.alias("end"))

    def find_duplicates(spans: Column) -> Column:
        def ngram_at(i: Column) -> Column:
            return F.get(spans, i)["phrase"]

        return F.filter(
            spans, lambda span, i: span["phrase"].isin(ngram_at(i - 1), ngram_at(i + 1))
        )

    spans = F.transform(
        index_range(F.lit(0), F.size(words) - REPEAT_WINDOW + 1), build_span
    )
    duplicate_spans = let(F.sort_array(spans), find_duplicates)
    covered = covered_length(
        F.transform(duplicate_spans, lambda span: span.dropFields("phrase"))
    )
    return F.when(
        let(_window_hashes(words, REPEAT_WINDOW), _count_duplicates) == 0, 0
    ).otherwise(covered)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window of up to ``width`` words by combining two half-width hashes."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, width // 2 + 1, F.size(half_hashes))
        return F.zip_with(
            half_hashes, shifted, lambda left, right: F.xxhash64(left, right)
        )

    return let(_window_hashes(words, width - width // 2), combine_halves)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


# Each metric is a function of the text and its array of words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: _count_matching_chars(text, r"[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_matching_chars(text, r"\p{Lu}"),
    "n_non_letters": lambda text, words: _count_matching_chars(
        text, r"[^\p{L}\p{M}\x20\x09-\x0D]"
    ),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_lines": lambda text, words: F.size(F.split(text, "\n")),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}


class TextMetrics(dict):
    """The input to a rule: ``text``, ``words`` and each of ``METRICS``, keyed by name.

    A metric that isn't precomputed is evaluated lazily, only when the cascade reaches its rule.
    """

    def __init__(self, text: Column, words: Column, **precomputed: Column) -> None:
        super().__init__(precomputed)
        self.text, self.words = text, words

    def __missing__(self, name: str) -> Column:
        return METRICS[name](self.text, self.words).cast("bigint")


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a text when true. A null result counts as a pass."""

    name: str
    rejects: Callable[[TextMetrics], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"])
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("few_letters", lambda m: 2 * m["n_non_letters"] > m["word_chars"]),
    Rule(
        "odd_words",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime in seconds, measured on a sample."""

    rule: Rule
    selectivity: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.selectivity / max(self.seconds, _MIN_SECONDS)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule separately on about ``sample_rows`` texts sampled from the whole corpus.

    Timings exclude the overhead measured by a baseline run that only splits the text into words.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    with cached(
        docs.select(corpus.text()).sample(fraction, seed=0).repartition(1)
    ) as sample:
        sample.count()

        def profile_rule(
            predicate: Callable[[TextMetrics], Column],
        ) -> tuple[float, float]:
            is_rejected = first_failed_rule([Rule("trial", predicate)]).isNotNull()
            rejection_rate = sample.agg(F.avg(is_rejected.cast("int")))
            start_time = time.perf_counter()
            return rejection_rate.first()[0] or 0.0, time.perf_counter() - start_time

        overhead = min(profile_rule(lambda m: m["n_words"] < 0)[1] for _ in range(2))
        profiles = [profile_rule(rule.rejects) for rule in rules]
    return [
        RuleEstimate(rule, selectivity, max(seconds - overhead, 0.0))
        for rule, (selectivity, seconds) in zip(rules, profiles)
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejection rate per cost, which is optimal for independent rules."""
    ranked = sorted(estimates, key=lambda e: (-e.rejection_per_cost, e.seconds))
    return [estimate.rule for estimate in ranked]


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are skipped."""
    text = corpus.text()
    return let(
        split_words(text),
        lambda words: _build_rule_cascade(rules, TextMetrics(text, words)),
    )


def quality_report(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``measures``, ``kept`` and ``failed_rule`` per row.

    If several rules reject a text, ``failed_rule`` is the first in the profiled order, so it can
    differ between runs. ``kept`` is deterministic.

    Each row is evaluated only on its full text, regardless of its id or other columns, so duplicate
    rows produce duplicate results. Null or empty text has zero words, and empty input produces
    empty output.
    """
    ordered_rules = order_rules_by_efficiency(estimate_rules(docs, rules, sample_rows))
    text = corpus.text()

    def evaluate(words: Column) -> Column:
        def build_result(values: Column) -> Column:
            metrics = {name: values[i] for i, name in enumerate(measures)}
            failed_rule = _build_rule_cascade(
                ordered_rules, TextMetrics(text, words, **metrics)
            ).alias("failed_rule")
            return F.struct(
                *[value.alias(name) for name, value in metrics.items()], failed_rule
            )

        return let(
            F.array(*[TextMetrics(text, words)[name] for name in measures]),
            build_result,
        )

    results = docs.select(
        corpus.doc_id(), F.inline(F.array(let(split_words(text), evaluate)))
    )
    return results.select(
        "doc_id", *measures, F.isnull("failed_rule").alias("kept"), "failed_rule"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Filter to the rows that ``quality_report`` would mark as kept, preserving all columns."""
    ordered_rules = order_rules_by_efficiency(estimate_rules(docs, rules, sample_rows))
    return docs.filter(first_failed_rule(ordered_rules).isNull())


def _build_rule_cascade(rules: Sequence[Rule], measures: TextMetrics) -> Column:
    failures = [F.when(rule.rejects(measures), rule.name) for rule in rules]
    return F.coalesce(*failures, F.lit(None).cast("string"))
