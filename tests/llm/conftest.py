"""Corpus directory fixtures for the end-to-end query and pipeline tests."""

from itertools import count, cycle

import pytest

from tests.llm.samples import (
    BENCHMARK_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write a corpus with edge-case texts, duplicate texts and a benchmark passage.

    Ids are unique and non-null; the other columns contain nulls.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 30)} {BENCHMARK_TEXT}",
        *[generate_text(2, 60)] * 6,
        "la " * 50,
        generate_text(3, 9000),
    ]
    rows = zip(count(), texts, cycle(["en", None]), cycle(["a", None, ""]))
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), rows)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])
