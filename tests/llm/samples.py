"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sta",
    "ver",
    "zü",
    "é",
    "до",
    "pa",
    "tin",
    "qu",
    "ost",
)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc row size rank count start position hash flips shingle anchor fingerprint group score "
    "toxic n_words kept lane key source_key n _seed _salt _place a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f",
    "\n\n",
    "one",
    "Two WORDS",
    "nul\0inside and no break spaces \x1c\x85",
    "ÀÉÎ İSTANBUL ΟΔΟΣ ß 🙂 é ́x 漢字かな",
    "it's <|endoftext|> 1234 a_b-c",
]


def generate_text(seed: int, num_words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


BENCHMARK_TEXT = generate_text(777, 20, per_line=20)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and very long texts, extreme and null ids, and duplicates.

    The duplicates cover both an identical row and an id reused with different text.
    """
    return [
        *enumerate(EDGE_CASE_TEXTS, start=9000),
        (2**63 - 1, generate_text(9100, 30_000)),
        (-(2**63), generate_text(9101, 40)),
        (None, generate_text(9102, 40)),
        (None, generate_text(9103, 40)),
        *[(9104, generate_text(9104, 40))] * 2,
        (9104, generate_text(9105, 40)),
    ]


def documents(
    spark: SparkSession, rows, *extra_cols: str, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the string columns ``extra_cols``.

    A constant column is also added for each name in ``CONFLICTING_COLUMN_NAMES``.
    """
    conflicting_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    docs = spark.createDataFrame(_table(rows, extra_cols)).select(
        "*", *conflicting_cols
    )
    return docs.coalesce(partitions).checkpoint()


def write_corpus(output_dir: Path, rows) -> str:
    """Write ``(doc_id, text, lang, source)`` rows, plus small benchmark and label tables."""
    docs = _table(rows, ("lang", "source", *CONFLICTING_COLUMN_NAMES))
    pq.write_table(docs, output_dir / "documents.parquet")
    items = {"item_id": [10, 9, 8], "text": [BENCHMARK_TEXT, "two words", None]}
    pq.write_table(pa.table(items), output_dir / "benchmark.parquet")
    pq.write_table(
        pa.table({"doc_id": [0, 1], "toxic": [0, None]}), output_dir / "labels.parquet"
    )
    return str(output_dir)


def normalize_rows(rows) -> list[tuple]:
    """Convert a DataFrame or expected rows to sorted tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_normalize_value, rows), key=repr)


def _table(rows, extra_cols) -> pa.Table:
    schema = pa.schema(
        [("doc_id", pa.int64()), *((c, pa.string()) for c in ("text", *extra_cols))]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _normalize_value(value):
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value
