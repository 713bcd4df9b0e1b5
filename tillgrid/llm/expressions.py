"""Column expressions for strings and arrays.

Inside a lambda, ``slice`` copies the whole array on every call. These helpers and their callers
therefore access elements with ``get``, which keeps the cost linear in the length of the text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII, ``lower`` gives the same result many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, an array of ``start``, ``end`` structs."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("bigint").alias("covered"), max_end.cast("int").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span)[
        "covered"
    ]
