"""Column expressions for parsing and normalizing shop, category and item names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def city_of(shop_name: Column) -> Column:
    """Extract the city (first word) without the ``!`` marking retired listings; null if absent."""
    return empty_to_null(F.regexp_extract(shop_name, r"(?U)\A\s*!?(\S*)", 1))


def type_of(category_name: Column) -> Column:
    """Extract the text before the first hyphen of a ``type - subtype`` category name."""
    return strip(F.substring_index(empty_to_null(category_name), "-", 1))


def sub_type_of(category_name: Column) -> Column:
    """Extract the second hyphen-separated field, or the whole name if it has no hyphen."""
    name = empty_to_null(category_name)
    return F.coalesce(strip(F.get(F.split(name, "-"), 1)), name)


def match_text(name: Column) -> Column:
    """Normalize a name to lowercase letters and digits so that formatting variants match."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def words_of(name: Column) -> Column:
    """Return the distinct lowercase words in a name, or an empty array for null."""
    text = F.lower(F.coalesce(name, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
