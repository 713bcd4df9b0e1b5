"""Column expressions for sale dates, calendar parts and month blocks."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, month and year with optional zero padding. The patterns reject values that the parser alone
# would accept: extra digits, signed numbers and the year 0.
_PART_FORMATS = ("d", "M", "yyyy")
_PART_PATTERNS = ("[0-9]{1,2}", "[0-9]{1,2}", "(?!0000)[0-9]{4}")


def parse_day_first(text: Column, strict: bool = False, separator: str = ".") -> Column:
    """Parse a day-first date string such as ``5.3.2023``.

    Invalid input returns null, or fails the job if ``strict``. Null input always returns null.
    """
    is_well_formed = text.rlike(rf"\A{re.escape(separator).join(_PART_PATTERNS)}\z")
    parsed_date = F.when(
        is_well_formed, F.try_to_date(text, separator.join(_PART_FORMATS))
    )
    if not strict:
        return parsed_date
    parse_error = F.raise_error(
        F.concat(F.lit("unreadable sale date: '"), text, F.lit("'"))
    )
    return F.coalesce(parsed_date, F.when(text.isNotNull(), parse_error))


def parse_any_date(text: Column, separators: Iterable[str]) -> Column:
    """Parse a day-first date with any of ``separators``, falling back to ISO ``yyyy-mm-dd``."""
    is_iso = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day_first_dates = [
        parse_day_first(text, separator=separator) for separator in separators
    ]
    return F.coalesce(
        *day_first_dates, F.when(is_iso, F.try_to_date(text, "yyyy-MM-dd"))
    )


def format_day_first(date: Column) -> Column:
    """Format a date to match the sales history, e.g. ``05.03.2023``."""
    return F.date_format(date, "dd.MM.yyyy")


def year_month(date: Column) -> Column:
    """Return the year and month as an integer, e.g. 202303."""
    return F.year(date) * 100 + F.month(date)


def date_parts(date: Column) -> dict[str, Column]:
    """Return a date's calendar parts and period labels, keyed by column name."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "year_month": year_month(date),
        "month_label": year_month(date).cast("string"),
        "date_label": date.cast("string"),
    }


def date_to_block(date: Column, first_year: int) -> Column:
    """Convert a date to its month block, where block 0 is January of ``first_year``."""
    return (F.year(date) - first_year) * 12 + F.month(date) - 1


def month_of_year(block: Column) -> Column:
    """Return a block's month of the year, from 0 (January) to 11 (December)."""
    return F.pmod(block, F.lit(12))
