"""Unit tests for column expressions."""

import math
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import to_sorted_tuples
from tests.sample_tables import make_dataframe
from tillgrid.functions import dates, names, numbers, windows


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input value, preserving order."""

    def evaluate(expr_fn, values, data_type="string"):
        df = make_dataframe(spark, f"place int, value {data_type}", enumerate(values))
        return [
            value
            for _, value in to_sorted_tuples(df.withColumn("value", expr_fn(df.value)))
        ]

    return evaluate


def test_parses_day_first_dates_with_or_without_padding(apply):
    texts = ["05.03.2023", "5.3.2023", "29.2.2024"]
    assert apply(dates.parse_day_first, texts) == [date(2023, 3, 5)] * 2 + [
        date(2024, 2, 29)
    ]


def test_date_separator_is_configurable(apply):
    parse_with_slash = partial(dates.parse_day_first, separator="/")
    assert apply(parse_with_slash, ["5/3/2023", "5.3.2023"]) == [date(2023, 3, 5), None]


def test_invalid_dates_parse_to_null(apply):
    texts = [
        None,
        "",
        "31.02.2023",
        "7.3.23",
        "2023-03-05",
        "5.3.2023\n",
        "5.3.+2023",
        "٥.3.2023",
    ]
    assert apply(dates.parse_day_first, texts) == [None] * len(texts)


def test_strict_parsing_raises_on_invalid_date_but_allows_null(apply):
    parse_strict = partial(dates.parse_day_first, strict=True)
    assert apply(parse_strict, ["1.1.2022", None]) == [date(2022, 1, 1), None]
    with pytest.raises(
        SparkRuntimeException, match="unreadable sale date: '31.02.2023'"
    ):
        apply(parse_strict, ["31.02.2023"])


def test_blocks_are_month_offsets_from_start_year(apply):
    def parse_block(text):
        return dates.date_to_block(dates.parse_day_first(text), 2022)

    assert apply(parse_block, ["1.1.2022", "31.10.2024", "31.12.2021"]) == [0, 33, -1]
    assert apply(dates.month_of_year, [0, 11, 12, -1], "int") == [0, 11, 0, 11]


def test_city_is_first_word_with_one_leading_exclamation_mark_stripped(apply):
    shops = ["!Ash Lane", " \tUpper Ash", "Ash\xa0Lane", "!!Ash", "! Ash", " ", None]
    assert apply(names.city_of, shops) == [
        "Ash",
        "Upper",
        "Ash",
        "!Ash",
        None,
        None,
        None,
    ]


def test_category_names_are_split_on_ascii_hyphens(apply):
    texts = [
        "Tea - Mini-packs",
        "Yarn\xa0-\tFlax",
        "Pots -",
        " Sale ",
        "A – B",
        "",
        None,
    ]
    assert apply(names.type_of, texts) == [
        "Tea",
        "Yarn",
        "Pots",
        "Sale",
        "A – B",
        None,
        None,
    ]
    assert apply(names.sub_type_of, texts) == [
        "Mini",
        "Flax",
        "",
        " Sale ",
        "A – B",
        None,
        None,
    ]


def test_normalization_and_tokenization_ignore_case_and_punctuation(apply):
    assert apply(names.match_text, ['!Ёлки "No. 4" ²']) == ["ёлкиno4"]
    assert apply(names.words_of, ["Tea, TEA-pot 12", None]) == [["tea", "pot"], []]


def test_clip_preserves_null(apply):
    assert apply(numbers.clip, [-1, 0, 7, 25, None], "double") == [0, 0, 7, 20, None]


def test_relative_change_of_equal_means_is_exactly_positive_zero(apply):
    def compare_equal_means(price):
        return numbers.relative_mean_change(price * 3, F.lit(3), price * 7, F.lit(7))

    changes = apply(
        compare_equal_means,
        [Decimal("0.1"), Decimal("-0.1"), Decimal(0)],
        "decimal(18,6)",
    )
    assert changes == [0, 0, None]
    assert math.copysign(1, changes[1]) == 1


def test_relative_change_detects_differences_beyond_double_precision(apply):
    base = F.lit(Decimal("999999999999.000001"))

    def compare_to_base(price):
        return numbers.relative_mean_change(price, F.lit(1), base, F.lit(1))

    assert (
        apply(compare_to_base, [Decimal("999999999999.000002")], "decimal(18,6)")[0] > 0
    )


def test_first_nonzero_change_skips_zeros_and_stops_at_null(spark):
    cases = [(1, 0, 0.5, 9), (2, 0, None, 9), (3, 0, 0, 0), (4, -1, None, None)]
    df = make_dataframe(spark, "id int, a double, b double, c double", cases)
    changes = df.select(
        "id", numbers.first_nonzero_change([F.col(name) for name in "abc"])
    )
    assert to_sorted_tuples(changes, "id") == [(1, 0.5), (2, None), (3, 0), (4, -1)]


def test_trailing_mean_is_row_based_and_requires_full_window(spark):
    days = make_dataframe(
        spark, "day int, units double", zip([1, 2, 3, 4, 5, 6, 7, 20], range(1, 9))
    )
    means = days.withColumn(
        "mean", windows.trailing_mean("units", 7, Window.orderBy("day"))
    )
    assert [mean for *_, mean in to_sorted_tuples(means)] == [None] * 6 + [4, 5]
