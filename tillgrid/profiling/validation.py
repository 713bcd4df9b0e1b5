"""Data quality checks on input values, dates and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CATEGORY, COUNT, DATE_TEXT, ITEM, PRICE, SHOP
from tillgrid.functions.dates import date_to_block, parse_day_first
from tillgrid.functions.numbers import net_sum
from tillgrid.operators.partitioning import repartition_by_size
from tillgrid.operators.reshape import union_all
from tillgrid.sources.tables import Inputs
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline


def validate(inputs: Inputs, timeline: Timeline = DEFAULT_TIMELINE) -> DataFrame:
    """Return the checked and failed row counts for each rule. A row may fail several rules.

    Rules run on the distinct values of the columns they need, weighted by row count, so each date
    is parsed and each id looked up once regardless of how often it occurs.
    """
    sales = inputs.daily_sales
    foreign_keys = {
        "unknown_item": (sales, ITEM, inputs.item_catalog),
        "unknown_shop": (sales, SHOP, inputs.shops),
        "unknown_category": (inputs.item_catalog, CATEGORY, inputs.item_categories),
    }
    if inputs.test_pairs is not None:
        foreign_keys["unknown_test_item"] = (
            inputs.test_pairs,
            ITEM,
            inputs.item_catalog,
        )
        foreign_keys["unknown_test_shop"] = (inputs.test_pairs, SHOP, inputs.shops)
    return union_all(
        [
            _check_calendar(sales, timeline),
            _check_amounts(sales),
            _check_duplicates(sales),
            *[
                _check_foreign_key(rule, *constraint)
                for rule, constraint in foreign_keys.items()
            ],
        ]
    )


def _check_calendar(sales: DataFrame, timeline: Timeline) -> DataFrame:
    day = parse_day_first(F.col(DATE_TEXT))
    failures = {
        "bad_date": _row_count_if(day.isNull()),
        "block_mismatch": _row_count_if(
            date_to_block(day, timeline.first_year) != F.col(BLOCK)
        ),
        "block_range": _row_count_if(~timeline.in_history()),
    }
    return _summarize_failures(sales.groupBy(DATE_TEXT, BLOCK).count(), failures)


def _check_amounts(sales: DataFrame) -> DataFrame:
    failures = {
        "null_price": _row_count_if(F.isnull(PRICE)),
        "non_positive_price": _row_count_if(F.col(PRICE) <= 0),
        "null_count": _row_count_if(F.isnull(COUNT)),
        "non_positive_count": _row_count_if(F.col(COUNT) <= 0),
    }
    return _summarize_failures(sales.withColumn("count", F.lit(1)), failures)


def _check_duplicates(sales: DataFrame) -> DataFrame:
    # Spark normalizes float grouping keys, so partitioning by one would cause a second shuffle.
    partition_keys = [
        name for name, dtype in sales.dtypes if dtype not in ("float", "double")
    ]
    counts = repartition_by_size(sales, *partition_keys).groupBy(*sales.columns).count()
    return _summarize_failures(counts, {"repeated_row": F.col("count") - 1})


def _check_foreign_key(
    rule: str, df: DataFrame, key: str, dimension: DataFrame
) -> DataFrame:
    known_keys = dimension.select(key, F.lit(True).alias("listed"))
    counts = df.groupBy(key).count().join(known_keys, key, "left")
    return _summarize_failures(counts, {rule: _row_count_if(F.isnull("listed"))})


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("count"))


def _summarize_failures(counts: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """Sum checked and failed rows per rule. Each input row represents ``count`` checked rows."""
    results = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            net_sum("count").alias("checked_rows"),
            net_sum(failed_count).alias("failed_rows"),
        )
        for rule, failed_count in failures.items()
    ]
    return counts.agg(F.array(*results).alias("results")).select(F.inline("results"))
