"""Sales trends by calendar period. Sales without a valid date are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import (
    CATEGORY,
    COUNT,
    DATE_TEXT,
    ITEM,
    NET_UNITS,
    SALE_DATE,
    SHOP,
)
from tillgrid.functions.dates import year_month
from tillgrid.functions.numbers import net_sum, relative_change
from tillgrid.functions.windows import trailing_mean
from tillgrid.operators.cleaning import filter_valid_dates
from tillgrid.operators.dimensions import get_categorized_items
from tillgrid.operators.totals import mean_price, aggregate_sales

TOTAL_UNITS = "total_units"


def daily_units(sales: DataFrame) -> DataFrame:
    """Return the total units for each day that has sales.

    The result has one row per trading day regardless of input size, so downstream reports can
    safely sort it in a single partition.
    """
    # Pre-aggregate by the raw date string so that only a few thousand dates need parsing.
    units_by_date = sales.groupBy(DATE_TEXT).agg(F.sum(COUNT).alias(COUNT))
    return (
        filter_valid_dates(units_by_date)
        .groupBy(SALE_DATE)
        .agg(net_sum(COUNT).alias(TOTAL_UNITS))
    )


def with_moving_average_units(
    daily_df: DataFrame, keys: Sequence[str] = (), window_size: int = 7
) -> DataFrame:
    """Add a moving average of units over the last ``window_size`` trading days, per ``keys``."""
    window = Window.partitionBy(*keys).orderBy(SALE_DATE)
    return daily_df.withColumn(
        "smoothed_item_cnt_day", trailing_mean(TOTAL_UNITS, window_size, window)
    )


def daily_trend(daily_df: DataFrame) -> DataFrame:
    """Return daily units with the year, month and a moving average over seven trading days."""
    year = F.year(SALE_DATE).alias("year")
    month = F.month(SALE_DATE).alias("month")
    return with_moving_average_units(
        daily_df.select(SALE_DATE, year, month, TOTAL_UNITS)
    )


def monthly_trend(daily_df: DataFrame) -> DataFrame:
    """Sum daily units by calendar month."""
    month = year_month(F.col(SALE_DATE))
    grouped = daily_df.groupBy(
        month.alias("year_month"), month.cast("string").alias("month_label")
    )
    return grouped.agg(F.sum(TOTAL_UNITS).alias(TOTAL_UNITS))


def year_over_year(daily_df: DataFrame) -> DataFrame:
    """Compare each calendar month's units with the same month exactly one year earlier."""
    year = F.year(SALE_DATE).alias("year")
    month = F.month(SALE_DATE).alias("month")
    monthly_df = daily_df.groupBy(year, month).agg(
        F.sum(TOTAL_UNITS).alias(TOTAL_UNITS)
    )
    previous_year_window = (
        Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    )
    previous_units = F.first(TOTAL_UNITS).over(previous_year_window)
    change = relative_change(F.col(TOTAL_UNITS), previous_units)
    return monthly_df.withColumns(
        {"previous_year_units": previous_units, "year_change": change}
    )


def item_summary_by_month(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Return mean price and net units per calendar month, shop and item, for categorized items."""
    month = year_month(F.col(SALE_DATE)).alias("year_month")
    totals = aggregate_sales(filter_valid_dates(sales), [month, SHOP, ITEM])
    return totals.join(get_categorized_items(items), ITEM).select(
        "year_month",
        SHOP,
        ITEM,
        CATEGORY,
        mean_price().alias("mean_item_price"),
        F.col(NET_UNITS).alias("sum_item_cnt"),
    )
