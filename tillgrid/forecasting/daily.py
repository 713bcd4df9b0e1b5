"""Disaggregate monthly forecasts into daily forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import COUNT, DATE_TEXT, SALE_DATE, SHOP
from tillgrid.functions.numbers import null_to_zero
from tillgrid.operators.cleaning import filter_valid_dates
from tillgrid.operators.joins import join_lookup
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint


def disaggregate_to_daily(
    forecasts: DataFrame,
    sales: DataFrame,
    forecast_col: str = "forecast",
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Split each forecast into one row per day of the test month, preserving the monthly total.

    Each day is weighted by the shop's historical units sold on that weekday, excluding returns.
    Shops with no validly dated sales get uniform weights.
    """
    days = timeline.days_of(timeline.test_block)
    shares = checkpoint(
        _compute_daily_shares(sales.filter(timeline.in_history()), days)
    )
    daily = join_lookup(_explode_days(forecasts, days), shares, [SHOP, SALE_DATE])
    share = F.coalesce("share", F.lit(1 / len(days)))
    other_cols = [name for name in forecasts.columns if name != forecast_col]
    return daily.select(
        *other_cols, SALE_DATE, (F.col(forecast_col) * share).alias(forecast_col)
    )


def _compute_daily_shares(sales: DataFrame, days: list[date]) -> DataFrame:
    """Compute the expected ``share`` of monthly units for each shop and day."""
    units = (
        sales.filter(F.col(COUNT) > 0)
        .groupBy(SHOP, DATE_TEXT)
        .agg(F.sum(COUNT).alias(COUNT))
    )
    weekday = F.weekday(SALE_DATE).alias("weekday")
    by_weekday = filter_valid_dates(units).groupBy(SHOP, weekday)
    weekday_units = checkpoint(by_weekday.agg(F.sum(COUNT).alias(COUNT)))
    shop_days = _explode_days(weekday_units.select(SHOP).distinct(), days).select(
        "*", weekday
    )
    share = null_to_zero(COUNT) / F.sum(COUNT).over(Window.partitionBy(SHOP))
    weighted = shop_days.join(weekday_units, [SHOP, "weekday"], "left")
    return weighted.select(SHOP, SALE_DATE, share.alias("share"))


def _explode_days(df: DataFrame, days: list[date]) -> DataFrame:
    return df.withColumn(SALE_DATE, F.explode(F.lit(days)))
