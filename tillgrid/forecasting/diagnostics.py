"""Forecast diagnostics: error breakdowns and feature drift reports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CATEGORY, CITY, ITEM, SHOP, SPLIT, TARGET
from tillgrid.features.recency import ITEM_AGE
from tillgrid.forecasting.model_inputs import ITEM_MEAN_LAST_MONTH
from tillgrid.forecasting.ridge import PREDICTION
from tillgrid.functions.numbers import net_sum, root_mean_squared
from tillgrid.operators.ordering import with_running_totals
from tillgrid.operators.reshape import union_all
from tillgrid.session import wide_rows
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint

# Grouping column for each aggregation level.
LEVELS = {
    "city": CITY,
    "shop": SHOP,
    "category": CATEGORY,
    "item": ITEM,
    "item_age": ITEM_AGE,
}
CHAIN_LEVEL = "chain"

DRIFT_DECIMALS = 6


def build_error_report(
    scored: DataFrame, levels: Mapping[str, str] = LEVELS
) -> DataFrame:
    """Report units, RMSE and share of total squared error, chain-wide and per level member.

    The naive baseline is the item's previous-month mean. Null keys form their own group. All
    levels are computed in a single pass, with partial aggregation before the shuffle.
    """

    def build_group_key(level: str, column: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level_name"), column.cast("bigint").alias("member_id")
        )

    group_keys = [
        build_group_key(level, F.col(column)) for level, column in levels.items()
    ]
    exploded_keys = F.inline(
        F.array(build_group_key(CHAIN_LEVEL, F.lit(None)), *group_keys)
    )
    error = F.col(PREDICTION) - F.col(TARGET)
    report = checkpoint(
        scored.select(TARGET, PREDICTION, ITEM_MEAN_LAST_MONTH, exploded_keys)
        .groupBy("level_name", "member_id")
        .agg(
            F.count("*").alias("cell_count"),
            F.sum(TARGET).alias("actual_units"),
            F.sum(PREDICTION).alias("forecast_units"),
            root_mean_squared(error).alias("rmse"),
            root_mean_squared(F.col(ITEM_MEAN_LAST_MONTH) - F.col(TARGET)).alias(
                "naive_rmse"
            ),
            F.sum(error * error).alias("squares"),
        )
    )
    total_sse = (
        report.filter(F.col("level_name") == CHAIN_LEVEL).select("squares").scalar()
    )
    return report.withColumn("error_share", F.try_divide("squares", total_sse)).drop(
        "squares"
    )


def build_drift_report(
    cells: DataFrame, features: Sequence[str], timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Report each feature's drift in the validation and test months relative to training.

    ``distance`` is the exact Kolmogorov-Smirnov statistic over non-null values rounded to six
    decimals, or null if either sample is empty. Value counts are pre-aggregated before the shuffle
    and running totals are range-partitioned, so no feature is sorted in a single task.
    """
    splits = timeline.splits()
    partials = _count_values_per_batch(
        cells.filter(timeline.after_warm_up()), features
    ).withColumns(
        {
            split: in_split.cast("int") * F.col("cells")
            for split, in_split in splits.items()
        }
    )
    split_totals = [F.sum(split).alias(split) for split in splits]
    # Rounding is slow, so aggregate first and round each distinct value once.
    exact_counts = partials.groupBy("feature", "value").agg(*split_totals)
    rounded_value = F.round("value", DRIFT_DECIMALS).alias("value")
    with wide_rows(cells.sparkSession):
        counts = checkpoint(
            exact_counts.groupBy("feature", rounded_value).agg(*split_totals)
        )

    def null_share(split: str) -> Column:
        return F.try_divide(
            net_sum(F.when(F.isnull("value"), F.col(split))), F.sum(split)
        )

    def empirical_cdf(split: str) -> Column:
        return F.try_divide(f"{split}_through", f"{split}_total")

    def build_metrics(split: str) -> Column:
        return F.struct(
            F.lit(split).alias(SPLIT),
            F.get(F.lit(list(features)), "feature").alias("feature_name"),
            null_share("train").alias("train_null_share"),
            null_share(split).alias("null_share"),
            F.max(F.abs(empirical_cdf(split) - empirical_cdf("train"))).alias(
                "distance"
            ),
        )

    non_null_counts = counts.filter(F.isnotnull("value"))
    feature_ids = cells.sparkSession.range(len(features)).select(
        F.col("id").cast("int")
    )
    cumulative_counts = union_all(
        [
            with_running_totals(
                non_null_counts, F.col("value"), list(splits), ["feature"]
            ),
            counts.filter(F.isnull("value")),
            feature_ids.toDF("feature"),
        ]
    )
    split_metrics = F.array(build_metrics("valid"), build_metrics("test")).alias("both")
    return (
        cumulative_counts.groupBy("feature").agg(split_metrics).select(F.inline("both"))
    )


def _count_values_per_batch(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count ``cells`` by month, ``feature`` and ``value`` within each Arrow batch.

    Adjacent cells share most values, so the output has far fewer rows than cells times features.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch[BLOCK].to_numpy()
            for block in np.unique(blocks).tolist() if features else []:
                month_batch = batch.filter(pa.array(blocks == block))
                counts = [column.value_counts() for column in month_batch.columns[1:]]
                ids = np.repeat(
                    np.arange(len(counts), dtype=np.int32), list(map(len, counts))
                )
                columns = [
                    np.full(len(ids), block),
                    ids,
                    *pa.concat_arrays(counts).flatten(),
                ]
                yield pa.record_batch(
                    columns, names=[BLOCK, "feature", "value", "cells"]
                )

    feature_cols = [
        F.col(name).cast("double").alias(f"_{i}") for i, name in enumerate(features)
    ]
    schema = f"{BLOCK} bigint, feature int, value double, cells bigint"
    return cells.select(BLOCK, *feature_cols).mapInArrow(count_values, schema)
