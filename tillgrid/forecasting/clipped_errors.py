"""Batch RMSE evaluation of linear models, with predictions clipped as in the published forecast.

Clipped errors can't be derived from moments, so these functions require a scan of the cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CELL, TARGET
from tillgrid.forecasting.ridge import LinearModel
from tillgrid.functions.numbers import TARGET_RANGE
from tillgrid.operators.partitioning import repartition_by_keys
from tillgrid.session import wide_rows

# Maps a block number and a feature matrix to a prediction matrix, both with one row per cell.
_PredictFn = Callable[[int, np.ndarray], np.ndarray]


def compute_clipped_rmse(
    cells: DataFrame,
    features: Sequence[str],
    models: Mapping[int, Sequence[LinearModel]],
) -> dict[int, list[float]]:
    """Compute the RMSE of each block's ``models``, omitting blocks that have no cells."""
    weights = {
        block: np.array(
            [
                [model.weights.get(name, 0.0) for model in block_models]
                for name in features
            ]
        )
        for block, block_models in models.items()
    }
    intercepts = {
        block: [model.intercept for model in block_models]
        for block, block_models in models.items()
    }
    eval_cells = cells.filter(F.col(BLOCK).isin(list(models)))
    return _compute_rmse(
        eval_cells, features, lambda block, x: x @ weights[block] + intercepts[block]
    )


def compute_permutation_rmse(
    cells: DataFrame, model: LinearModel
) -> dict[int, list[float]]:
    """Compute the model's RMSE per block, permuting one feature at a time across the cells.

    Cells are sorted by a hash of their keys, and each takes the previous cell's feature value.
    """
    weights = np.array(list(model.weights.values()))
    intercept = model.intercept

    def predict(_: int, x: np.ndarray) -> np.ndarray:
        return (x @ weights + intercept)[:, None] + (
            np.roll(x, 1, axis=0) - x
        ) * weights

    shuffled_cells = repartition_by_keys(cells, *CELL).sortWithinPartitions(
        F.xxhash64(*CELL)
    )
    return _compute_rmse(shuffled_cells, list(model.weights), predict)


def _compute_rmse(
    cells: DataFrame, features: Sequence[str], predict: _PredictFn
) -> dict[int, list[float]]:
    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, targets, *feature_cols = (
                column.to_numpy() for column in batch.columns
            )
            feature_matrix = np.array(feature_cols)
            for block in np.unique(blocks).tolist():
                block_mask = blocks == block
                errors = predict(block, feature_matrix.compress(block_mask, axis=1).T)
                errors.clip(*TARGET_RANGE, out=errors)
                errors -= targets[block_mask, None]
                sse = np.einsum("ij,ij->j", errors, errors)
                partial_sums = {
                    BLOCK: [block],
                    "cells": [len(errors)],
                    "squares": [sse],
                }
                yield pa.record_batch(partial_sums)

    input_df = cells.select(
        BLOCK, *[F.col(name).cast("double") for name in (TARGET, *features)]
    )
    rmse_by_block = (
        input_df.mapInArrow(
            sum_squared_errors, f"{BLOCK} bigint, cells bigint, squares array<double>"
        )
        .select(BLOCK, "cells", F.posexplode("squares").alias("place", "square"))
        .groupBy(BLOCK, "place")
        .agg(F.sqrt(F.sum("square") / F.sum("cells")).alias("rmse"))
        .groupBy(BLOCK)
        .agg(F.sort_array(F.collect_list(F.struct("place", "rmse")))["rmse"])
    )
    with wide_rows(cells.sparkSession):
        return dict(rmse_by_block.collect())
