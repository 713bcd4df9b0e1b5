"""Full-batch logistic regression using Newton's method, which converges in a few passes.

The input is materialized once as compressed matrix blocks. On each pass, tasks compute partial sums
of the loss, gradient and Hessian over their blocks, and Spark aggregates those small results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.forecasting.ridge import LinearModel
from tillgrid.session import wide_rows
from tillgrid.workspace import checkpoint

MAX_ITERATIONS = 40

# The fit converges when a step's predicted decrease in mean loss falls below this threshold.
_TOLERANCE = 1e-9
_EPSILON = 1e-12
_CODEC = "zstd"

# Maps a batch's matrix (one row per feature, plus a row of ones) and labels to a vector of sums.
_BatchAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fit_logistic(
    cells: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit a model of the log-odds of the boolean ``label``. Features and labels must be non-null.

    As in MLlib, this minimizes the mean log loss plus ``penalty`` / 2 times the sum of squared
    weights of the standardized features. Constant features get zero weight. The log-odds are 0 for
    empty input and infinite if all labels are the same.
    """
    blocks = _to_matrix_blocks(cells.select(*features, F.lit(1), label))
    moments = _total(
        blocks, lambda x, y: np.r_[y.sum(), x.sum(axis=1), (x * x).sum(axis=1)]
    )
    if not len(moments):
        return LinearModel(0.0, {})
    num_positives, count = moments[0], moments[-1]
    if num_positives in (0, count):
        return LinearModel(math.inf if num_positives else -math.inf, {})

    means, mean_squares = moments[1:].reshape(2, -1) / count
    variances = (mean_squares - means**2) * count / (count - 1)
    is_free = np.r_[(variances > _EPSILON * means**2)[:-1], True]
    init_coefs = np.r_[
        np.zeros(len(features)), math.log(num_positives / (count - num_positives))
    ]
    *weights, intercept = _minimize_newton(
        blocks, count, init_coefs, is_free, penalty * variances
    ).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))


def _minimize_newton(
    blocks: DataFrame,
    count: float,
    coefs: np.ndarray,
    is_free: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run Newton's method on the free coefficients, halving any step that increases the loss."""
    step, best_loss = np.zeros(len(coefs)), math.inf
    for _ in range(MAX_ITERATIONS):
        candidate = coefs - step
        averages = _total(blocks, _make_derivatives_fn(candidate)) / count
        loss = averages[0] + penalties @ candidate**2 / 2
        if loss > best_loss:
            step /= 2
            continue
        coefs, best_loss, derivatives = (
            candidate,
            loss,
            averages[1:].reshape(-1, len(coefs)),
        )
        gradient = derivatives[0] + penalties * coefs
        hessian = derivatives[1:] + np.diag(penalties)
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        if gradient @ step / 2 < _TOLERANCE:
            return coefs - step
    return coefs


def _make_derivatives_fn(coefs: np.ndarray) -> _BatchAggregator:
    def compute_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        log_odds = coefs @ x
        softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
        probability = np.exp(log_odds - softplus)
        weighted_x = x * np.sqrt(probability * (1 - probability))
        loss = softplus.sum() - y @ log_odds
        return np.r_[loss, x @ (probability - y), (weighted_x @ weighted_x.T).ravel()]

    return compute_derivatives


def _to_matrix_blocks(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch into one row, in column-major order for better compression."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.array([column.to_numpy() for column in batch.columns])
            data = pa.compress(matrix.tobytes(), _CODEC, asbytes=True)
            yield pa.record_batch(
                {"cells": [len(batch)], "size": [matrix.nbytes], "data": [data]}
            )

    renamed_df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    doubles = renamed_df.select(
        *[F.col(name).cast("double") for name in renamed_df.columns]
    )
    with wide_rows(df.sparkSession):
        return checkpoint(
            doubles.mapInArrow(
                compress_batches, "cells bigint, size bigint, data binary"
            )
        )


def _total(blocks: DataFrame, aggregator: _BatchAggregator) -> np.ndarray:
    """Sum the output of ``aggregator`` over all blocks; return an empty array if there are none."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for num_cells, num_bytes, data in zip(*batch.columns):
                decompressed = pa.decompress(
                    data.as_buffer(), num_bytes.as_py(), _CODEC
                )
                matrix = np.frombuffer(decompressed).reshape(-1, num_cells.as_py())
                total = total + aggregator(matrix[:-1], matrix[-1])
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "part": total})

    partials = blocks.mapInArrow(aggregate_partition, "place bigint, part double")
    return np.array(
        [total for _, total in sorted(partials.groupBy("place").sum("part").collect())]
    )
