"""Closed-form ridge regression in a single pass over the data.

Least squares only needs the Gram matrix (the sums of pairwise column products). Spark aggregates
one per month, and its size is independent of the row count. Any subset of the features can then be
fitted on any months and evaluated on any others without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, TARGET
from tillgrid.functions.numbers import sum_columns
from tillgrid.session import wide_rows

PREDICTION = "prediction"
DEFAULT_PENALTY = 0.001

_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: Mapping[str, float]

    def transform(self, cells: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction`` column."""
        weighted_sum = sum_columns(
            F.col(name) * weight for name, weight in self.weights.items()
        )
        return cells.withColumn(PREDICTION, weighted_sum + self.intercept)


@dataclass(frozen=True)
class Moments:
    """Row count, column means and population covariance matrix for a set of cells."""

    columns: Sequence[str]
    cells: int
    means: np.ndarray
    covariances: np.ndarray

    def fit(self, features: Sequence[str], penalty: float) -> LinearModel:
        """Fit a model that minimizes MSE plus ``penalty`` times the sum of squared weights.

        Features aren't rescaled and the intercept isn't penalized. Empty input gives all zeros.
        """
        if penalty <= 0:
            raise ValueError(
                "the penalty must be positive, or the best model may not be unique"
            )
        x = self._places(features)
        y = self.columns.index(TARGET)
        regularized_cov = self.covariances[np.ix_(x, x)] + penalty * np.eye(len(x))
        weights = np.linalg.solve(regularized_cov, self.covariances[x, y])
        intercept = self.means[y] - self.means[x] @ weights
        return LinearModel(float(intercept), dict(zip(features, weights.tolist())))

    def mean(self, column: str) -> float:
        return float(self.means[self.columns.index(column)])

    def rmse(self, model: LinearModel) -> float:
        """Return the RMSE of the model's unclipped predictions on these cells."""
        coefs = np.zeros(len(self.columns))
        coefs[self._places(model.weights)] = list(model.weights.values())
        coefs[self.columns.index(TARGET)] = -1.0
        bias = model.intercept + self.means @ coefs
        return float(np.sqrt(max(coefs @ self.covariances @ coefs, 0.0) + bias**2))

    def _places(self, names: Iterable[str]) -> list[int]:
        return [self.columns.index(name) for name in names]


class MonthlyMoments:
    """Per-month Gram matrices of the features, the target and a constant intercept column."""

    def __init__(self, cells: DataFrame, features: Sequence[str]) -> None:
        """Aggregate the matrices in one scan of ``cells``. Features and target must be non-null."""
        self._columns = [*features, TARGET]
        self._width = len(self._columns) + 1
        value_cols = [F.col(name).cast("double") for name in self._columns]
        partials = _compute_partial_gram_matrices(
            cells.select(BLOCK, *value_cols, F.lit(1.0).alias("one"))
        )
        totals = (
            partials.select(BLOCK, F.posexplode("products").alias("place", "product"))
            .groupBy(BLOCK, "place")
            .agg(F.sum("product").alias("total"))
            .groupBy(BLOCK)
            .agg(F.sort_array(F.collect_list(F.struct("place", "total")))["total"])
        )
        with wide_rows(cells.sparkSession):
            self._products = {
                block: np.array(products) for block, products in totals.collect()
            }

    @property
    def blocks(self) -> list[int]:
        """The month blocks that have data, in ascending order."""
        return sorted(self._products)

    def over(self, blocks: Iterable[int]) -> Moments:
        """Return the pooled moments of all cells in ``blocks``."""
        monthly_grams = [
            self._products[block] for block in blocks if block in self._products
        ]
        gram = sum(monthly_grams, np.zeros(self._width**2)).reshape(
            self._width, self._width
        )
        row_count = round(gram[-1, -1])
        raw_moments = gram / max(row_count, 1)
        means = raw_moments[-1, :-1]
        cov = raw_moments[:-1, :-1] - np.outer(means, means)
        # Zero out floating-point noise in a constant column's variance so that its weight is 0.
        has_variance = np.diag(cov) > _EPSILON * means**2
        return Moments(
            self._columns, row_count, means, cov * np.outer(has_variance, has_variance)
        )


def fit_ridge(
    cells: DataFrame, features: Sequence[str], penalty: float = DEFAULT_PENALTY
) -> LinearModel:
    """Fit a ridge regression of the target on all rows of ``cells``."""
    moments = MonthlyMoments(cells, features)
    return moments.over(moments.blocks).fit(features, penalty)


def _compute_partial_gram_matrices(df: DataFrame) -> DataFrame:
    """Compute a flattened Gram matrix per partition and month. The first column is the month."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = {}
        for batch in batches:
            blocks, *columns = (column.to_numpy() for column in batch.columns)
            matrix = np.array(columns)
            unique_blocks = np.unique(blocks).tolist()
            for block in unique_blocks:
                x = (
                    matrix
                    if len(unique_blocks) == 1
                    else matrix.compress(blocks == block, axis=1)
                )
                grams[block] = grams.get(block, 0.0) + (x @ x.T).ravel()
        products = pa.array(list(grams.values()), pa.list_(pa.float64()))
        yield pa.record_batch(
            {BLOCK: pa.array(list(grams), pa.int32()), "products": products}
        )

    return df.mapInArrow(aggregate_partition, f"{BLOCK} int, products array<double>")
