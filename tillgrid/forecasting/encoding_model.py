"""Linear forecasting model on lagged mean encodings, with persistence and feature attribution."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.columns import ITEM, PAIR, SHOP, TARGET
from tillgrid.errors import InputError, InvalidRunError
from tillgrid.features.builder import FeatureBuilder, FeatureOptions
from tillgrid.features.encodings import (
    STANDARD_ENCODINGS,
    add_mean_encodings,
    lag_columns,
)
from tillgrid.features.history import SalesHistory
from tillgrid.features.recency import add_recency
from tillgrid.forecasting.ridge import PREDICTION, MonthlyMoments
from tillgrid.functions.numbers import sum_columns, clip
from tillgrid.operators.nulls import zero_fill
from tillgrid.sources.stored import list_completed_tables, write_table
from tillgrid.sources.tables import Inputs
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline

PENALTY = 0.01
FEATURES = lag_columns(STANDARD_ENCODINGS)

# Feature groups whose contributions are summed into one effect column each.
EFFECTS = {
    "item_effect": lag_columns(
        [enc for enc in STANDARD_ENCODINGS if enc.keys == (ITEM,)]
    ),
    "shop_effect": lag_columns(
        [enc for enc in STANDARD_ENCODINGS if enc.keys == (SHOP,)]
    ),
    "other_effect": lag_columns(
        [enc for enc in STANDARD_ENCODINGS if enc.keys not in [(ITEM,), (SHOP,)]]
    ),
}
EXPLANATION_COLUMNS = ("base_value", *EFFECTS, PREDICTION)

_TERMS_SCHEMA = (
    "feature_name string, weight double, train_mean double, base_value double"
)
_REQUEST = "request"


def build_encoded_cells(
    inputs: Inputs, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build the panel with codes, recency and zero-filled ``FEATURES``, checkpointed for reuse."""
    panel = FeatureBuilder(
        inputs, FeatureOptions(timeline), SalesHistory.of_counts
    ).panel()
    panel = add_recency(add_mean_encodings(panel, same_month=False))
    return zero_fill(panel.checkpointed().cells())


@dataclass(frozen=True)
class EncodingModel:
    """Linear model: the mean training target plus a weighted sum of mean-centered features.

    A model fitted on an empty training set has no weights and returns no predictions.
    """

    base_value: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        penalty: float = PENALTY,
        timeline: Timeline = DEFAULT_TIMELINE,
    ) -> EncodingModel:
        """Fit an exact ridge regression on the training months of ``build_encoded_cells``."""
        monthly_moments = MonthlyMoments(
            cells.filter(timeline.splits()["train"]), FEATURES
        )
        moments = monthly_moments.over(monthly_moments.blocks)
        weights = moments.fit(FEATURES, penalty).weights if moments.cells else {}
        return cls(
            moments.mean(TARGET),
            weights,
            {name: moments.mean(name) for name in weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, run_name: str) -> EncodingModel:
        """Load a run's saved model, raising ``InvalidRunError`` if there is none."""
        run_dir = _run_folder(base_dir, run_name)
        if not list_completed_tables(spark, run_dir, "model"):
            raise InvalidRunError(
                f"{base_dir} has no saved model of the run {run_name!r}"
            )
        terms = sorted(
            spark.read.schema(_TERMS_SCHEMA).parquet(f"{run_dir}/model").collect()
        )
        return cls(
            terms[0].base_value if terms else 0.0,
            {term.feature_name: term.weight for term in terms},
            {term.feature_name: term.train_mean for term in terms},
        )

    def save(self, spark: SparkSession, base_dir: str, run_name: str) -> None:
        """Write one row per feature, overwriting only this run's saved model."""
        terms = [
            (*term, self.means[term[0]], self.base_value)
            for term in self.weights.items()
        ]
        terms_df = spark.createDataFrame(terms, _TERMS_SCHEMA).repartition(1)
        write_table(terms_df, _run_folder(base_dir, run_name), "model")

    @property
    def intercept(self) -> float:
        return self.base_value - sum(
            self.weights[name] * self.means[name] for name in self.means
        )

    def explain(self, cells: DataFrame) -> DataFrame:
        """Add ``base_value``, the three ``EFFECTS`` and their clipped sum as ``prediction``."""
        contributions = {
            name: self._effect(features) for name, features in EFFECTS.items()
        }
        contributions = {"base_value": F.lit(self.base_value)} | contributions
        explained = cells.filter(F.lit(bool(self.weights))).withColumns(contributions)
        return explained.withColumn(
            PREDICTION, clip(sum_columns(map(F.col, contributions)))
        )

    def _effect(self, features: Iterable[str]) -> Column:
        fitted_cols = [name for name in features if name in self.weights]
        effects = [
            self.weights[name] * (F.col(name) - self.means[name])
            for name in fitted_cols
        ]
        return sum_columns(effects).cast("double")


def score_request(
    model: EncodingModel,
    request: DataFrame,
    inputs: Inputs,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Append the forecast and its explanation columns to each row of ``request``.

    Only the shop and item columns are required. Any other columns are passed through unchanged
    and do not affect the features.
    """
    if conflicting_cols := sorted(set(request.columns) & set(EXPLANATION_COLUMNS)):
        raise InputError(f"the request already has the columns {conflicting_cols}")
    pairs = request.select(*PAIR, F.struct("*").alias(_REQUEST))
    cells = build_encoded_cells(replace(inputs, test_pairs=pairs), timeline)
    scored = model.explain(cells.filter(timeline.splits()["test"]))
    return scored.select(f"{_REQUEST}.*", *EXPLANATION_COLUMNS)


def _run_folder(base_dir: str, run_name: str) -> str:
    if not re.fullmatch(r"[^\W_][\w.-]*", run_name):
        raise InvalidRunError(f"{run_name!r} isn't a name of letters, digits and . _ -")
    return f"{base_dir}/{run_name}"
