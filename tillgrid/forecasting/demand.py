"""Models that predict monthly units and sale probability for each shop-item-month cell.

All models take the output of ``model_cells`` as input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import PAIR, PAIR_ID, TARGET
from tillgrid.forecasting.logistic import fit_logistic
from tillgrid.forecasting.model_inputs import ITEM_MEAN_LAST_MONTH, MODEL_FEATURES
from tillgrid.forecasting.ridge import PREDICTION, LinearModel, fit_ridge
from tillgrid.functions.numbers import clip, null_to_zero, root_mean_squared
from tillgrid.session import wide_rows
from tillgrid.sources.stored import write_table
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint


class Model(Protocol):
    def transform(self, cells: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""


Learner = Callable[[DataFrame, Sequence[str]], Model]


@dataclass(frozen=True)
class ValidationResult:
    """Validation-month predictions, with the RMSE of the model and of the naive baselines."""

    predictions: DataFrame
    errors: DataFrame


def fit_boosted_trees(
    cells: DataFrame, features: Sequence[str], trees: int = 30, max_depth: int = 5
) -> Model:
    """Fit a GBT model. Unlike ``fit_ridge``, it learns interactions, at one pass per tree level."""
    regressor = GBTRegressor(labelCol=TARGET, maxIter=trees, maxDepth=max_depth, seed=0)
    return Pipeline(stages=[_build_assembler(features), regressor]).fit(cells)


def validate_model(
    cells: DataFrame,
    learner: Learner = fit_ridge,
    features: Sequence[str] = MODEL_FEATURES,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> ValidationResult:
    """Fit on the training months and evaluate on the validation month.

    The naive baselines are the mean training target and the item's previous-month mean.
    """
    splits = timeline.splits()
    train_df = cells.filter(splits["train"])
    scored = _predict(learner(train_df, features), cells.filter(splits["valid"]))
    with wide_rows(cells.sparkSession):
        scored = checkpoint(
            scored.select(*PAIR, TARGET, PREDICTION, ITEM_MEAN_LAST_MONTH)
        )
        train_mean = train_df.agg(null_to_zero(F.avg(TARGET))).first()[0]
    forecasts = {
        "rmse_model": F.col(PREDICTION),
        "rmse_train_mean": F.lit(train_mean),
        "rmse_item_mean": F.col(ITEM_MEAN_LAST_MONTH),
    }
    errors = [
        root_mean_squared(forecasts[name] - F.col(TARGET)).alias(name)
        for name in forecasts
    ]
    return ValidationResult(scored.drop(ITEM_MEAN_LAST_MONTH), scored.agg(*errors))


def forecast_next_month(
    cells: DataFrame,
    output_dir: str,
    learner: Learner = fit_ridge,
    features: Sequence[str] = MODEL_FEATURES,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Fit on all labelled months, predict every test pair, and write the ``forecast`` table."""
    model = learner(cells.filter(timeline.in_history()), features)
    scored = _predict(model, cells.filter(timeline.splits()["test"]))
    with wide_rows(cells.sparkSession):
        forecast = checkpoint(scored.select(PAIR_ID, *PAIR, PREDICTION))
    write_table(forecast.select(PAIR_ID, PREDICTION), output_dir, "forecast")
    return forecast


def predict_sale_probabilities(
    cells: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Fit a logistic model and return each validation cell's ``sold`` label and probability."""
    splits = timeline.splits()
    labelled = cells.withColumn("sold", F.col(TARGET) > 0)
    train_df = labelled.filter(splits["train"])
    logit_model = fit_logistic(train_df, MODEL_FEATURES, F.col("sold"), penalty=0.001)
    probability = (1 / (1 + F.exp(-F.col(PREDICTION)))).alias("probability")
    return logit_model.transform(labelled.filter(splits["valid"])).select(
        *PAIR, "sold", probability
    )


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _predict(model: Model, cells: DataFrame) -> DataFrame:
    return model.transform(cells).withColumn(PREDICTION, clip(F.col(PREDICTION)))
