"""Test logistic regression against MLlib and on empty or single-class labels."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests.comparison import executed_plans
from tests.sample_tables import make_dataframe
from tillgrid.forecasting.logistic import fit_logistic
from tillgrid.forecasting.ridge import LinearModel


def test_converges_to_mllib_solution_in_few_passes(spark):
    rng = np.random.default_rng(0)
    features = ["a", "b", "constant", "zero"]
    a, noise = rng.normal(size=(2, 400))
    labels = (a * 2 - 1 + rng.logistic(size=400) > 0).astype(float)
    rows = np.column_stack(
        [a, 30 * a + noise + 5, np.full(400, 0.3), np.zeros(400), labels]
    )
    schema = ", ".join(f"{name} double" for name in (*features, "label"))
    df = make_dataframe(spark, schema, rows.tolist())
    with executed_plans(spark) as plans:
        model = fit_logistic(
            df.repartition(3), features, F.col("label") > 0, penalty=0.001
        )
    assert len(plans) <= 10

    train_df = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    mllib_model = LogisticRegression(regParam=0.001, maxIter=200, tol=1e-14).fit(
        train_df.coalesce(1)
    )
    expected = [mllib_model.intercept, *mllib_model.coefficients.toArray()]
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    ("labels", "log_odds"), [([], 0), ([1], math.inf), ([0, 0], -math.inf)]
)
def test_empty_or_single_class_labels_give_intercept_only_model(
    spark, labels, log_odds
):
    df = make_dataframe(spark, "a double, label int", enumerate(labels))
    assert fit_logistic(df, ["a"], F.col("label") > 0, 0.001) == LinearModel(
        log_odds, {}
    )
