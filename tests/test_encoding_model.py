"""Test persistence, scoring and diagnostics for the explainable encoding model."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import to_sorted_tuples
from tests.sample_tables import make_dataframe
from tillgrid.columns import BLOCK
from tillgrid.errors import InvalidRunError
from tillgrid.forecasting.diagnostics import build_drift_report
from tillgrid.forecasting.encoding_model import (
    EncodingModel,
    build_encoded_cells,
    score_request,
)
from tillgrid.forecasting.queries import forecast_error_report
from tillgrid.sources.tables import read_inputs


def test_saves_and_loads_models_by_run_name(spark, tmp_path):
    model_dir = str(tmp_path)
    models = [EncodingModel(n, {"x": n}, {"x": 0.5}) for n in (1.0, 2.0, 3.0)]
    for model, run_name in zip(models, ("a", "b", "a")):
        model.save(spark, model_dir, run_name)
    assert [
        EncodingModel.load(spark, model_dir, run_name) for run_name in "ba"
    ] == models[1:]
    for bad_run_name, message in [
        ("c", "no saved"),
        ("*", "isn't a name"),
        ("..", "isn't a name"),
    ]:
        with pytest.raises(InvalidRunError, match=message):
            EncodingModel.load(spark, model_dir, bad_run_name)


def test_empty_training_set_returns_empty_forecast(spark, unsold_dir):
    inputs = read_inputs(spark, unsold_dir)
    model = EncodingModel.fit(build_encoded_cells(inputs))
    assert score_request(model, inputs.test_pairs, inputs).isEmpty()
    assert forecast_error_report(spark, unsold_dir).isEmpty()


def test_drift_is_ks_statistic_of_rounded_values(spark):
    values_by_block = {12: [1, 2, 2, 3, None], 33: [2.0000001, 9], 34: [None], 5: [-1]}
    rows = [
        (block, value) for block in values_by_block for value in values_by_block[block]
    ]
    report = build_drift_report(
        make_dataframe(spark, f"{BLOCK} int, x double", rows), ["x"]
    )
    assert to_sorted_tuples(report) == [
        ("test", "x", 0.2, 1, None),
        ("valid", "x", 0.2, 0, 0.5),
    ]
