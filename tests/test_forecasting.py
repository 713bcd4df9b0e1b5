"""Test models against brute-force reference fits and check their accuracy on held-out months."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.sample_tables import make_dataframe, make_sale, write_tables
from tillgrid.columns import BLOCK, CELL, ITEM, PAIR, SHOP, TARGET
from tillgrid.definitions import load_sql_definition
from tillgrid.forecasting import queries
from tillgrid.forecasting.clipped_errors import (
    compute_clipped_rmse,
    compute_permutation_rmse,
)
from tillgrid.forecasting.demand import (
    fit_boosted_trees,
    forecast_next_month,
    predict_sale_probabilities,
    validate_model,
)
from tillgrid.forecasting.launches import estimate_name_effects
from tillgrid.forecasting.model_inputs import MODEL_FEATURES, model_cells
from tillgrid.forecasting.ridge import LinearModel, MonthlyMoments, fit_ridge
from tillgrid.forecasting.selection import compare_candidates, feature_importance
from tillgrid.sources.tables import read_inputs, read_table
from tillgrid.timeline import Timeline
from tillgrid.workspace import materialize


def run_sql_definition(data_dir, name):
    return run_duckdb_query(data_dir, load_sql_definition(name)).to_pandas()


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def compute_roc_auc(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


@pytest.fixture(scope="module")
def cells(spark, medium_dir):
    return materialize(model_cells(read_inputs(spark, medium_dir)), "model-cells")


@pytest.fixture(scope="module")
def panel(medium_dir):
    return run_sql_definition(medium_dir, "training_panel")


@pytest.fixture(scope="module")
def last_month(panel):
    """Return the validation month's cells with each item's mean target from the previous month."""
    item_means = panel[panel[BLOCK] == 32].groupby(ITEM)[TARGET].mean()
    month = panel[panel[BLOCK] == 33]
    return month.assign(item_mean=month[ITEM].map(item_means).fillna(0))


def test_model_outperforms_both_naive_baselines(
    spark, medium_dir, shared_dir, panel, last_month
):
    predictions = queries.forecast_validation(spark, medium_dir)
    scored = last_month.merge(predictions.toPandas(), validate="1:1")
    assert len(scored) == len(last_month) and scored.prediction.between(0, 20).all()
    train_mean = panel[panel[BLOCK].between(12, 32)][TARGET].mean()
    errors = [
        rmse(f, scored[TARGET])
        for f in (scored.prediction, train_mean, scored.item_mean)
    ]
    saved_errors = spark.read.parquet(f"{shared_dir}/validation-*/errors")
    assert list(saved_errors.first()) == pytest.approx(errors)
    assert errors[0] < 0.95 * min(errors[1:])


def test_validation_targets_do_not_leak_into_model(cells):
    masked_df = cells.withColumn(
        TARGET, F.when(F.col(BLOCK) == 33, 20.0).otherwise(F.col(TARGET))
    )
    predictions = [
        validate_model(df).predictions.drop(TARGET) for df in (cells, masked_df)
    ]
    assert_same_rows(*predictions)


def test_boosted_trees_can_replace_linear_model(cells):
    errors = validate_model(cells, partial(fit_boosted_trees, trees=3)).errors.first()
    assert errors.rmse_model < min(errors.rmse_train_mean, errors.rmse_item_mean)


def test_every_test_pair_gets_a_plausible_forecast(
    spark, medium_dir, shared_dir, last_month
):
    forecast = queries.forecast_test_pairs(spark, medium_dir)
    assert_same_rows(
        forecast.drop("prediction"), read_table(spark, medium_dir, "test_pairs")
    )
    assert_same_rows(
        spark.read.parquet(f"{shared_dir}/forecast-*/forecast"), forecast.drop(*PAIR)
    )
    assert forecast.toPandas().prediction.between(0, 20).all()
    matched = last_month.merge(forecast.toPandas())
    assert matched.prediction.corr(matched[TARGET]) > 0.6
    assert 0.5 < matched.prediction.mean() / matched[TARGET].mean() < 2


def test_sale_probabilities_are_calibrated_and_beat_baseline_auc(
    spark, medium_dir, last_month
):
    probabilities = queries.sale_probability(spark, medium_dir)
    scored = last_month.merge(probabilities.toPandas(), validate="1:1")
    assert len(scored) == len(last_month) and scored.sold.equals(scored[TARGET] > 0)
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(scored.sold.mean(), abs=0.03)
    baseline_auc = compute_roc_auc(scored.item_mean, scored.sold)
    assert compute_roc_auc(scored.probability, scored.sold) > baseline_auc + 0.02


def test_model_selection_ranks_candidates_and_best_beats_baseline(
    spark, medium_dir, cells
):
    ranking = (
        queries.forecast_model_selection(spark, medium_dir)
        .sort("candidate_rank")
        .toPandas()
    )
    assert ranking.mean_rmse.is_monotonic_increasing and set(
        ranking.validation_months
    ) == {3}
    assert list(ranking.chosen) == [True] + [False] * (len(ranking) - 1)
    best = ranking.iloc[0]
    assert "date_item_avg_item_cnt" in best.feature_groups.split()
    fit = partial(fit_ridge, penalty=best.penalty)
    folds = [
        validate_model(cells, fit, best.features.split(), Timeline(n))
        for n in (32, 33, 34)
    ]
    errors = pd.concat(fold.errors.toPandas() for fold in folds)
    assert best.mean_rmse == pytest.approx(errors.rmse_model.mean())
    assert best.worst_rmse == pytest.approx(errors.rmse_model.max())
    assert (errors.rmse_model < errors.rmse_item_mean).all()


def test_feature_importance_ranks_all_features_of_published_model(
    spark, medium_dir, cells
):
    ranking = queries.forecast_feature_importance(spark, medium_dir).toPandas()
    ranking = ranking.sort_values("importance_rank")
    (validation_rmse,) = set(ranking.validation_rmse)
    assert validation_rmse == pytest.approx(
        validate_model(cells).errors.first().rmse_model
    )
    assert sorted(ranking.feature_name) == sorted(MODEL_FEATURES)
    rmse_increases = ranking.set_index("feature_name").rmse_increase_when_shuffled
    assert rmse_increases.is_monotonic_decreasing
    assert rmse_increases["expected_units"] > 10 * abs(rmse_increases["revenue_move"])


def test_rmse_from_moments_matches_row_level_rmse(spark):
    a, b, y = np.random.default_rng(0).normal(size=(3, 5))
    schema = f"{BLOCK} int, a double, b double, {TARGET} double"
    monthly_moments = MonthlyMoments(
        make_dataframe(spark, schema, zip([0, 0, 1, 1, 1], a, b, y)), ["a", "b"]
    )
    moments = monthly_moments.over([0, 1])
    model = moments.fit(["a", "b"], 0.1)
    forecast = model.intercept + model.weights["a"] * a + model.weights["b"] * b
    assert moments.rmse(model) == pytest.approx(rmse(forecast, y))


def test_clipped_and_permutation_rmse_match_numpy(spark):
    rng = np.random.default_rng(0)
    a, b = np.sort(rng.normal(0, 9, (2, 20_000)))
    rows = [
        (0, 1, item, *values) for item, values in enumerate(zip(a, b, a.clip(0, 20)))
    ]
    schema = f"{BLOCK} int, {SHOP} bigint, {ITEM} bigint, a double, b double, {TARGET} double"
    df = make_dataframe(spark, schema, rows)
    model = LinearModel(1.0, {"a": 2.0, "b": 0.0})
    base_rmse = rmse((1 + 2 * a).clip(0, 20), a.clip(0, 20))
    permuted_rmse = rmse((1 + 2 * rng.permutation(a)).clip(0, 20), a.clip(0, 20))
    assert compute_clipped_rmse(df, ["a", "b"], {0: [model]}) == {
        0: [pytest.approx(base_rmse)]
    }
    assert compute_permutation_rmse(df, model)[0] == pytest.approx(
        [permuted_rmse, base_rmse], rel=0.02
    )


def test_constant_feature_has_zero_weight(spark):
    rows = [(0, 0.1, x, 3 * x + 0.7) for x in np.linspace(0, 1, 77)]
    cells = make_dataframe(
        spark, f"{BLOCK} int, fixed double, x double, {TARGET} double", rows
    )
    model = fit_ridge(cells, ["fixed", "x"], penalty=1e-9)
    assert model.weights == {"fixed": 0, "x": pytest.approx(3)}


def test_demand_factors_match_iterative_proportional_fitting_on_dense_panel(
    spark, awkward_dir
):
    panel = run_sql_definition(awkward_dir, "training_panel")
    keys = {"item": ITEM, "shop": SHOP, "block": BLOCK}
    factors = pd.DataFrame(1.0, panel.index, list(keys))
    for dim, key in list(keys.items()) * 10:
        exposure = (
            factors.drop(columns=dim).prod(axis=1).groupby(panel[key]).transform("sum")
        )
        units = panel.groupby(key)[TARGET].transform("sum")
        factors[dim] = (units / exposure).where(exposure != 0, 0.0)
    expected = {
        (dim, member): factor
        for dim, key in keys.items()
        for member, factor in zip(panel[key], factors[dim])
    }
    rows = queries.demand_factors(spark, awkward_dir).collect()
    assert {row[:2]: row.factor for row in rows} == pytest.approx(expected, rel=1e-9)


def test_launches_are_forecast_from_earlier_launches(spark, medium_dir, panel):
    launches = panel[panel[BLOCK] == panel.groupby(ITEM)[BLOCK].transform("min")]
    forecast = queries.new_item_forecast(spark, medium_dir).toPandas()
    held_out = launches[launches[BLOCK] >= 28]
    assert (
        len(held_out.merge(forecast, on=[*CELL, TARGET]))
        == len(held_out)
        == len(forecast)
    )
    assert forecast.prediction.between(0, 20).all()
    assert forecast.prediction.corr(forecast[TARGET]) > 0.2
    train_mean = launches[launches[BLOCK].between(1, 27)][TARGET].mean()
    assert 0.5 < forecast.prediction.mean() / train_mean < 2


def test_name_effects_shrink_rare_words_more_than_common_words(spark):
    train_rows = [
        (1, "Zither", 4.0),
        *((item_id, "Deluxe", 4.0) for item_id in range(10, 40)),
    ]
    new_rows = [
        (2, "zither", None),
        (3, "deluxe", None),
        (4, "unheard of", None),
        (5, None, None),
    ]
    items = make_dataframe(
        spark,
        "item_id bigint, item_name string, surprise double",
        train_rows + new_rows,
    )
    effects = dict(
        estimate_name_effects(items, items_for_half_effect=30)
        .where("item_id < 10")
        .collect()
    )
    assert effects == pytest.approx({1: 0, 2: 4 / 31, 3: 2, 4: 0})


def test_monthly_forecast_is_allocated_by_shop_weekday_share(spark, tmp_path):
    # Shop 1 sold 3 units on a Monday and 1 on a Friday. November 2024 has 4 Mondays and 5 Fridays.
    sales = [
        make_sale(33, count=3, date="7.10.2024"),
        make_sale(33, count=1, date="11.10.2024"),
    ]
    sales.append(make_sale(33, shop=2, count=6, date=None))
    data_dir = write_tables(
        tmp_path, {"daily_sales": sales, "test_pairs": [(1, 1, 1), (2, 2, 1)]}
    )
    daily = queries.daily_demand_forecast(spark, data_dir).toPandas()
    assert daily.groupby(SHOP).forecast.sum().to_dict() == pytest.approx({1: 4, 2: 6})
    by_day = {
        (row.shop_id, row.sale_date.day): row.forecast for row in daily.itertuples()
    }
    actual = [by_day[1, 4], by_day[1, 1], by_day[1, 2], by_day[2, 2]]
    assert actual == pytest.approx([4 * 3 / 17, 4 * 1 / 17, 0, 6 / 30])


def test_launch_curves_form_compact_clusters(spark, medium_dir):
    result = queries.item_lifecycle_clusters(spark, medium_dir)
    curves = run_duckdb_query(medium_dir, load_sql_definition("launch_curves"))
    assert_same_rows(result.drop("cluster_id"), curves)
    items = result.toPandas()
    shares = items.filter(like="share_")
    centroids = shares.groupby(items.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert np.mean(squared_distances.argmin(axis=1) == items.cluster_id) >= 0.95
    inertia = squared_distances[np.arange(len(items)), items.cluster_id].sum()
    assert inertia <= 0.55 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_models_handle_edge_case_rows(spark, awkward_dir, tmp_path):
    cells = model_cells(read_inputs(spark, awkward_dir))
    assert (
        forecast_next_month(cells, str(tmp_path))
        .toPandas()
        .prediction.between(0, 20)
        .all()
    )
    assert predict_sale_probabilities(cells).toPandas().probability.between(0, 1).all()
    clusters = queries.item_lifecycle_clusters(spark, awkward_dir).drop("cluster_id")
    assert_same_rows(
        clusters, run_duckdb_query(awkward_dir, load_sql_definition("launch_curves"))
    )


def test_empty_sales_produce_empty_results(spark, empty_dir):
    cells = model_cells(read_inputs(spark, empty_dir))
    results = [
        validate_model(cells).predictions,
        predict_sale_probabilities(cells),
        compare_candidates(cells),
        feature_importance(cells),
        queries.forecast_linear_model(spark, empty_dir),
        queries.new_item_forecast(spark, empty_dir),
        queries.item_lifecycle_clusters(spark, empty_dir),
        queries.demand_factors(spark, empty_dir),
    ]
    assert all(result.isEmpty() for result in results)
