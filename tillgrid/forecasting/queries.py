"""Forecasting and model evaluation queries. Each takes a SparkSession and the data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillgrid.columns import SPLIT
from tillgrid.features.builder import FEATURE_STEPS, FeatureBuilder
from tillgrid.features.history import SalesHistory
from tillgrid.features.panel import Panel
from tillgrid.forecasting.baselines import (
    evaluate_naive_baselines,
    forecast_exponential_smoothing,
)
from tillgrid.forecasting.daily import disaggregate_to_daily
from tillgrid.forecasting.demand import (
    forecast_next_month,
    predict_sale_probabilities,
    validate_model,
)
from tillgrid.forecasting.diagnostics import build_drift_report, build_error_report
from tillgrid.forecasting.elasticity import estimate_category_elasticities
from tillgrid.forecasting.encoding_model import (
    PENALTY,
    EncodingModel,
    build_encoded_cells,
)
from tillgrid.forecasting.factors import fit_demand_factors
from tillgrid.forecasting.launches import (
    forecast_launches,
    launch_curves,
    with_curve_clusters,
)
from tillgrid.forecasting.model_inputs import model_cells
from tillgrid.forecasting.selection import (
    compare_candidates,
    feature_importance,
    screen_features,
)
from tillgrid.operators.nulls import LAG_MARKER, columns_containing, zero_fill
from tillgrid.sources.stored import write_table
from tillgrid.sources.tables import HISTORY_TABLES, read_inputs, read_sales, read_table
from tillgrid.timeline import DEFAULT_TIMELINE
from tillgrid.workspace import scratch_folder

log = logging.getLogger(__name__)


def last_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive baselines and return their errors by month."""
    return evaluate_naive_baselines(
        Panel.of(SalesHistory.of_counts(read_sales(spark, data_dir)))
    )


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each test pair by exponential smoothing of its monthly history."""
    panel = Panel.of(SalesHistory.of_counts(read_sales(spark, data_dir)))
    return forecast_exponential_smoothing(
        panel, read_table(spark, data_dir, "test_pairs")
    )


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each test pair's smoothed forecast to days using its shop's weekday profile."""
    monthly_forecasts = smoothed_demand_forecast(spark, data_dir).drop("history_cells")
    return disaggregate_to_daily(monthly_forecasts, read_sales(spark, data_dir))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each lagged feature with the target in the training and validation splits."""
    cells = FeatureBuilder(read_inputs(spark, data_dir, HISTORY_TABLES)).build().cells()
    eval_cells = zero_fill(cells.filter(DEFAULT_TIMELINE.after_warm_up()))
    cells_with_split = eval_cells.withColumn(SPLIT, DEFAULT_TIMELINE.split_name())
    return screen_features(cells_with_split, columns_containing(cells, LAG_MARKER))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's distribution and null rate in validation and test against training."""
    builder = FeatureBuilder(read_inputs(spark, data_dir))
    panel = builder.panel()
    cells = zero_fill(builder.add(panel, *FEATURE_STEPS).cells())
    return build_drift_report(
        cells, [name for name in cells.columns if name not in panel.columns]
    )


def forecast_linear_model(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Return the coefficients of a ridge fit on the training months' lagged mean encodings."""
    model = EncodingModel.fit(
        build_encoded_cells(read_inputs(spark, data_dir, HISTORY_TABLES)), penalty
    )
    terms = (
        [("intercept", model.intercept), *model.weights.items()]
        if model.weights
        else []
    )
    return spark.createDataFrame(terms, "term string, coefficient double")


def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report linear model validation error and bias by city, shop, category, item and item age."""
    cells = build_encoded_cells(read_inputs(spark, data_dir, HISTORY_TABLES))
    validation_df = cells.filter(DEFAULT_TIMELINE.splits()["valid"])
    return build_error_report(EncodingModel.fit(cells).explain(validation_df))


def forecast_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand model's validation predictions, and save and log its error metrics."""
    validation = validate_model(_load_labelled_model_cells(spark, data_dir))
    errors = write_table(
        validation.errors, scratch_folder(spark, "validation"), "errors"
    )
    log.info("validation errors: %s", errors.first().asDict())
    return validation.predictions


def forecast_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled months and forecast next month's units for every test pair."""
    cells = model_cells(read_inputs(spark, data_dir))
    return forecast_next_month(cells, scratch_folder(spark, "forecast"))


def sale_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a sale for each shop-item pair in the validation month."""
    return predict_sale_probabilities(_load_labelled_model_cells(spark, data_dir))


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of encodings, lags and penalty by error over three consecutive months."""
    return compare_candidates(_load_labelled_model_cells(spark, data_dir))


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the demand model's features by their impact on validation error."""
    return feature_importance(_load_labelled_model_cells(spark, data_dir))


def new_item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict first-month sales of recently launched items from category, name and shop."""
    items = read_table(spark, data_dir, "item_catalog")
    return forecast_launches(_build_coded_panel(spark, data_dir), items)


def item_lifecycle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into five clusters by their sales curves over the first six months."""
    return with_curve_clusters(launch_curves(read_sales(spark, data_dir)))


def demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into item popularity, shop size and month factors."""
    return fit_demand_factors(read_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from monthly item units and prices."""
    items = read_table(spark, data_dir, "item_catalog")
    return estimate_category_elasticities(read_sales(spark, data_dir), items)


def _build_coded_panel(spark: SparkSession, data_dir: str) -> Panel:
    inputs = read_inputs(spark, data_dir, HISTORY_TABLES)
    return FeatureBuilder(inputs, summarize=SalesHistory.of_counts).panel()


def _load_labelled_model_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_cells(read_inputs(spark, data_dir, HISTORY_TABLES))
