"""Test that each query expressible in SQL matches its reference SQL definition."""

import pytest

from tests.comparison import assert_matches_sql_definition
from tillgrid.features import queries as features
from tillgrid.forecasting import queries as forecasting
from tillgrid.operators import queries as operators
from tillgrid.plans import queries as plans
from tillgrid.profiling import queries as profiling
from tillgrid.sources import queries as sources
from tillgrid.streaming import queries as streaming

QUERIES = [
    sources.sales_file_load,
    operators.shop_dimension,
    operators.category_dimension,
    operators.item_dimension,
    operators.label_encode,
    operators.monthly_units,
    operators.sale_date_parts,
    operators.dedupe_by_key,
    operators.outlier_trim,
    operators.item_price_outlier_rounds,
    operators.shop_id_merge,
    operators.duplicate_shop_groups,
    operators.narrow_ids,
    features.training_panel,
    features.combined_panel,
    features.panel_sort,
    features.preview_rows,
    features.calendar_lag,
    features.mean_encode,
    features.lagged_mean_encode,
    features.mean_encoding_suite,
    features.item_month_avg_price,
    features.shop_month_revenue,
    features.price_trend,
    features.price_trend_latest,
    features.revenue_trend,
    features.revenue_trend_gaps,
    features.recency_features,
    features.recency_from_sales,
    features.sentinel_fill,
    plans.late_sales_merge,
    plans.sales_consolidation,
    profiling.table_shapes,
    profiling.distinct_values,
    profiling.distinct_counts,
    profiling.input_validation,
    profiling.daily_sales_trend,
    profiling.monthly_sales_trend,
    profiling.seasonal_sales,
    profiling.monthly_item_summary,
    profiling.column_quantiles,
    profiling.boxplot_stats,
    profiling.describe_numeric,
    profiling.catalog_growth,
    profiling.panel_density,
    profiling.approx_best_sellers,
    profiling.item_category_totals,
    profiling.item_value_classes,
    profiling.suspected_stockouts,
    profiling.unseen_items,
    profiling.unseen_shops,
    profiling.grid_completeness,
    profiling.pair_segments,
    streaming.stream_sales_file_load,
    streaming.stream_sales_enrich,
    streaming.stream_feed_upsert,
    streaming.stream_shop_revenue,
    streaming.stream_feed_lateness,
    streaming.stream_training_panel,
    streaming.stream_shop_daily_trend,
    streaming.stream_pair_recency,
    forecasting.last_month_backtest,
    forecasting.smoothed_demand_forecast,
    forecasting.daily_demand_forecast,
    forecasting.price_elasticity,
    forecasting.feature_target_correlation,
    forecasting.feature_drift,
]

# SQL definitions that aren't named after their query.
DEFINITIONS = {
    profiling.approx_best_sellers: "best_sellers",
    streaming.stream_sales_file_load: "upload_log",
    streaming.stream_sales_enrich: "enriched_postings",
    streaming.stream_feed_upsert: "current_sales",
    streaming.stream_shop_revenue: "posted_shop_revenue",
    streaming.stream_feed_lateness: "feed_lateness",
    streaming.stream_training_panel: "panel_with_net_units",
    streaming.stream_shop_daily_trend: "shop_daily_trend",
    streaming.stream_pair_recency: "pair_recency",
}


def assert_query_matches_definition(spark, query, data_dir):
    definition = DEFINITIONS.get(query, query.__name__)
    assert_matches_sql_definition(query(spark, data_dir), data_dir, definition)


@pytest.mark.parametrize(
    "query",
    [
        operators.label_encode,
        operators.duplicate_shop_groups,
        profiling.distinct_counts,
        profiling.input_validation,
        profiling.grid_completeness,
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_query_matches_definition(spark, query, empty_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        operators.label_encode,
        operators.outlier_trim,
        features.panel_sort,
        features.mean_encode,
        features.mean_encoding_suite,
        profiling.describe_numeric,
        profiling.item_category_totals,
        streaming.stream_sales_enrich,
    ],
)
def test_matches_sql_without_broadcast_joins(spark, awkward_dir, query):
    assert_query_matches_definition(spark, query, awkward_dir)
