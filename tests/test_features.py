"""Test the panel and its features with worked examples, invariants and query plan checks."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, executed_plans, to_sorted_tuples
from tests.sample_tables import SMALL_TIMELINE, make_dataframe, make_sale, write_tables
from tillgrid.columns import (
    BLOCK,
    CATEGORY,
    CELL,
    CITY,
    COUNT,
    ITEM,
    PRICE,
    SHOP,
    TARGET,
    TYPE,
)
from tillgrid.features.builder import FeatureBuilder, FeatureOptions
from tillgrid.features.encodings import MeanEncoding, add_mean_encodings
from tillgrid.features.history import SalesHistory
from tillgrid.features.panel import Panel
from tillgrid.features.queries import (
    calendar_lag,
    price_trend,
    revenue_trend_gaps,
    training_panel,
)
from tillgrid.features.recency import ITEM_AGE, PAIR_AGE, SINCE_LAST, add_recency
from tillgrid.features.trends import (
    PRICE_TREND,
    REVENUE_TREND,
    add_latest_price_change,
    compute_revenue_levels,
)
from tillgrid.operators.lags import with_lagged_group_mean
from tillgrid.sources.tables import read_inputs
from tillgrid.timeline import Timeline

_ = None
# Columns: block, shop, item, target, monthly mean, lagged monthly mean, price trend, latest price
# change, revenue trend, months since the pair's previous panel row, pair age and item age.
EXPECTED_FEATURE_ROWS = [
    (0, 0, 10, 20, 5.5, _, _, _, _, _, 0, 0),
    (0, 0, 11, 0, 5.5, _, _, _, _, _, 0, 0),
    (0, 2, 10, 0, 5.5, _, _, _, _, _, 0, 0),
    (0, 2, 11, 2, 5.5, _, _, _, _, _, 0, 0),
    (1, 0, 10, 4, 2, 5.5, 0.25, 0.25, 2.0211, 1, 1, 1),
    (1, 2, 10, 0, 2, 5.5, 0.25, 0.25, -0.2857, 1, 1, 1),
    (2, 0, 10, 6, 3.5, 2, 0.25, 0, -0.6133, 1, 2, 2),
    (2, 0, 11, 1, 3.5, _, _, -0.1667, _, 2, 2, 2),
    (3, 0, 10, 0, 2, 3.5, -0.5, -0.5, -0.6254, 1, 3, 3),
    (3, 0, 11, 3, 2, 3.5, 0.1667, 0.1667, -0.6254, 1, 3, 3),
    (3, 2, 10, 5, 2, _, _, 0, _, 2, 3, 3),
    (3, 2, 11, 0, 2, _, _, -0.1667, _, 3, 3, 3),
    (4, 0, 10, _, _, 2, -0.5, 0, -0.7825, 1, 4, 4),
    (4, 0, 12, _, _, _, _, _, _, _, 0, 0),
    (4, 2, 10, _, _, 2, _, 0, 1.8571, 1, 4, 4),
    (4, 2, 12, _, _, _, _, _, _, _, 0, 0),
]


def test_small_dataset_features_match_expected_rows(spark, small_chain_dir):
    builder = FeatureBuilder(
        read_inputs(spark, small_chain_dir), FeatureOptions(SMALL_TIMELINE)
    )
    cells = add_latest_price_change(builder.build(), builder.history()).cells()
    mean_columns = ["date_avg_item_cnt", "date_avg_item_cnt_lagged_1"]
    trend_columns = [
        F.round(name, 4) for name in (PRICE_TREND, "latest_price_delta", REVENUE_TREND)
    ]
    actual_df = cells.select(
        *CELL, TARGET, *mean_columns, *trend_columns, SINCE_LAST, PAIR_AGE, ITEM_AGE
    )
    assert to_sorted_tuples(actual_df, *CELL) == EXPECTED_FEATURE_ROWS


def test_returns_are_netted_before_clipping(spark):
    counts = {1: [25, -3], 2: [-1], 3: [None], 4: [25, -10]}
    sales = [
        make_sale(item=item, count=count) for item in counts for count in counts[item]
    ]
    cells = Panel.of(
        SalesHistory.of(make_dataframe(spark, "daily_sales", sales))
    ).cells()
    assert to_sorted_tuples(cells.select(ITEM, TARGET)) == [
        (1, 20),
        (2, 0),
        (3, 0),
        (4, 15),
    ]


@pytest.mark.parametrize(
    "keys", [(), (CITY, TYPE), (CATEGORY,), (ITEM, SHOP), (CITY, ITEM)]
)
def test_mean_encoding_matches_generic_lagged_group_mean(spark, awkward_dir, keys):
    panel = FeatureBuilder(read_inputs(spark, awkward_dir)).panel().checkpointed()
    encoded_df = add_mean_encodings(panel, [MeanEncoding("mean", keys, (2, 5))]).cells()
    expected_df = with_lagged_group_mean(
        panel.cells(), [BLOCK, *keys], (2, 5), name="mean"
    )
    assert_same_rows(encoded_df, expected_df.select(*encoded_df.columns))


def test_lags_and_recency_handle_multi_year_history(spark):
    blocks = [0, 1, 64, 65, 130]
    sales = make_dataframe(
        spark, "daily_sales", [make_sale(block, count=block % 9) for block in blocks]
    )
    panel = Panel.of(SalesHistory.of(sales), timeline=Timeline(months=131))
    panel = add_recency(
        add_mean_encodings(panel, [MeanEncoding("own", (ITEM, SHOP), (63, 64, 200))])
    )
    lag_columns = ["own_lagged_63", "own_lagged_64", "own_lagged_200"]
    assert to_sorted_tuples(
        panel.cells().select(BLOCK, SINCE_LAST, PAIR_AGE, ITEM_AGE, *lag_columns)
    ) == [
        (0, _, 0, 0, _, _, _),
        (1, 1, 1, 1, _, _, _),
        (64, 63, 64, 64, 1, 0, _),
        (65, 1, 65, 65, _, 1, _),
        (130, 65, 130, 130, _, _, _),
    ]


def test_leak_free_features_ignore_current_and_future_months(spark, awkward_dir):
    inputs = read_inputs(spark, awkward_dir)
    block = 26
    offset = (F.col(BLOCK) >= block).cast("int") * 3
    perturbed_sales = inputs.daily_sales.withColumns(
        {name: F.col(name) + offset for name in (PRICE, COUNT)}
    )

    def build_month_features(sales):
        builder = FeatureBuilder(
            replace(inputs, daily_sales=sales), FeatureOptions(leak_free=True)
        )
        return builder.build().cells().filter(F.col(BLOCK) == block).drop(TARGET)

    assert_same_rows(
        build_month_features(perturbed_sales), build_month_features(inputs.daily_sales)
    )


def test_cells_are_never_shuffled_sorted_or_windowed(spark, small_chain_dir, capsys):
    FeatureBuilder(
        read_inputs(spark, small_chain_dir)
    ).build().checkpointed().cells().explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not re.search(
        r"\b(Exchange|Sort|Window|CartesianProduct)\b|NestedLoop|Python", plan
    )


def get_sales_scans(spark, query, data_dir):
    with executed_plans(spark) as plans:
        query(spark, data_dir).collect()
    scans = [
        scan
        for plan in plans
        for scan in re.findall(r"\) Scan parquet.*(?:\n.+)+", plan)
    ]
    return [scan for scan in scans if "daily_sales" in scan]


def test_panel_scans_sales_once_with_column_pruning_and_predicate_pushdown(
    spark, small_chain_dir
):
    (scan,) = get_sales_scans(spark, training_panel, small_chain_dir)
    assert "LessThanOrEqual(date_block_num,33)" in scan
    assert PRICE not in scan and "date_text" not in scan
    (scan,) = get_sales_scans(spark, price_trend, small_chain_dir)
    assert COUNT not in scan


def test_target_lags_do_not_sort_cells(spark, small_chain_dir):
    lagged_df = calendar_lag(spark, small_chain_dir)
    with executed_plans(spark) as plans:
        lagged_df.collect()
    assert not any(
        f"{SHOP}#" in sort for sort in re.findall(r"\) Sort\b.*\nInput.*", plans[0])
    )


def test_building_panel_leaves_session_config_unchanged(spark, small_chain_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    training_panel(session, small_chain_dir).collect()
    assert session.conf.getAll == original_conf


def test_revenue_does_not_overflow_on_large_count(spark):
    sales = make_dataframe(
        spark,
        "daily_sales",
        [make_sale(price="999999999999.5", count=1e18), make_sale(1)],
    )
    levels = compute_revenue_levels(SalesHistory.of(sales).shop_months)
    assert to_sorted_tuples(levels.select("date_shop_total_revenue")) == [
        (10,),
        (9.999999999995e29,),
    ]


def test_counts_missing_revenue_trends_by_cause(spark, tmp_path):
    # Shop 2's revenue nets to zero, item 2 has no sales in block 1, and item 3 is new in block 2.
    sales = [
        make_sale(0, 1, 1),
        make_sale(0, 2, 2),
        make_sale(1, 1, 1),
        make_sale(1, 2, 1, count=-1),
    ]
    sales += [make_sale(2, 1, item) for item in (1, 2, 3)]
    gaps = revenue_trend_gaps(spark, write_tables(tmp_path, {"daily_sales": sales}))
    assert to_sorted_tuples(gaps) == [
        (0, 4, 4, 4, 0, 0),
        (1, 2, 1, 0, 0, 1),
        (2, 3, 2, 1, 1, 0),
    ]


@pytest.mark.parametrize("arguments", [((ITEM,), (0,)), ((ITEM, SHOP, CITY), (1,))])
def test_rejects_invalid_encodings(arguments):
    with pytest.raises(ValueError):
        MeanEncoding("mean", *arguments)
