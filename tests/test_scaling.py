"""Test optimizations for large runs: row ordering, compression, task sizing and codegen."""

import itertools
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparison import executed_plans, to_sorted_tuples
from tests.sample_tables import SMALL_TIMELINE, make_dataframe, make_sale, write_tables
from tillgrid.columns import BLOCK, CATEGORY, ITEM, PAIR_ID, SHOP, TARGET
from tillgrid.features.builder import FeatureOptions
from tillgrid.features.history import SalesHistory
from tillgrid.features.queries import mean_encoding_suite, panel_sort
from tillgrid.forecasting.demand import forecast_next_month, validate_model
from tillgrid.forecasting.diagnostics import build_drift_report
from tillgrid.forecasting.model_inputs import MODEL_FEATURES
from tillgrid.forecasting.selection import (
    compare_candidates,
    feature_importance,
    screen_features,
)
from tillgrid.operators import partitioning
from tillgrid.operators.queries import shop_id_merge
from tillgrid.profiling.queries import input_validation, panel_density
from tillgrid.session import METHOD_LIMIT_SETTING, SETTINGS, wide_rows

OPTIONS = FeatureOptions(SMALL_TIMELINE)
METHOD_LIMIT = SETTINGS[METHOD_LIMIT_SETTING]


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a dataset of 480 cells: 4 months x 3 shops x 40 items in two categories."""
    cells = itertools.product(range(4), range(3), range(40))
    tables = {
        "daily_sales": [make_sale(*cell, count=sum(cell) % 3) for cell in cells],
        "item_catalog": [(item, f"Item {item}", item % 2) for item in range(40)],
        "item_categories": [(0, "Games - Board"), (1, "Books - Travel")],
        "shops": [(shop, f"Town{shop} Centre") for shop in range(3)],
    }
    return write_tables(tmp_path_factory.mktemp("chain"), tables)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so 480 rows need 5 tasks (the session has 3 shuffle partitions)."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)


@pytest.fixture
def plain_session(spark, configure):
    """Return the session with the codegen method limit unset, as if not from ``build_session``."""
    configure({METHOD_LIMIT_SETTING: METHOD_LIMIT})
    spark.conf.unset(METHOD_LIMIT_SETTING)
    return spark


@pytest.fixture
def wide_cells(plain_session):
    """Return model cells for blocks 30-34 that raise if computed without the method limit."""
    setting = METHOD_LIMIT_SETTING
    limit = METHOD_LIMIT

    def check_method_limit(batches):
        if TaskContext.get().getLocalProperty(setting) != limit:
            raise RuntimeError("wide rows were computed without the method limit")
        yield from batches

    row_id = F.col("id")
    keys = {
        BLOCK: (row_id % 5 + 30).cast("int"),
        SHOP: row_id % 2,
        ITEM: row_id,
        PAIR_ID: row_id,
    }
    names = (*MODEL_FEATURES, TARGET)
    values = {name: (row_id * (i + 1) % 37 / 10) for i, name in enumerate(names)}
    df = plain_session.range(0, 100, 1, 1).mapInArrow(check_method_limit, "id bigint")
    return df.withColumns(keys | values)


def are_values_clustered(values):
    runs = [value for value, _ in itertools.groupby(values)]
    return len(runs) == len(set(runs))


def check_and_count_files(table_dir):
    """Assert that each part file is clustered and ZSTD-compressed, and return the file count."""
    part_files = [pq.ParquetFile(path) for path in table_dir.rglob("part-*")]
    for part_file in part_files:
        rows = part_file.read().to_pylist()
        assert (
            not rows or part_file.metadata.row_group(0).column(0).compression == "ZSTD"
        )
        for key in (CATEGORY, ITEM):
            assert are_values_clustered((row.get(BLOCK), row[key]) for row in rows)
    return len(part_files)


def is_shuffled_before_aggregation(df):
    """Return whether the plan shuffles scanned rows into five partitions before any aggregation."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    subplan_match = re.search(r"(?s), 5\), REPARTITION_BY_NUM(.*?)FileScan", plan)
    return subplan_match is not None and "Aggregate" not in subplan_match[1]


def test_method_limit_is_set_temporarily_and_never_overrides_existing_value(
    plain_session,
):
    conf = plain_session.conf
    with pytest.raises(ZeroDivisionError), wide_rows(plain_session):
        with wide_rows(plain_session):
            pass
        assert conf.get(METHOD_LIMIT_SETTING) == METHOD_LIMIT
        raise ZeroDivisionError
    assert conf.get(METHOD_LIMIT_SETTING, None) is None
    conf.set(METHOD_LIMIT_SETTING, "7000")
    with wide_rows(plain_session):
        assert conf.get(METHOD_LIMIT_SETTING) == "7000"
    assert conf.get(METHOD_LIMIT_SETTING) == "7000"


def test_forecast_runs_with_method_limit(wide_cells, tmp_path):
    assert forecast_next_month(wide_cells, str(tmp_path)).count() == 20


def test_feature_importance_runs_with_method_limit(wide_cells):
    assert feature_importance(wide_cells).count() == len(MODEL_FEATURES)


def test_candidate_comparison_runs_with_method_limit(wide_cells):
    assert compare_candidates(wide_cells, max_lags=[1], penalties=[0.01]).count() == 13


def test_feature_screening_runs_with_method_limit(wide_cells):
    assert len(screen_features(wide_cells, MODEL_FEATURES[:3], by=SHOP).collect()) == 6


@pytest.mark.usefixtures("small_tasks")
def test_shop_id_merge_repartitions_to_bound_task_size(spark, chain_dir):
    assert is_shuffled_before_aggregation(shop_id_merge(spark, chain_dir))


def test_panel_positions_use_few_lookups_per_cell_and_skip_inactive_months(
    spark, tmp_path
):
    months = {1: [0, 1, 2, 5, 33], 2: [1, 3, 4, 5], 3: [33]}
    sales = [
        make_sale(block, shop, (block + shop) % 4)
        for shop in months
        for block in months[shop]
    ]
    result = panel_sort(spark, write_tables(tmp_path, {"daily_sales": sales}))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"_lesser_items#\d+\[", plan)) == 4
    cells = result.collect()
    for name, sort_keys in (
        ("month", (BLOCK, SHOP, ITEM)),
        ("pair", (SHOP, ITEM, BLOCK)),
    ):
        cells.sort(key=lambda cell: [cell[key] for key in sort_keys])
        assert [cell[f"{name}_position"] for cell in cells] == list(
            range(1, len(cells) + 1)
        )


def test_model_validation_runs_with_method_limit(wide_cells):
    assert validate_model(wide_cells).predictions.count() == 20


def test_encoded_cells_are_clustered_by_month_and_category_with_same_shop_order(
    spark, chain_dir
):
    cells = mean_encoding_suite(spark, chain_dir).withColumn(
        "task", F.spark_partition_id()
    )
    rows = cells.collect()
    assert are_values_clustered((row.task, row[BLOCK], row[ITEM] % 2) for row in rows)
    item_months = itertools.groupby(rows, lambda row: (row[BLOCK], row[ITEM]))
    assert len({tuple(row[SHOP] for row in group) for _, group in item_months}) == 1


def test_item_mean_lags_use_bucketing_to_avoid_shuffle(spark, chain_dir):
    plan = (
        mean_encoding_suite(spark, chain_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Window" in plan and "Bucketed: true" in plan
    assert not re.search(r"\bExchange hashpartitioning\(item_id", plan)


@pytest.mark.usefixtures("small_tasks")
def test_panel_density_repartitions_to_bound_task_size(spark, chain_dir):
    assert is_shuffled_before_aggregation(panel_density(spark, chain_dir))


def test_drift_report_aggregates_across_arrow_batches_with_method_limit(
    wide_cells, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    level = F.when(F.col(ITEM) >= 25, F.when(F.col(BLOCK) == 34, 1).otherwise(0))
    report = build_drift_report(wide_cells.withColumn("level", level), ["level"])
    expected = [("test", "level", 0.25, 0.25, 1.0), ("valid", "level", 0.25, 0.25, 0.0)]
    assert sorted(map(tuple, report.collect())) == expected


@pytest.mark.usefixtures("small_tasks")
def test_duplicate_detection_repartitions_to_bound_task_size(spark, chain_dir):
    assert is_shuffled_before_aggregation(input_validation(spark, chain_dir))


def test_sales_history_computes_shop_lists_and_revenue_only_once(spark):
    sales = [
        make_sale(0, shop, item, count=shop * item)
        for shop in (3, 1, 2)
        for item in (1, 2)
    ]
    with executed_plans(spark) as plans:
        history = SalesHistory.summarize(make_dataframe(spark, "daily_sales", sales))
        for _ in range(2):
            assert to_sorted_tuples(history.shop_months) == [
                (1, 0, 30),
                (2, 0, 60),
                (3, 0, 90),
            ]
    assert len(set(re.findall(r"partial_collect_list\(.*?\)", "".join(plans)))) == 1
    assert sum("Generate" in plan for plan in plans) == 1
