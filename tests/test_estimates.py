"""Test that approximate queries match the exact results within their stated error bounds."""

import numpy as np
import pytest

from tests.comparison import run_duckdb_query
from tillgrid.operators.queries import approx_outlier_trim
from tillgrid.profiling import queries


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sales(data_dir):
    sql = """
        SELECT * REPLACE (item_price::VARCHAR::DOUBLE AS item_price)
        FROM daily_sales LEFT JOIN item_catalog USING (item_id)
    """
    return run_duckdb_query(data_dir, sql).to_pandas()


def assert_near_rank(estimate, values, probability, relative_error):
    values = values.dropna()
    if values.empty:
        assert estimate is None
        return
    estimate = float(estimate)
    assert values.min() <= estimate <= values.max()
    assert np.sum(values < estimate) <= (probability + relative_error) * len(values) + 1
    assert (
        np.sum(values <= estimate) >= (probability - relative_error) * len(values) - 1
    )


def test_column_quantiles(spark, data_dir, sales):
    rows = queries.approx_column_quantiles(spark, data_dir).collect()
    assert len(rows) == 8
    for row in rows:
        assert row.value_count == sales[row.column_name].count()
        assert_near_rank(
            row.quantile_value, sales[row.column_name], float(row.probability), 1e-4
        )


def test_category_price_quartiles(spark, data_dir, sales):
    valid_sales = sales.dropna(subset=["item_price", "item_category_id"])
    groups = dict(
        iter(valid_sales.groupby(["date_block_num", "item_category_id"]).item_price)
    )
    rows = queries.approx_category_price_quartiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for block, category, count, *quartiles in rows:
        assert count == len(groups[block, category])
        for estimate, probability in zip(quartiles, [0.25, 0.5, 0.75]):
            assert_near_rank(estimate, groups[block, category], probability, 0.01)


def test_outlier_trim(spark, data_dir, sales):
    rows = approx_outlier_trim(spark, data_dir).collect()
    assert len(rows) == sales.date_block_num.nunique()
    for row in rows:
        valid_price_sales = sales[
            sales.item_price.between(0, float(row.price_cutoff), "neither")
        ]
        trimmed_sales = valid_price_sales[
            valid_price_sales.item_cnt_day.between(0, row.count_cutoff, "neither")
        ]
        assert_near_rank(row.price_cutoff, sales.item_price, 0.999, 1e-4)
        assert_near_rank(row.count_cutoff, valid_price_sales.item_cnt_day, 0.999, 1e-4)
        assert row.sale_rows == np.sum(sales.date_block_num == row.date_block_num)
        assert row.kept_rows == np.sum(
            trimmed_sales.date_block_num == row.date_block_num
        )


def test_catalog_growth(spark, data_dir, sales):
    history = sales[sales.date_block_num.between(0, 33)]
    rows = queries.approx_catalog_growth(spark, data_dir).collect()
    assert len(rows) == history.date_block_num.nunique()
    for row in rows:
        month_sales = history[history.date_block_num == row.date_block_num]
        sales_to_date = history[history.date_block_num <= row.date_block_num]
        assert row.active_shops == month_sales.shop_id.nunique()
        assert row.panel_cells == row.active_shops * row.active_items
        for prefix, subset in {
            "active": month_sales,
            "cumulative": sales_to_date,
        }.items():
            pair_count = len(subset.drop_duplicates(["shop_id", "item_id"]))
            assert row[f"{prefix}_items"] == pytest.approx(
                subset.item_id.nunique(), rel=0.05, abs=2
            )
            assert row[f"{prefix}_pairs"] == pytest.approx(pair_count, rel=0.05, abs=2)
