"""Test that batch jobs are resumable, are idempotent and leave unaffected partitions untouched."""

import re
from dataclasses import replace
from datetime import datetime

import pytest

from tests.comparison import to_sorted_tuples
from tests.sample_tables import SMALL_TIMELINE, UPLOAD_HEADER, make_dataframe, make_sale
from tillgrid.columns import BLOCK
from tillgrid.features.builder import FeatureOptions
from tillgrid.plans.consolidation import consolidate_sales
from tillgrid.plans.late_sales import PanelStore
from tillgrid.sources.tables import read_inputs, read_sales

OPTIONS = FeatureOptions(SMALL_TIMELINE)


@pytest.fixture(scope="module")
def inputs(spark, small_chain_dir):
    return read_inputs(spark, small_chain_dir)


def list_files_by_month(table_dir):
    """List the files in each month partition.

    Spark generates new file names on every write, so a rewritten partition has different files.
    """
    return {
        month.name: sorted(month.iterdir()) for month in table_dir.glob(f"{BLOCK}=*")
    }


def test_late_sales_merge_is_idempotent_and_applies_corrections(spark, tmp_path):
    store = PanelStore(spark, str(tmp_path))
    store.create(
        make_dataframe(
            spark, "daily_sales", [make_sale(0, count=2), make_sale(1, count=25)]
        )
    )
    first_month_files = list_files_by_month(tmp_path / "panel")[f"{BLOCK}=0"]

    def merge(*records):
        rows = [
            (sale_id, datetime(2022, 3, day), *row) for sale_id, day, row in records
        ]
        return to_sorted_tuples(store.merge(make_dataframe(spark, "sales_feed", rows)))

    feed = [
        (1, 1, make_sale(1, count=-7)),
        (2, 1, make_sale(1, shop=2, item=2, count=4)),
    ]
    assert merge(*feed) == [
        (0, 1, 1, 2, 2, "unchanged"),
        (1, 1, 1, 18, 20, "updated"),
        (1, 1, 2, 0, None, "inserted"),
        (1, 2, 1, 0, None, "inserted"),
        (1, 2, 2, 4, None, "inserted"),
    ]
    assert [row[-1] for row in merge(*feed)] == ["unchanged"] * 5
    assert merge((2, 9, make_sale(2, count=4))) == [
        (0, 1, 1, 2, 2, "unchanged"),
        (1, 1, 1, 18, 18, "unchanged"),
        (2, 1, 1, 4, None, "inserted"),
    ]
    assert list_files_by_month(tmp_path / "panel")[f"{BLOCK}=0"] == first_month_files
    assert [row[-1] for row in merge()] == ["unchanged"] * 3


def test_consolidates_three_sources_into_feature_job_input(spark, tmp_path):
    history = make_dataframe(
        spark,
        "daily_sales",
        [make_sale(date="2022-01-31")] * 6 + [make_sale(date="1/2-2022")],
    )
    feed_rows = [
        (7, datetime(2022, 3, day), *make_sale(count=day, date="5/3/2022"))
        for day in (1, 2, 2)
    ]
    csv_text = (
        f"{UPLOAD_HEADER}\n9-4-2022,3,1,1,10,4\nsoon,3,1,1,10,5\n1.1.2022,x,1,1,10,6"
    )
    uploads = make_dataframe(
        spark, "sales_files", [(2, "a.csv", csv_text), (1, "a.csv", csv_text)]
    )
    feed = make_dataframe(spark, "sales_feed", feed_rows)
    for _ in range(2):
        sales = consolidate_sales(history, feed, uploads, str(tmp_path))
    actual = sales.select(
        "source_name", "source_id", "line_no", "date_text", "item_cnt_day"
    )
    assert to_sorted_tuples(actual) == [
        ("feed", 7, None, "05.03.2022", 2),
        ("history", None, None, None, 1),
        *[("history", None, None, "31.01.2022", 1)] * 6,
        ("upload", 1, 2, "09.04.2022", 4),
        ("upload", 1, 3, None, 5),
    ]
    assert read_sales(spark, str(tmp_path)).dropna().count() == 8
    outputs = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert to_sorted_tuples(outputs["quarantine"]) == [
        (1, 4, "1.1.2022,x,1,1,10,6", "bad_number")
    ]
    assert [
        outputs[f"{name}_preview"].count() for name in ("history", "feed", "upload")
    ] == [5, 3, 2]
