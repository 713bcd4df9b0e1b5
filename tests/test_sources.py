"""Test reading and writing files. The malformed files used here are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import settings
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparison import executed_plans, to_sorted_tuples
from tests.sample_tables import UPLOAD_HEADER, make_dataframe
from tillgrid import files
from tillgrid.sources.stored import MonthlyTable
from tillgrid.sources.uploads import load_uploads


def test_uploads_are_split_into_typed_sales_and_quarantined_rows(spark, tmp_path):
    lines = [
        UPLOAD_HEADER,
        "5.3.2023,14,1,2,3.5,",
        "",
        "a,b",
        "x,14,1,2,3,y",
        "x,14,1,2,3,4",
    ]
    uploads = make_dataframe(
        spark, "sales_files", [(1, "a", "\r\n".join(lines)), (2, "b", "what\n1,2")]
    )
    loaded = load_uploads(uploads, str(tmp_path))
    assert to_sorted_tuples(loaded.sales) == [
        (1, 2, date(2023, 3, 5), 14, 1, 2, Decimal("3.5"), None)
    ]
    assert to_sorted_tuples(loaded.quarantine) == [
        (1, 4, "a,b", "bad_width"),
        (1, 5, "x,14,1,2,3,y", "bad_number"),
        (1, 6, "x,14,1,2,3,4", "bad_date"),
        (2, 2, "1,2", "bad_header"),
    ]


def cells(spark, num_rows):
    return make_dataframe(
        spark, "item_id bigint, date_block_num int", [(i, 0) for i in range(num_rows)]
    )


def test_monthly_table_overwrites_only_given_partitions_even_with_no_rows(
    spark, tmp_path
):
    schema = "date_block_num int, units double"
    table = MonthlyTable(spark, str(tmp_path / "t"))
    table.create(make_dataframe(spark, schema, [(-1, 1), (1, 1), (2, 1)]), last_block=3)
    assert table.blocks() == [-1, 1, 2, 3]
    table.replace(make_dataframe(spark, schema, [(-1, 9), (1, 9)]), [1, 2])
    assert to_sorted_tuples(table.read()) == [(-1, 1), (1, 9)]
    with pytest.raises(AnalysisException, match="already exists"):
        table.create(make_dataframe(spark, schema, []), last_block=3)


def test_failed_overwrite_leaves_existing_partitions_readable(
    spark, tmp_path, monkeypatch
):
    schema = "date_block_num int, units double"
    table = MonthlyTable(spark, str(tmp_path / "t"))
    table.create(make_dataframe(spark, schema, [(1, 1), (2, 1)]), last_block=2)
    new_df = make_dataframe(spark, schema, [(1, 9), (2, 9)])
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            new_df.withColumn("units", F.raise_error("disk full").cast("double")),
            [1, 2],
        )
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 1)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_bytes", lambda *_: 1 / 0)
        table.replace(new_df, [1, 2])
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 1)]

    with executed_plans(spark) as plans:
        table.replace(new_df, [1, 2])
    assert len(plans) == 1
    assert to_sorted_tuples(table.read()) == [(1, 9), (2, 9)]
    assert to_sorted_tuples(spark.read.parquet(table.path)) == [(9, 1), (9, 2)]
