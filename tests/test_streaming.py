"""Tests that streaming jobs process each row exactly once, even across failures."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql_definition, to_sorted_tuples
from tests.sample_tables import (
    make_arrow_table,
    make_edge_case_dataset,
    make_dataframe,
    make_sale,
)
from tillgrid.streaming.feed import (
    EnrichedSalesStream,
    FeedLatenessStream,
    ShopRevenueStream,
)
from tillgrid.streaming.job import STATE_SETTINGS
from tillgrid.streaming.sales import TrainingPanelStream
from tillgrid.streaming.tables import AppendTable, SumTable, UpsertTable
from tillgrid.streaming.uploads import UploadStream

SCHEMA = "key int, value string"


def write_as_two_files(input_dir, table_name):
    rows = make_edge_case_dataset()[table_name]
    input_dir.mkdir()
    for part in range(2):
        pq.write_table(
            make_arrow_table(table_name, rows[part::2]), input_dir / f"{part}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize(
    ("job_class", "definition"),
    [
        (UploadStream, "upload_log"),
        (EnrichedSalesStream, "enriched_postings"),
        (ShopRevenueStream, "posted_shop_revenue"),
        (FeedLatenessStream, "feed_lateness"),
        (TrainingPanelStream, "panel_with_net_units"),
    ],
)
def test_crash_between_write_and_commit_does_not_double_count(
    spark, awkward_dir, tmp_path, job_class, definition
):
    class CrashingJob(job_class):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("power cut")

    input_dir = write_as_two_files(tmp_path / "inbox", job_class.source_table)
    job_args = [spark, str(tmp_path)] + [awkward_dir] * (
        job_class is EnrichedSalesStream
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingJob(*job_args).catch_up(input_dir, files_per_batch=1)
    restarted_job = job_class(*job_args)
    restarted_job.catch_up(input_dir)
    assert_matches_sql_definition(restarted_job.result(), awkward_dir, definition)


def test_upload_log_matches_sales_and_quarantine_row_counts(spark, tmp_path):
    job = UploadStream(spark, str(tmp_path))
    job.catch_up(
        write_as_two_files(tmp_path / "inbox", "sales_files"), files_per_batch=1
    )
    logged_counts = job.result().groupBy().sum("ok_lines", "bad_lines").first()
    assert (
        (job.sales.read().count(), job.quarantine.read().count())
        == tuple(logged_counts)
        == (3, 11)
    )


def test_processes_file_with_old_modification_time(spark, tmp_path):
    job = UploadStream(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    job.catch_up(write_as_two_files(input_dir, "sales_files"))
    pq.write_table(
        make_arrow_table("sales_files", [(777, "found.csv", None)]),
        input_dir / "old.parquet",
    )
    os.utime(input_dir / "old.parquet", (1e9, 1e9))
    job.catch_up(str(input_dir))
    assert to_sorted_tuples(job.result().filter("file_id = 777")) == [
        (777, "found.csv", 0, 0, 0)
    ]


def test_read_skips_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert to_sorted_tuples(table.read()) == []
    for batch_id in range(2):
        table.write(make_dataframe(spark, SCHEMA, [(batch_id, "row")]), batch_id)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [(0, "row")]


def test_compaction_preserves_rows_and_reduces_files_read(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    batches = [[(1, "a"), (2, "a")], [(2, None), (3, "b")], [(1, "c")]]
    for batch_id in (0, 1, 1, 2):
        table.upsert(make_dataframe(spark, SCHEMA, batches[batch_id]), batch_id)
    assert to_sorted_tuples(table.read()) == [(1, "c"), (2, None), (3, "b")]
    assert not any("batch_id=0" in path for path in table.read().inputFiles())


def test_sum_table_upsert_is_idempotent_before_and_after_compaction(spark, tmp_path):
    schema = "key int, amount double"
    table = SumTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    assert to_sorted_tuples(table.read()) == []
    batches = [[(1, 25), (2, 1)], [(1, -3), (3, 4)], [(2, 6)]]
    for batch_id in (0, 0, 1, 1, 2, 2):
        table.upsert(make_dataframe(spark, schema, batches[batch_id]), batch_id)
    assert to_sorted_tuples(table.read()) == [(1, 22), (2, 7), (3, 4)]
    assert not any("batch_id=0" in path for path in table.read().inputFiles())


def test_panel_stream_is_stateless_and_updates_after_each_batch(spark, tmp_path):
    job = TrainingPanelStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, (count, net_units, clipped_units) in enumerate(
        [(25, 25, 20), (-3, 22, 20), (-7, 15, 15)]
    ):
        pq.write_table(
            make_arrow_table("daily_sales", [make_sale(count=count)]),
            input_dir / f"{i}.parquet",
        )
        query = job.start(str(input_dir))
        query.awaitTermination()
        assert not query.recentProgress[0].stateOperators
        assert to_sorted_tuples(job.result()) == [(0, 1, 1, net_units, clipped_units)]


def test_panel_stream_rejects_stateful_checkpoint(spark, tmp_path):
    class StatefulPanelStream(TrainingPanelStream):
        def transform(self, stream_df):
            return super().transform(stream_df).distinct()

    input_dir = write_as_two_files(tmp_path / "inbox", "daily_sales")
    StatefulPanelStream(spark, str(tmp_path)).catch_up(input_dir)
    pq.write_table(
        make_arrow_table("daily_sales", [make_sale()]), f"{input_dir}/later.parquet"
    )
    with pytest.raises(StreamingQueryException, match="STATEFUL_OPERATOR_NOT_MATCH"):
        TrainingPanelStream(spark, str(tmp_path)).catch_up(input_dir)


def test_corrects_oldest_sale_using_only_state_store(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "1"})
    job = ShopRevenueStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_postings(file_name, postings):
        rows = [
            (sale_id, datetime(2022, 3, day), *row) for sale_id, day, row in postings
        ]
        pq.write_table(make_arrow_table("sales_feed", rows), input_dir / file_name)
        query = job.start(str(input_dir))
        query.awaitTermination()
        return query.recentProgress[0].stateOperators[0]

    ingest_postings(
        "first.parquet", [(sale_id, 2, make_sale()) for sale_id in range(2000)]
    )
    (input_dir / "first.parquet").unlink()
    shop_id = 2**63 - 2
    stale_postings = [(sale_id, 1, make_sale(count=99)) for sale_id in range(2000)]
    state_metrics = ingest_postings(
        "second.parquet", [(0, 3, make_sale(1, shop_id, count=5)), *stale_postings]
    )
    assert (
        state_metrics.numRowsUpdated == 1
        and "rocksdbPutCount" in state_metrics.customMetrics
    )
    assert to_sorted_tuples(job.result().drop("delta_revenue")) == [
        (0, 1, 1999, 19990),
        (1, shop_id, 1, 50),
    ]
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_respects_user_configured_state_store_provider(spark, configure, tmp_path):
    provider_class = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    configure({"spark.sql.streaming.stateStore.providerClass": provider_class})
    input_dir = write_as_two_files(tmp_path / "inbox", "sales_feed")
    query = FeedLatenessStream(spark, str(tmp_path)).start(input_dir)
    query.awaitTermination()
    assert (
        "rocksdbPutCount" not in query.recentProgress[0].stateOperators[0].customMetrics
    )
