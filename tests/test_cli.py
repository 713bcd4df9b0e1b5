"""Test that each subcommand runs its job and writes to the requested output path."""

import shutil

import pytest

from tests.sample_tables import SMALL_DATASET, make_sale, write_tables
from tillgrid.cli import main
from tillgrid.sources.tables import read_sales, table_path


def test_fit_and_score_in_separate_runs(spark, small_chain_dir, tmp_path):
    options = f"--format parquet --months 4 --warm-up 1 --run-name may --output {tmp_path}".split()
    with pytest.raises(SystemExit, match="no saved model"):
        main(["score", "--input", small_chain_dir, *options])
    for job in ("fit", "score"):
        main([job, "--input", small_chain_dir, *options])
    assert spark.read.parquet(str(tmp_path / "may" / "forecast")).dropna().count() == 4


def test_consolidate_never_overwrites_its_input(spark, small_chain_dir, tmp_path):
    main(["consolidate", "--input", small_chain_dir, "--output", str(tmp_path)])
    assert read_sales(spark, str(tmp_path)).count() == 9
    with pytest.raises(SystemExit, match="would replace"):
        main(
            [
                "consolidate",
                "--input",
                small_chain_dir,
                "--output",
                f"{small_chain_dir}/",
            ]
        )


def test_profile_accepts_extra_date_separators(spark, tmp_path):
    sales = [make_sale(date=text) for text in ("1.1.2022", "2/1/2022", "3-1-2022")]
    input_dir = write_tables(
        tmp_path / "tables", SMALL_DATASET | {"daily_sales": sales}
    )
    io_args = ["--input", input_dir, "--format", "parquet", "--output", str(tmp_path)]
    main(["profile", *io_args, "--date-separators", "/"])
    assert spark.read.parquet(str(tmp_path / "daily_trend")).count() == 2


def test_merge_late_reports_inserted_rows(spark, awkward_dir, tmp_path, capsys):
    sales_path, feed_path = (
        table_path(awkward_dir, name) for name in ("daily_sales", "sales_feed")
    )
    main(
        [
            "merge-late",
            "--create-from",
            sales_path,
            "--feed",
            feed_path,
            "--output",
            str(tmp_path),
        ]
    )
    assert "inserted" in capsys.readouterr().out


def test_load_uploads_writes_sales(spark, awkward_dir, tmp_path):
    uploads_path = table_path(awkward_dir, "sales_files")
    main(["load-uploads", "--uploads", uploads_path, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "sales")).count() == 3


def test_stream_processes_available_files(spark, awkward_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(table_path(awkward_dir, "sales_feed"), inbox)
    main(["stream", "current-sales", "--inbox", str(inbox), "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "current_sales" / "changes")).count() == 40


def test_unknown_table_name_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "enrich",
                "--input",
                "in",
                "--output",
                "out",
                "--file",
                "stores=stores.csv",
            ]
        )
    assert "expected TABLE=NAME" in capsys.readouterr().err


def test_invalid_run_exits_with_error_message(spark, small_chain_dir, tmp_path):
    io_args = [
        "--input",
        small_chain_dir,
        "--format",
        "parquet",
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="preprocessed_data_step_4 is missing"):
        main(["features", *io_args, "--resume-from", "4"])


def test_runs_and_lists_builtin_queries(spark, small_chain_dir, tmp_path, capsys):
    main(
        ["query", "unseen_items", "--input", small_chain_dir, "--output", str(tmp_path)]
    )
    assert (
        spark.read.parquet(str(tmp_path / "unseen_items")).filter("unseen").count() == 1
    )
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "seasonal_sales" in capsys.readouterr().out
