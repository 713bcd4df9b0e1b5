"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.sample_tables import SMALL_DATASET, make_edge_case_dataset, write_tables
from tillgrid import workspace
from tillgrid.operators.joins import BROADCAST_LIMIT_SETTING
from tillgrid.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    previous_settings = []

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            previous_settings.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable broadcasts and partition coalescing to exercise the large-input code paths."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def shared_dir(spark, tmp_path, monkeypatch) -> Path:
    """Redirect this test's scratch tables to an empty directory and return its path."""
    monkeypatch.setattr(
        workspace, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_chain_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small-chain"), SMALL_DATASET)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_dataset())


@pytest.fixture(scope="session")
def unsold_dir(tmp_path_factory) -> str:
    """Write a retail dataset with shops, items and test pairs, but no sales."""
    no_sales = {"daily_sales": [], "sales_feed": [], "sales_files": []}
    return write_tables(
        tmp_path_factory.mktemp("unsold"), make_edge_case_dataset() | no_sales
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
