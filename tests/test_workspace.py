"""Tests for intermediate storage and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillgrid.concurrency import map_concurrently
from tillgrid.errors import InvalidRunError
from tillgrid.workspace import cached, checkpoint, scratch_folder, shared_folder


def make_session_without_shared_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoints_and_scratch_tables_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpoint(checkpointed_df) is checkpointed_df
    assert Path(scratch_folder(spark, "job")).parent == checkpoint_dir
    assert scratch_folder(spark, "job") != scratch_folder(spark, "job")


def test_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(shared_folder(make_session_without_shared_dir("local[2]"))).is_dir()
    with pytest.raises(InvalidRunError, match="spark.checkpoint.dir"):
        shared_folder(make_session_without_shared_dir("yarn"))


def test_cached_unpersists_on_exception(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "planning")
    results = map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("team")), range(20)
    )
    assert results == [(n, "planning") for n in range(20)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
