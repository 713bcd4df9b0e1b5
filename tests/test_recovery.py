"""Test that jobs return the same rows when executor shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from tests.comparison import assert_matches_sql_definition
from tillgrid.features.queries import panel_sort
from tillgrid.profiling.queries import describe_numeric


@contextmanager
def losing_shuffle_files(spark, interval_seconds=0.7):
    """Simulate executor loss by unregistering the only executor's shuffle output.

    The output is removed up to three times, since a fourth failure would make Spark abort a stage.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(3):
            if not stop_event.wait(interval_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [panel_sort, describe_numeric])
def test_shuffle_file_loss_does_not_change_results(spark, awkward_dir, query):
    with losing_shuffle_files(spark):
        assert_matches_sql_definition(
            query(spark, awkward_dir), awkward_dir, query.__name__
        )
