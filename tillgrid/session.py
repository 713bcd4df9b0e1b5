"""Spark session setup and default configuration for the jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# These only affect performance and cleanup: job results are the same in any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every expression makes wide feature plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature build generates several hundred classes, more than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Sales compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "262144",
    # Lists collected per item-month are short, but by default Spark falls back to sort-based
    # aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # The JVM takes seconds to JIT-compile a method of a few thousand bytes, and only interprets
    # methods above 8,000. A join with fifty computed columns reaches that size, so make Spark fall
    # back from whole-stage codegen to per-operator codegen for such stages.
    METHOD_LIMIT_SETTING: "3000",
}

_wide_block_counts: Counter[SparkSession] = Counter()
_wide_block_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults in ``SETTINGS``.

    If ``master`` is omitted, the value passed to spark-submit is used.
    """
    builder = SparkSession.builder.appName("tillgrid").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the codegen method limit, if unset, for actions on many computed columns.

    Safe for nested and concurrent use. The configuration is restored when the last context exits.
    """
    with _wide_block_lock:
        override = (
            spark in _wide_block_counts
            or spark.conf.get(METHOD_LIMIT_SETTING, None) is None
        )
        if override:
            spark.conf.set(METHOD_LIMIT_SETTING, SETTINGS[METHOD_LIMIT_SETTING])
            _wide_block_counts[spark] += 1
    try:
        yield
    finally:
        if override:
            with _wide_block_lock:
                _wide_block_counts[spark] -= 1
                if not _wide_block_counts[spark]:
                    del _wide_block_counts[spark]
                    spark.conf.unset(METHOD_LIMIT_SETTING)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(setting or spark.sparkContext.defaultParallelism)
