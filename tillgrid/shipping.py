"""Distribute this package to the executors so that they don't need it installed."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillgrid import files
from tillgrid.workspace import scratch_folder

_PACKAGE_FOLDER = Path(__file__).parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package to shared storage and make it importable on executors, once per application.

    Skipped when running from an archive, which ``--py-files`` has already distributed.
    """
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_FOLDER.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE_FOLDER.rglob("*.py"):
                name = source.relative_to(_PACKAGE_FOLDER.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        path = f"{scratch_folder(spark, 'code')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)
