"""File utilities using the Hadoop FileSystem API, which supports any storage Spark can write to."""

from __future__ import annotations

import uuid
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    """List the files and directories that match ``pattern``."""
    fs, path = _locate(spark, pattern)
    return [
        PurePosixPath(status.getPath().toString())
        for status in fs.globStatus(path) or []
    ]


def qualify_path(spark: SparkSession, name: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _locate(spark, name)
    return fs.makeQualified(path).toString()


def read_bytes(spark: SparkSession, file: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, path = _locate(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file atomically. The file must not already exist."""
    parent_dir, _, name = file.rpartition("/")
    temp_file = f"{parent_dir}/.{name}-{uuid.uuid4().hex}"
    fs, path = _locate(spark, temp_file)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_file, file)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (fs, src_path), (_, dst_path) = _locate(spark, src), _locate(spark, dst)
    if fs.exists(dst_path):
        raise FileExistsError(dst)
    if not (fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)):
        raise OSError(f"can't move {src} to {dst}")


def _locate(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
