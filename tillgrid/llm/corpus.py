"""Helpers for reading corpus tables and joining on document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.operators.joins import Lookup
from tillgrid.sources.tables import table_path

_KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"
DOC_KEY_SCHEMA = f"doc {_KEY_TYPE}"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark`` or ``labels`` Parquet table."""
    return spark.read.parquet(table_path(data_dir, table))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column as a string, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text().cast("binary").alias("text")


def doc_key() -> Column:
    """Build ``doc``, the key used to join results back to their source rows.

    The key is never null and distinguishes different texts with duplicate or null IDs.
    """
    # Match the stored key's exact type so that joins need no cast and can reuse its partitioning.
    return F.struct(doc_id(), F.xxhash64(text())).cast(_KEY_TYPE).alias("doc")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key, with all columns nested in a ``row`` struct to avoid name clashes."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join narrow ``results`` on ``doc``, using a shuffle hash join to avoid sorting the texts."""
    return docs.join(results.hint("shuffle_hash"), "doc", how)


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``keys`` on ``doc``. Texts are shuffled only if ``keys`` is large, never sorted."""
    lookup = Lookup.keep(keys.select("doc"))
    excluded_keys = lookup.table.hint(
        "broadcast" if lookup.is_small else "shuffle_hash"
    )
    return to_keyed_rows(docs).join(excluded_keys, "doc", "anti").select("row.*")
