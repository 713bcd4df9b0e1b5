"""Ingestion of raw sales uploads: whole CSV files stored as text and validated line by line."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, COUNT, DATE_TEXT, ITEM, PRICE, SALE_DATE, SHOP
from tillgrid.concurrency import map_concurrently
from tillgrid.functions.dates import parse_day_first
from tillgrid.operators.partitioning import repartition_by_keys
from tillgrid.sources.stored import write_table
from tillgrid.workspace import cached

OK = "ok"
BAD_DATE = "bad_date"

_AMOUNT_PATTERN = r"(|NaN|-?[0-9]{1,12}(\.[0-9]{1,6})?)"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Maps each numeric field to its validation regex and a type that holds valid values exactly.
NUMBER_FIELDS = {
    BLOCK: ("[0-9]{1,9}", "int"),
    SHOP: ("[0-9]{1,18}", "bigint"),
    ITEM: ("[0-9]{1,18}", "bigint"),
    PRICE: (_AMOUNT_PATTERN, "decimal(18,6)"),
    COUNT: (_AMOUNT_PATTERN, "double"),
}
HEADER = ("date", *NUMBER_FIELDS)


@dataclass(frozen=True)
class LoadedUploads:
    """The two output tables of a load, read back from storage."""

    sales: DataFrame
    quarantine: DataFrame


def load_uploads(uploads: DataFrame, output_dir: str) -> LoadedUploads:
    """Write valid lines to ``sales`` and invalid lines to ``quarantine``, overwriting both."""
    with cached(validate_lines(uploads)) as lines:
        tables = {"sales": get_valid_lines(lines), "quarantine": bad_lines(lines)}
        written = map_concurrently(
            uploads.sparkSession,
            lambda name: write_table(tables[name], output_dir, name),
            tables,
        )
    return LoadedUploads(*written)


def validate_lines(uploads: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its ``status`` and any parsed values.

    The status is the first match among ``bad_header`` (the header doesn't contain exactly the six
    expected columns, in any order), ``bad_width``, ``bad_number``, ``bad_date`` and ``ok``. Quoting
    is not supported, and whitespace is not trimmed.
    """
    lines = _split_numbered_lines(uploads).withColumn(
        "fields", F.split("raw_line", ",")
    )
    parsed_lines = lines.withColumns(
        {name: F.get("fields", F.col("places")[i]) for i, name in enumerate(HEADER)}
    ).withColumn(SALE_DATE, parse_day_first(F.col("date")))
    numbers_valid = F.col("status").isin(OK, BAD_DATE)
    return parsed_lines.withColumn("status", _line_status()).select(
        "file_id",
        "line_no",
        "raw_line",
        "status",
        F.col("date").alias(DATE_TEXT),
        SALE_DATE,
        *[
            F.when(
                numbers_valid & ~F.col(name).isin("", "NaN"), F.col(name).cast(dtype)
            ).alias(name)
            for name, (_, dtype) in NUMBER_FIELDS.items()
        ],
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed sales, with their source file id and line number."""
    return lines.filter(F.col("status") == OK).drop("raw_line", "status", DATE_TEXT)


def bad_lines(
    lines: DataFrame, accepted_statuses: Collection[str] = (OK,)
) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected = lines.filter(~F.col("status").isin(*accepted_statuses))
    return rejected.select("file_id", "line_no", "raw_line", "status")


def _split_numbered_lines(uploads: DataFrame) -> DataFrame:
    """Explode each upload into numbered data lines.

    ``places`` holds each column's position in the file, or null if the header is invalid. Lines are
    repartitioned before parsing so that one very large upload doesn't cause skew.
    """
    text = F.regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    headers = F.split(F.get("lines", 0), ",")
    column_positions = F.when(
        F.sort_array(headers) == F.lit(sorted(HEADER)),
        F.array(
            *[(F.array_position(headers, name) - 1).cast("tinyint") for name in HEADER]
        ),
    )
    lines = (
        uploads.select("file_id", F.split(text, r"\r?\n").alias("lines"))
        .withColumn("places", column_positions)
        .select(
            "file_id", "places", F.posexplode_outer("lines").alias("index", "raw_line")
        )
        .filter((F.col("index") > 0) & (F.col("raw_line") != ""))
        .select("file_id", (F.col("index") + 1).alias("line_no"), "raw_line", "places")
    )
    return repartition_by_keys(lines, "file_id", "line_no")


def _line_status() -> Column:
    number_patterns = ",".join(pattern for pattern, _ in NUMBER_FIELDS.values())
    numbers_valid = F.concat_ws(",", *NUMBER_FIELDS).rlike(rf"\A{number_patterns}\z")
    return (
        F.when(F.col("places").isNull(), "bad_header")
        .when(F.size("fields") != len(HEADER), "bad_width")
        .when(~numbers_valid, "bad_number")
        .when(F.col(SALE_DATE).isNull(), BAD_DATE)
        .otherwise(OK)
    )
