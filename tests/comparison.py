"""Helpers for comparing Spark results against their SQL definitions run in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillgrid.definitions import load_sql_definition
from tillgrid.sources.tables import SCHEMAS, table_path


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql_definition(
    result: DataFrame, data_dir: str, definition: str
) -> None:
    assert_same_rows(
        result, run_duckdb_query(data_dir, load_sql_definition(definition))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            got = actual[name].to_numpy()
            wanted = expected[name].to_numpy()
            np.testing.assert_allclose(got, wanted, rtol=1e-9, atol=1e-11, err_msg=name)
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            got, wanted = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: got {got}, wanted {wanted}")


def to_sorted_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted by ``sort_cols`` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action in the block. The list is populated on exit."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions(after: int) -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest_first = store.executionsList().reverseIterator()
        while (
            latest_first.hasNext()
            and (execution := latest_first.next()).executionId() > after
        ):
            yield execution

    last_id = next((execution.executionId() for execution in iter_executions(-1)), -1)
    yield plans
    plans += [
        execution.physicalPlanDescription() for execution in iter_executions(last_id)
    ]


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
