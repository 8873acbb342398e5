"""Helpers for comparing a job's output with expected rows or with its SQL definition."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each input table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, with timestamps normalized to naive UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in arrow_table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance, since summation order affects rounding."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the query result."""
    expected = run_sql(query, data_dir)
    assert (
        actual.columns == expected.column_names
    ), f"found {actual.columns}, expected {expected.column_names}"
    assert_rows_equal(actual, to_sorted_rows(expected))


def executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    rows.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Run the query and count the records written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        shuffles_column = node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    rows.collect()
    return sum_shuffle_records(rows._jdf.queryExecution().executedPlan())


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        round(value, 5) if isinstance(value, float) else -math.inf for value in row
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
