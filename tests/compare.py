"""Helpers for running reference SQL on DuckDB and comparing query results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from lanecost.sources.schemas import INPUT_SCHEMAS
from lanecost.sources.tables import input_path


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{input_path(data_dir, table)}'"
        )
    return connection


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a relative tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as ``sql`` returns on DuckDB."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert result.columns == [column[0] for column in cursor.description]
    assert_same_rows(result.collect(), cursor.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 10)
    return a == b


def collect_plan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Run a query and return the metric's value from each node of the executed plan that reports it."""

    def collect_metrics(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        node_values = (
            [node.metrics().apply(metric).value()]
            if node.metrics().contains(metric)
            else []
        )
        return node_values + [
            value
            for i in range(node.children().size())
            for value in collect_metrics(node.children().apply(i))
        ]

    df.collect()
    return collect_metrics(df._jdf.queryExecution().executedPlan())
