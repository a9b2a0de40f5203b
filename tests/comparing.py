"""Helpers for comparing Spark results with DuckDB and inspecting query plans and output files."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from fareline.statements import statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def select(
    columns: str, statement_name: str, data_dir: str, extra_clauses: str = ""
) -> pd.DataFrame:
    """Run one of the library's SQL statements in DuckDB and return the selected columns."""
    return (
        connect(data_dir)
        .execute(f"SELECT {columns} FROM ({statement(statement_name)}) {extra_clauses}")
        .df()
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.selectExpr(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and other values exactly."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            f"{value + 0.0:.10e}" if isinstance(value, float) else str(value)
            for value in row
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{tuple(left)} != {tuple(right)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql`` in DuckDB."""
    expected = connect(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types, strict=True)
    ), f"{df.dtypes} against {types}"
    assert_same_rows(df.collect(), expected.fetchall())


def run_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``check`` for each name and return the completed futures, keyed by name.

    The checks run concurrently because small queries spend most of their time in query planning.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_shuffle_rows(df: DataFrame) -> float:
    """Execute ``df`` and return the row count of its largest shuffle."""
    df.collect()
    return max(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(df)
            ),
        ),
        default=0,
    )


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def max_partitions_per_task(directory: str | Path) -> int:
    """Return the maximum number of partitions under ``directory`` written by a single task.

    This relies on a task using the same file name in every partition it writes.
    """
    return max(Counter(path.name for path in get_parquet_mtimes(directory)).values())
