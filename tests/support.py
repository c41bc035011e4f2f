"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from hitmill.schemas import TABLE_SCHEMAS
from hitmill.sources.versioned import VersionedTable

START_TIME = dt.datetime(2024, 3, 4)


class Stop(Exception):
    """Raised to simulate a job crash."""


def make_arrow_table(rows: Iterable[Any], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Any], schema: str | StructType
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. A string schema is a table name or DDL."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_request(
    second: int = 0, client: str | None = "a", route: str | None = "/", **other: Any
) -> dict:
    """Build a staged request row timestamped `second` seconds after `START_TIME`."""
    return {
        "line_id": second,
        "client_ip": client,
        "http_status": "200",
        "response_bytes": 10.0,
        "verb": "GET",
        "route": route,
        "request_date": at(second).date(),
        "request_time": f"{at(second):%H:%M:%S}",
        "weekday": "Seg",
    } | other


def at(second: int) -> dt.datetime:
    return START_TIME + dt.timedelta(seconds=second)


def staged(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    return make_df(spark, requests, "staged_requests")


def log_line(number: int, **other: str) -> str:
    """Build a valid raw log line. `number` varies every field required by the quality checks."""
    fields = {
        "client": f"10.0.0.{number % 9}",
        "stamp": f"[{number % 28 + 1:02d}/Mar/2024:10:00:{number % 60:02d} +0100]",
        "request": f"GET /page/{number % 7}?n={number} HTTP/1.1",
        "status": ("200", "301", "304", "400", "404", "500")[number % 6],
        "size": str(100 + number),
    } | other
    return '{client} - - {stamp} "{request}" {status} {size}'.format(**fields)


def delivery(line_id: int, second: int = 0, line: str | None = None) -> dict:
    """Build an `access_lines` row received `second` seconds after `START_TIME`.

    Uses a valid log line unless `line` is given.
    """
    return {
        "line_id": line_id,
        "log_file": "a.log",
        "line_no": line_id,
        "received_at": at(second),
        "line": log_line(line_id) if line is None else line,
    }


def write_log_file(path: Path, lines: Iterable[str]) -> str:
    """Write a log file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def assert_rows_equal(
    result_df: DataFrame, expected: DataFrame | Iterable[Sequence[Any]]
) -> None:
    """Assert that rows match in any order, including duplicate counts.

    Floats are compared with a tolerance because summation order can vary.
    """
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (result_df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            pairs = zip(actual_row, expected_row, strict=True)
            assert all(
                _is_close(*pair) for pair in pairs
            ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan, or its final adaptive plan if already collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df)


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read from files. The plan must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Raise `Stop` just before commit `number`, or just after it if `after` is true.

    Commits within the block are counted from 1 across all tables.
    """
    original_commit = VersionedTable._commit
    commit_counter = count(1)

    def commit_or_fail(table: VersionedTable, **changes: Any) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_commit(table, **changes)
        if should_fail:
            raise Stop

    with patch.object(VersionedTable, "_commit", commit_or_fail):
        yield


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0:.6e}" if isinstance(value, float) else repr(value) for value in row
    )


def _is_close(actual: Any, expected: Any) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
