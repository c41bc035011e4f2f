"""Helpers that run reference SQL in DuckDB to verify query results independently."""

from typing import Any

import duckdb
from pyspark.sql import DataFrame

from hitmill.schemas import TABLE_SCHEMAS
from tests.support import assert_rows_equal


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple[Any, ...]]:
    return _execute_sql(data_dir, sql)[1]


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = _execute_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


def _execute_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple[Any, ...]]]:
    with duckdb.connect() as connection:
        for name in [*TABLE_SCHEMAS, "proxy_records"]:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()
