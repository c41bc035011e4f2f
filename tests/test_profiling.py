"""Tests for column profiling and pruning."""

import datetime as dt

import pytest

from hitmill.operators import pruning
from hitmill.operators.profiling import profile_columns
from hitmill.plans import quality
from hitmill.sources.tables import read_table
from tests.statements import fetch_sql_rows
from tests.support import assert_rows_equal, make_df

SCHEMA = "amount int, label string"


def test_profile_reports_column_counts_and_numeric_stats(spark):
    df = make_df(spark, [(1, "A"), (None, "B"), (3, "A"), (4, None)], SCHEMA)
    expected = [
        ("amount", 4, 1, 25.0, 3, 75.0, 8 / 3, 4.0, 1.0),
        ("label", 4, 1, 25.0, 2, 50.0, None, None, None),
    ]
    assert_rows_equal(profile_columns(df), expected)


def test_distinct_counts_use_native_column_types(spark):
    # The timestamps have the same local time in the session time zone; the longs cast to the same double.
    timestamps = [
        dt.datetime(2024, 11, 3, hour, 30, tzinfo=dt.timezone.utc) for hour in (5, 6)
    ]
    rows = zip(
        timestamps, [2**62, 2**62 + 1], [b"\xfe", b"\xff"], [["a, b"], ["a", "b"]]
    )
    df = make_df(spark, rows, "at timestamp, id long, blob binary, tags array<string>")
    assert_rows_equal(profile_columns(df).select("distinct_count"), [(2,)] * 4)


def test_profile_supports_ungroupable_column_types(spark):
    df = spark.sql(
        """
        SELECT headers, parse_json(body) AS body
        FROM VALUES (map('a', 1), '[1]'), (map('a', 1), '{}'), (NULL, NULL) AS t (headers, body)"""
    )
    profile = profile_columns(df).select("column_name", "null_count", "distinct_count")
    assert_rows_equal(profile, [("headers", 1, 1), ("body", 1, 2)])
    assert pruning.prune_low_cardinality_columns(df, 2).dropped == ["headers"]


@pytest.mark.parametrize(
    "limit, dropped",
    [(75, []), (50.0, ["label"]), (25, ["label"]), (0.95, ["amount", "label"])],
)
def test_drops_columns_above_null_percentage_limit(spark, limit, dropped):
    df = make_df(spark, [(1, None), (2, None), (3, "text"), (None, None)], SCHEMA)
    pruned = pruning.drop_sparse_columns(df, limit)
    assert pruned.dropped == dropped
    assert_rows_equal(pruned.table, df.drop(*dropped))
    assert pruning.drop_sparse_columns(pruned.table, limit).dropped == []


@pytest.mark.parametrize(
    "limit, dropped", [(2, []), (3, ["label"]), (4, ["amount", "label"])]
)
def test_drops_columns_at_or_below_cardinality_limit_counting_null(
    spark, limit, dropped
):
    df = make_df(spark, [(1, "A"), (2, "A"), (3, None), (4, "B")], SCHEMA)
    pruned = pruning.prune_low_cardinality_columns(df, limit)
    assert pruned.dropped == dropped
    assert_rows_equal(pruned.table, df.drop(*dropped))
    assert pruning.prune_low_cardinality_columns(pruned.table, limit).dropped == []


def test_cardinality_limit_beyond_first_pass_is_exact(spark):
    df = spark.range(1_000).selectExpr("id % 200 AS at_limit", "id % 201 AS above")
    assert pruning.prune_low_cardinality_columns(df, 200).dropped == ["at_limit"]


def test_screening_checks_nulls_before_cardinality(spark):
    df = spark.range(100).selectExpr("id", "nullif(id, 0)", "int(NULL)", "1")
    screened = pruning.screen_columns(df)
    verdicts = [finding["verdict"] for finding in screened.findings]
    assert verdicts == ["kept", "too_many_nulls", "too_many_nulls", "too_few_values"]
    assert screened.table.columns == ["id"]


def test_pruning_proxy_log_preserves_rows_in_remaining_columns(spark, data_dir):
    statements = (
        quality.DROP_HIGH_NULL_COLUMNS_SQL,
        quality.DROP_LOW_CARDINALITY_COLUMNS_SQL,
    )
    dropped_columns_sql = " UNION ".join(
        f"SELECT column_name FROM ({sql}) WHERE dropped" for sql in statements
    )
    dropped_columns = [
        name for (name,) in fetch_sql_rows(data_dir, dropped_columns_sql)
    ]
    expected = read_table(spark, data_dir, "proxy_records").drop(*dropped_columns)
    pruned = quality.pruned_proxy_records(spark, data_dir)
    assert pruned.schema == expected.schema
    assert_rows_equal(pruned, expected)
