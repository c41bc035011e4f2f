"""Tests that splitting skewed keys distributes work across tasks without changing results."""

import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hitmill.operators import deliveries, navigation, sessions, skew, visits
from hitmill.operators.percentiles import exact_percentiles
from hitmill.plans import quality
from hitmill.plans.visits import (
    BROKEN_LINKS_SQL,
    PAGE_TRANSITIONS_SQL,
    RELATED_PAGES_SQL,
)
from hitmill.sources import scratch
from hitmill.sources.tables import read_requests, read_table
from tests.statements import assert_matches_sql
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    make_request,
    settings,
    staged,
)

SQL_BY_QUERY = {
    navigation.transitions: PAGE_TRANSITIONS_SQL,
    navigation.related: RELATED_PAGES_SQL,
    navigation.dead_links: BROKEN_LINKS_SQL,
}


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    """Disable AQE partition coalescing so that timelines span partitions even for small inputs."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.mark.parametrize("seconds", [1, 10**9])
@pytest.mark.parametrize("operator", SQL_BY_QUERY)
def test_results_are_independent_of_time_bucket_size(
    spark, odd_dir, monkeypatch, operator, seconds
):
    monkeypatch.setattr(visits, "SLOT_SECONDS", seconds)
    assert_matches_sql(
        operator(read_requests(spark, odd_dir)), odd_dir, SQL_BY_QUERY[operator]
    )


def test_views_are_paired_across_time_buckets_smaller_than_max_offset(spark):
    seconds = sorted([*range(0, 8_000, 400), *[1_600] * 9])
    routes = [f"/{second % 9}" for second in seconds]
    requests = staged(
        spark,
        [make_request(second, route=route) for second, route in zip(seconds, routes)],
    )
    pairs = [pair for offset in (1, 2, 3) for pair in zip(routes, routes[offset:])]
    assert_rows_equal(
        visits.pair_nearby_views(requests, 3), [("a", a, b) for a, b in pairs if a != b]
    )


def test_skewed_client_is_distributed_across_partitions(spark):
    views = [
        make_request(n, str(n) if n % 3 else "gateway", f"/{n % 7}")
        for n in range(30_000)
    ]
    transitions_df = visits.pair_nearby_views(staged(spark, views), 1)
    partition_sizes = [
        count
        for _, count in transitions_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_999
    assert max(partition_sizes) < 2_000


def test_long_session_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    rows = [
        make_request(n * 60, str(n) if n % 3 else "gateway", f"/{n}")
        for n in range(3_000)
    ]
    sessions_df = sessions.sessionize(staged(spark, rows))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(sessions_df)
    )
    shuffle_keys = [re.findall(r"(\w+)#", shuffle)[1:] for shuffle in shuffles]
    assert shuffle_keys == [["session"], ["session", "route"], ["slot"], ["slot"]]
    long_session_df = sessions_df.filter("client_ip = 'gateway'").select(
        "requests", "distinct_routes"
    )
    assert_rows_equal(long_session_df, [(1_000, 1_000)])


def test_time_buckets_and_boundary_rows_share_one_file_scan(spark, sample_dir):
    plan = get_executed_plan(
        navigation.count_page_transitions(read_requests(spark, sample_dir))
    )
    assert len(re.findall("FileScan", plan)) == 1


def test_percentiles_are_exact_for_densely_clustered_doubles(spark):
    rng = random.Random(1)
    groups = {
        "close": [1 + rng.random() * 10 ** -rng.randint(3, 14) for _ in range(3_000)],
        "signed": [rng.gauss(0, 1e-310) for _ in range(500)] + [-math.inf, math.inf],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    percentiles = [1, 50, 100]
    df = make_df(spark, rows, "name string, value double")
    actual = exact_percentiles(df, "name", "value", percentiles, max_sorted=5).drop(
        "n", "total"
    )
    assert sorted(actual.collect()) == [
        (
            name,
            *[
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ],
        )
        for name, values in groups.items()
    ]


def test_salted_aggregates_match_window_aggregates(spark):
    df = spark.range(5_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id % 50)"))
    aggregates = {"total": (F.sum, "id"), "least": (F.min, "id")}
    window_exprs = {
        name: agg(column).over(Window.partitionBy("key"))
        for name, (agg, column) in aggregates.items()
    }
    assert_rows_equal(
        skew.with_group_totals(df, ["key"], "id", aggregates),
        df.withColumns(window_exprs),
    )


def test_audit_is_independent_of_block_size(spark, odd_dir):
    audit = deliveries.audit_files(
        read_table(spark, odd_dir, "access_lines"), lines_per_block=3
    )
    assert_matches_sql(audit, odd_dir, quality.AUDIT_LOG_FILES_SQL)
