"""Compare sketch-based estimates with exact results."""

import bisect
import math
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitmill.operators import sketches
from hitmill.plans import estimates, terms
from tests.statements import fetch_sql_rows


def nan_last(value):
    return (1, 0) if value != value else (0, value)


def assert_quantile_within_tolerance(estimate, values, probability, slack):
    sorted_keys = sorted(map(nan_last, values))
    target_rank = probability * len(values)
    min_rank = bisect.bisect_left(sorted_keys, nan_last(estimate)) + 1
    max_rank = bisect.bisect_right(sorted_keys, nan_last(estimate))
    rank_tolerance = slack * len(values) + 1
    assert min_rank <= max_rank, f"{estimate} does not occur"
    assert min_rank - rank_tolerance <= target_rank <= max_rank + rank_tolerance


def assert_heavy_hitters(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for value, estimate in estimated_counts.items():
        assert exact_counts[value] >= 0.0045 * total
        assert 0 <= estimate - exact_counts[value] <= 0.0005 * total


def test_approx_distinct_clients_per_period(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT grain, date_trunc(nullif(grain, 'all'), request_date)::DATE,
                count(DISTINCT client_ip)
            FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM staged_requests)
            WHERE client_ip IS NOT NULL AND {terms.VALID_DATE} GROUP BY ALL""",
    )
    actual = estimates.approx_distinct_clients(spark, data_dir).collect()
    expected = {row[:2]: pytest.approx(row[2], rel=0.03) for row in exact}
    assert {row[:2]: row[2] for row in actual} == expected


def test_daily_size_quantiles(spark, data_dir):
    sizes_sql = f"""
        SELECT request_date, list(response_bytes) FROM staged_requests
        WHERE response_bytes IS NOT NULL AND {terms.VALID_DATE} GROUP BY ALL"""
    sizes_by_day = dict(fetch_sql_rows(data_dir, sizes_sql))
    actual = estimates.approx_bytes_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(sizes_by_day[day])) for day in sizes_by_day
    )
    for day, _, *quantiles in actual:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_quantile_within_tolerance(
                estimate, sizes_by_day[day], probability, slack=0.002
            )


def test_daily_estimates_stay_accurate_beyond_sketch_capacity(spark):
    row_count = 1_000_000
    requests = spark.range(row_count, numPartitions=16).selectExpr(
        "current_date() AS request_date",
        "string(id) AS client_ip",
        "float(id) AS response_bytes",
    )
    _, response_count, *quantiles = sketches.daily_size_quantiles(requests).first()
    assert response_count == row_count
    assert quantiles == pytest.approx(
        [0.5 * row_count, 0.9 * row_count, 0.99 * row_count], abs=0.002 * row_count
    )
    daily_sketches = sketches.daily_client_sketches(requests)
    assert len(daily_sketches.first().sketch) < 17_000
    assert sketches.estimate_clients_by_period(
        daily_sketches
    ).first().clients_estimate == pytest.approx(row_count, 0.03)


def test_client_and_route_heavy_hitters(spark, data_dir):
    actual = estimates.approx_heavy_hitters(spark, data_dir).collect()
    for name in ("client_ip", "route"):
        values = pq.read_table(f"{data_dir}/staged_requests.parquet")[name].drop_null()
        estimated_counts = {
            value: estimate for column, value, estimate in actual if column == name
        }
        assert_heavy_hitters(estimated_counts, Counter(values.to_pylist()))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value = F.expr("""CASE WHEN id % 200 = 0 THEN '' WHEN id % 250 = 1 THEN 'nearly'
        WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END""")
    df = spark.range(400_000, numPartitions=16).select(value.alias("value"))
    actual = sketches.heavy_hitters(df, ["value"]).drop("column_name").collect()
    assert_heavy_hitters(dict(actual), Counter(df.toArrow()["value"].to_pylist()))


def test_estimated_profile(spark, data_dir):
    columns = pq.read_table(f"{data_dir}/proxy_records.parquet").to_pydict()
    actual = estimates.approx_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(columns)
    for name, null_count, distinct_count, median in actual:
        values = [value for value in columns[name] if value is not None]
        assert null_count == len(columns[name]) - len(values)
        assert math.isclose(
            distinct_count, len(set(map(nan_last, values))), rel_tol=0.03
        )
        if values and type(values[0]) in (int, float, Decimal):
            assert_quantile_within_tolerance(
                median, list(map(float, values)), 0.5, slack=0.01
            )
        else:
            assert median is None
