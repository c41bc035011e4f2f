"""The five core traffic metrics, available individually or as a combined report."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import http
from hitmill.operators.ranking import top_k

BAD_REQUEST = 400


class Ranking(NamedTuple):
    """A top-k report metric: the `size` most frequent values of `column`."""

    metric: str
    column: str
    size: int


TOP_CLIENTS = Ranking("top_10_clients", "client_ip", 10)
TOP_ENDPOINTS = Ranking("top_6_endpoints", "route", 6)
WORST_WEEKDAY = Ranking("worst_weekday_400", "weekday", 1)
RANKINGS = (TOP_CLIENTS, TOP_ENDPOINTS, WORST_WEEKDAY)

CLIENT_COUNT = "distinct_clients"
BYTE_METRICS = ("bytes_sum", "bytes_max", "bytes_min", "bytes_avg")
SCALAR_METRICS = (CLIENT_COUNT, *BYTE_METRICS)


def filter_by_status(requests: DataFrame, status_code: int = BAD_REQUEST) -> DataFrame:
    """Return the requests with the given HTTP status code."""
    return requests.filter(http.has_status("http_status", status_code))


def count_requests_by(requests: DataFrame, column: str) -> DataFrame:
    """Count requests per value of `column`. Nulls form a group with a count of 0."""
    return requests.groupBy(column).agg(F.count(column).alias("requests"))


def top_by_request_count(requests: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top `k` values of `column`, ranked by request count."""
    return top_k(count_requests_by(requests, column), k, "requests", column)


def count_distinct_clients(requests: DataFrame) -> DataFrame:
    """Return the exact number of distinct `clients`, counting null as one client."""
    return requests.select("client_ip").distinct().agg(F.count("*").alias("clients"))


def bytes_sum() -> Column:
    """Return an aggregate expression that sums the non-null response sizes."""
    return F.sum("response_bytes").alias("bytes_sum")


def byte_aggregates() -> list[Column]:
    """Return aggregate expressions for the sum, max, min and mean of non-null response sizes."""
    return [
        bytes_sum(),
        F.max("response_bytes").alias("bytes_max"),
        F.min("response_bytes").alias("bytes_min"),
        F.avg("response_bytes").alias("bytes_avg"),
    ]


def summarize_bytes(requests: DataFrame) -> DataFrame:
    """Return one row with the total, maximum, minimum and mean response size."""
    return requests.agg(*byte_aggregates())


def top_weekday_for_status(
    requests: DataFrame, status_code: int = BAD_REQUEST
) -> DataFrame:
    """Return the weekday on which a status occurs most often, or no rows if it never occurs."""
    return top_by_request_count(
        filter_by_status(requests, status_code), "weekday", 1
    ).drop("rank")


def build_traffic_report(requests: DataFrame) -> DataFrame:
    """Return all metrics as up to 22 (metric, rank, key, value) rows, reading each column once."""
    client_counts = count_requests_by(requests, "client_ip")
    # The always-true predicate prevents `requests` from being pruned, so this count and the client
    # ranking share an identical shuffle, which Spark runs once and reuses.
    distinct_clients = client_counts.agg(
        F.count_if(F.col("requests") >= 0).alias(CLIENT_COUNT)
    )
    sections = [
        _ranking_rows(client_counts, TOP_CLIENTS),
        _ranking_rows(count_requests_by(requests, "route"), TOP_ENDPOINTS),
        _ranking_rows(
            count_requests_by(filter_by_status(requests), "weekday"), WORST_WEEKDAY
        ),
        _scalar_metric_rows(distinct_clients),
        _scalar_metric_rows(summarize_bytes(requests)),
    ]
    return reduce(DataFrame.unionByName, sections)


def _ranking_rows(counts: DataFrame, ranking: Ranking) -> DataFrame:
    """Build the report rows for a ranking from the request counts per value of its column."""
    return top_k(counts, ranking.size, "requests", ranking.column).select(
        F.lit(ranking.metric).alias("metric"),
        "rank",
        F.col(ranking.column).alias("key"),
        F.col("requests").cast("double").alias("value"),
    )


def _scalar_metric_rows(metrics: DataFrame) -> DataFrame:
    """Unpivot a single row of numeric metrics into one report row per column."""
    value_cols = [F.col(name).cast("double").alias(name) for name in metrics.columns]
    return metrics.unpivot([], value_cols, "metric", "value").select(
        "metric",
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("key"),
        "value",
    )
