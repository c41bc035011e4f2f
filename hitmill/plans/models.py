"""Queries that train and apply machine learning models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hitmill.functions.dates import UNKNOWN_DATE
from hitmill.models import bots, forecast, novelty, segments, templates
from hitmill.operators.parsing import parse_requests
from hitmill.sources.raw_log import split_lines
from hitmill.sources.scratch import scratch_path
from hitmill.sources.tables import read_requests, read_table, ensure_parallelism

TEST_SPLIT_DATE = dt.date(2024, 4, 15)
FORECAST_CUTOFF = dt.datetime(2024, 3, 18)


def classify_bot_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on labelled clients and score every client."""
    labels = read_table(spark, data_dir, "client_labels")
    result = bots.score_clients(read_requests(spark, data_dir), labels, TEST_SPLIT_DATE)
    return result.report(f"{scratch_path(spark, 'bots')}/quality.json")


def cluster_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five behavioural segments."""
    return segments.segment_clients(read_requests(spark, data_dir))


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly traffic from the preceding weeks."""
    result = forecast.forecast_week(read_requests(spark, data_dir), FORECAST_CUTOFF)
    return result.report(f"{scratch_path(spark, 'forecast')}/quality.json")


def score_unusual_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and explain each log line's anomaly score, with staged requests as the baseline."""
    raw_df = split_lines(
        ensure_parallelism(read_table(spark, data_dir, "access_lines")),
        keep=["line_id"],
    )
    requests = parse_requests(raw_df, UNKNOWN_DATE).drop(
        "request_date", "request_time", "weekday"
    )
    return novelty.score_requests(
        requests, novelty.fit_baseline(read_requests(spark, data_dir))
    )


def learn_route_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the site's route templates, including variable slugs and file names."""
    return templates.learn_templates(read_requests(spark, data_dir)).summary
