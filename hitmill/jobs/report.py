"""JSON traffic report I/O and the end-to-end job that builds the report from raw log files."""

import logging
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from hitmill.errors import require_columns
from hitmill.jobs.staging import stage_log
from hitmill.operators.metrics import (
    CLIENT_COUNT,
    SCALAR_METRICS,
    RANKINGS,
    build_traffic_report,
)
from hitmill.sources import files

log = logging.getLogger(__name__)

_REPORTED_COLUMNS = ("client_ip", "http_status", "response_bytes", "route", "weekday")
_RECORDS_SCHEMA = "array<struct<key string, value double>>"


def run_access_log_job(
    spark: SparkSession,
    input_path: str,
    staging_path: str,
    report_path: str,
    **staging_options: Any,
) -> DataFrame:
    """Screen, parse and stage raw log files, then build the report from the staged table.

    Keyword arguments are passed to `stage_log`. Returns the written report in long format.
    """
    return publish_report(
        stage_log(spark, input_path, staging_path, **staging_options), report_path
    )


def publish_report(requests_df: DataFrame, report_path: str) -> DataFrame:
    """Overwrite the JSON report for the staged requests and read it back in long format."""
    require_columns(requests_df, _REPORTED_COLUMNS, "the report")
    write_report(
        requests_df.sparkSession,
        build_traffic_report(requests_df).collect(),
        report_path,
    )
    return read_report(requests_df.sparkSession, report_path)


def write_report(spark: SparkSession, rows: Iterable[Row], report_path: str) -> None:
    """Write long-format rows as one JSON document: rankings as record lists, scalars as numbers."""
    key_columns = {ranking.metric: ranking.column for ranking in RANKINGS}
    report: dict[str, Any] = {metric: [] for metric in key_columns}
    for row in sorted(rows, key=lambda row: row.rank):
        if row.metric in key_columns:
            record = {key_columns[row.metric]: row.key, "requests": int(row.value)}
            report[row.metric].append(record)
        elif row.metric == CLIENT_COUNT:
            report[row.metric] = int(row.value)
        else:
            report[row.metric] = row.value
    files.write_json(spark, report_path, report)
    log.info("wrote the report to %s", report_path)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a JSON report as rows of (metric, rank, key, value)."""
    schema_fields = [
        f"{r.metric} array<struct<{r.column} string, requests double>>"
        for r in RANKINGS
    ]
    schema_fields += [f"{metric} double" for metric in SCALAR_METRICS]
    report_df = spark.read.json(
        files.escape_glob(report_path), ", ".join(schema_fields), multiLine=True
    )
    ranking_exprs = [
        f"'{metric}', cast({metric} AS {_RECORDS_SCHEMA})" for metric, _, _ in RANKINGS
    ]
    scalar_exprs = [
        f"'{name}', cast(array(struct(NULL, {name})) AS {_RECORDS_SCHEMA})"
        for name in SCALAR_METRICS
    ]
    return (
        report_df.selectExpr(
            f"explode(map({', '.join(ranking_exprs + scalar_exprs)})) AS (metric, records)"
        )
        .selectExpr("metric", "posexplode(records) AS (place, record)")
        .selectExpr("metric", "place + 1 AS rank", "record.*")
    )
