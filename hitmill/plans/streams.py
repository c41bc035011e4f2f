"""Streaming jobs that each replay a table and write their output to a new scratch directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hitmill.functions.dates import UNKNOWN_DATE
from hitmill.jobs.report import read_report
from hitmill.operators.deliveries import DELIVERY_COLUMNS
from hitmill.plans import terms
from hitmill.plans.report import METRICS_REPORT_SQL
from hitmill.plans.staging import STAGE_ACCESS_LOG_SQL
from hitmill.plans.visits import CLIENT_SESSIONS_SQL
from hitmill.sources.replay import (
    DEFAULT_NUM_BATCHES,
    files_per_batch,
    replay_as_stream,
    write_log_files,
)
from hitmill.sources.scratch import scratch_path
from hitmill.sources.tables import read_requests, read_table, ensure_parallelism
from hitmill.streaming import monitors, report, sessions, staging
from hitmill.streaming.sinks import run_available_now
from hitmill.streaming.totals import read_current

EVENT_TIME_COLUMNS = ("request_date", "request_time")


def stream_stage_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage log files as they arrive in a directory, processing each line exactly once."""
    log_dir = write_log_files(
        ensure_parallelism(
            read_table(spark, data_dir, "access_lines"), DEFAULT_NUM_BATCHES
        )
    )
    max_files = files_per_batch(spark.read.text(log_dir))
    return _run_streaming_job(
        spark,
        lambda path: staging.stage_arriving_files(
            spark, log_dir, path, UNKNOWN_DATE, max_files
        ),
    )


STREAM_STAGE_ACCESS_LOG_SQL = STAGE_ACCESS_LOG_SQL


def stream_upsert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one staged row per line from a stream with duplicate deliveries."""
    lines = _line_stream(spark, data_dir, *DELIVERY_COLUMNS)
    return _run_streaming_job(
        spark, lambda path: staging.upsert_lines(lines, path, UNKNOWN_DATE)
    ).drop("line")


STREAM_UPSERT_LINES_SQL = f"""
SELECT line_id, received_at, {terms.STAGED_SELECT_LIST}
FROM {terms.parse_fields(terms.split(terms.LATEST_DELIVERIES))}"""


def stream_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the JSON report from a stream of staged requests."""
    columns = ("client_ip", "http_status", "response_bytes", "route", "weekday")
    requests = _request_stream(spark, data_dir, *columns)
    output_dir = scratch_path(spark, "stream")
    run_available_now(
        report.maintain_report(
            requests, f"{output_dir}/table", f"{output_dir}/report.json"
        )
    )
    return read_report(spark, f"{output_dir}/report.json")


STREAM_METRICS_REPORT_SQL = METRICS_REPORT_SQL


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor requests and bytes per status class in sliding ten-minute windows."""
    requests = _request_stream(
        spark, data_dir, "http_status", "response_bytes", *EVENT_TIME_COLUMNS
    )
    return _run_streaming_job(
        spark, lambda path: monitors.status_windows(requests, path)
    )


STREAM_STATUS_WINDOWS_SQL = f"""
SELECT window_start, status_class, count(*) AS requests, sum(response_bytes) AS bytes_sum
FROM (
    SELECT response_bytes, {terms.STATUS_CLASS} AS status_class,
        time_bucket(INTERVAL 5 MINUTE, moment) - to_minutes(unnest([0, 5])) AS window_start
    FROM {terms.TIMESTAMPED_REQUESTS})
GROUP BY ALL"""


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a request stream, merging sessions that a late-arriving request connects."""
    requests = _request_stream(spark, data_dir, "client_ip", *EVENT_TIME_COLUMNS)
    return _run_streaming_job(
        spark, lambda path: sessions.maintain_sessions(requests, path)
    )


STREAM_CLIENT_SESSIONS_SQL = f"""
SELECT client_ip, session_start, session_end, requests FROM ({CLIENT_SESSIONS_SQL})"""


def stream_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a client sends at least 30 requests in a one-minute tumbling window."""
    requests = _request_stream(spark, data_dir, "client_ip", *EVENT_TIME_COLUMNS)
    return _run_streaming_job(spark, lambda path: monitors.rate_alerts(requests, path))


STREAM_RATE_ALERTS_SQL = f"""
SELECT client_ip, date_trunc('minute', moment) AS minute_start, count(*) AS requests
FROM {terms.TIMESTAMPED_REQUESTS} WHERE client_ip IS NOT NULL GROUP BY ALL HAVING requests >= 30"""


def stream_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the null rate of each raw field by arrival hour."""
    lines = _line_stream(spark, data_dir, "received_at", "line")
    return _run_streaming_job(spark, lambda path: monitors.field_quality(lines, path))


STREAM_FIELD_QUALITY_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, column_name, count(*) AS row_count,
    count(*) - count(field_value) AS null_count,
    10000 * null_count > 95 * row_count AS too_many_nulls
FROM {terms.cells(terms.RAW_LOG, terms.RAW_SELECT_LIST)} GROUP BY 1, 2"""


def stream_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clients in the log stream that are absent from the staged history."""
    lines = _line_stream(spark, data_dir, "received_at", "line")
    history = read_requests(spark, data_dir)
    return _run_streaming_job(
        spark, lambda path: monitors.new_clients(lines, history, path)
    )


STREAM_NEW_CLIENTS_SQL = f"""
SELECT c0 AS client_ip, min(received_at) AS first_received_at, count(*) AS requests
FROM {terms.RAW_LOG} ANTI JOIN staged_requests ON c0 = staged_requests.client_ip
WHERE c0 IS NOT NULL GROUP BY c0"""


def _request_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay_as_stream(read_requests(spark, data_dir).select(*columns))


def _line_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, "access_lines").select(*columns)
    )


def _run_streaming_job(
    spark: SparkSession, build_writer: Callable[[str], DataStreamWriter]
) -> DataFrame:
    table_path = scratch_path(spark, "stream")
    run_available_now(build_writer(table_path))
    return read_current(spark, table_path)
