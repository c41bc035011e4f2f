"""Queries for the traffic report and its individual metrics."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.functions.dates import UNKNOWN_DATE
from hitmill.jobs import report
from hitmill.operators import metrics
from hitmill.plans import terms
from hitmill.sources.replay import write_log_files
from hitmill.sources.scratch import scratch_path
from hitmill.sources.tables import read_requests, read_table


def ranking_sql(relation: str, column: str, limit: int) -> str:
    """Build SQL that ranks a column's values by request count and keeps the top `limit`."""
    return f"""
    SELECT row_number() OVER (ORDER BY count({column}) DESC, {column})::INT AS rank,
        {column}, count({column}) AS requests
    FROM {relation} GROUP BY {column} QUALIFY rank <= {limit}"""


def report_sql(relation: str) -> str:
    """Build SQL for the long-format report over a relation of staged requests."""
    bad_requests = f"(FROM reported WHERE {terms.STATUS_400})"
    return f"""
WITH reported AS (FROM {relation})
SELECT 'top_10_clients' AS metric, rank, client_ip AS key, requests::DOUBLE AS value
FROM ({ranking_sql("reported", "client_ip", 10)})
UNION ALL SELECT 'top_6_endpoints', * FROM ({ranking_sql("reported", "route", 6)})
UNION ALL SELECT 'worst_weekday_400', * FROM ({ranking_sql(bad_requests, "weekday", 1)})
UNION ALL SELECT 'distinct_clients', 1, NULL, count(*)
    FROM (SELECT DISTINCT client_ip FROM reported)
UNION ALL SELECT 'bytes_sum', 1, NULL, sum(response_bytes) FROM reported
UNION ALL SELECT 'bytes_max', 1, NULL, max(response_bytes) FROM reported
UNION ALL SELECT 'bytes_min', 1, NULL, min(response_bytes) FROM reported
UNION ALL SELECT 'bytes_avg', 1, NULL, avg(response_bytes) FROM reported"""


def access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `access_lines` as log files and run screening, staging and reporting end to end."""
    log_files = write_log_files(read_table(spark, data_dir, "access_lines"))
    output_dir = scratch_path(spark, "job")
    return report.run_access_log_job(
        spark,
        log_files,
        f"{output_dir}/staged",
        f"{output_dir}/report.json",
        run_date=UNKNOWN_DATE,
    )


ACCESS_LOG_JOB_SQL = report_sql(terms.PARSED_LOG)


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON report for the staged requests and return it in long format."""
    path = f"{scratch_path(spark, 'report')}/report.json"
    return report.publish_report(read_requests(spark, data_dir), path)


METRICS_REPORT_SQL = report_sql("staged_requests")


def requests_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client."""
    return metrics.count_requests_by(read_requests(spark, data_dir), "client_ip")


REQUESTS_PER_CLIENT_SQL = """
SELECT client_ip, count(client_ip) AS requests FROM staged_requests GROUP BY client_ip"""


def requests_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per route."""
    return metrics.count_requests_by(read_requests(spark, data_dir), "route")


REQUESTS_PER_ROUTE_SQL = """
SELECT route, count(route) AS requests FROM staged_requests GROUP BY route"""


def top_10_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten clients with the most requests."""
    return metrics.top_by_request_count(read_requests(spark, data_dir), "client_ip", 10)


TOP_10_CLIENTS_SQL = ranking_sql("staged_requests", "client_ip", 10)


def top_6_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six most requested routes."""
    return metrics.top_by_request_count(read_requests(spark, data_dir), "route", 6)


TOP_6_ENDPOINTS_SQL = ranking_sql("staged_requests", "route", 6)


def distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct clients."""
    return metrics.count_distinct_clients(read_requests(spark, data_dir))


DISTINCT_CLIENTS_SQL = """
SELECT count(*) AS clients FROM (SELECT DISTINCT client_ip FROM staged_requests)"""


def bytes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, maximum, minimum and mean response size."""
    return metrics.summarize_bytes(read_requests(spark, data_dir))


BYTES_SUMMARY_SQL = """
SELECT sum(response_bytes) AS bytes_sum, max(response_bytes) AS bytes_max,
    min(response_bytes) AS bytes_min, avg(response_bytes) AS bytes_avg
FROM staged_requests"""


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with HTTP status 400."""
    return metrics.filter_by_status(read_requests(spark, data_dir))


STATUS_FILTER_SQL = f"SELECT * FROM staged_requests WHERE {terms.STATUS_400}"


def worst_weekday_400(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekday with the most HTTP 400 responses."""
    return metrics.top_weekday_for_status(read_requests(spark, data_dir))


WORST_WEEKDAY_400_SQL = f"""
SELECT weekday, requests FROM ({ranking_sql(f"({STATUS_FILTER_SQL})", "weekday", 1)})"""
