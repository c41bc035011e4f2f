"""Route traffic, latency and bandwidth queries."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import latency, routes
from hitmill.plans import terms
from hitmill.sources.tables import read_requests, read_table


def route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct clients, errors and bytes per route."""
    return routes.compute_route_health(read_requests(spark, data_dir))


ROUTE_HEALTH_SQL = f"""
SELECT route, count(*) AS requests, count(DISTINCT client_ip) AS clients,
    count(*) FILTER ({terms.CLIENT_ERROR}) AS client_errors,
    count(*) FILTER ({terms.SERVER_ERROR}) AS server_errors,
    (client_errors + server_errors) / requests AS error_share, sum(response_bytes) AS bytes_sum
FROM staged_requests WHERE route IS NOT NULL GROUP BY route"""


def route_template_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by route template, grouping routes that differ only in IDs or tokens."""
    return routes.traffic_by_template(read_requests(spark, data_dir))


ROUTE_TEMPLATE_TRAFFIC_SQL = f"""
SELECT {terms.ROUTE_TEMPLATE} AS template,
    count(*) AS requests, count(DISTINCT route) AS routes, count(DISTINCT client_ip) AS clients
FROM staged_requests WHERE route IS NOT NULL GROUP BY template"""


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and tail latency per endpoint to identify slow endpoints."""
    return latency.response_times(read_table(spark, data_dir, "proxy_records"))


ENDPOINT_LATENCY_SQL = f"""
SELECT template, len(times) AS responses, mean_ms, {terms.percentile("times", 50)} AS p50_ms,
    {terms.percentile("times", 95)} AS p95_ms, {terms.percentile("times", 99)} AS p99_ms
FROM (
    SELECT {terms.ROUTE_TEMPLATE} AS template, avg(duration_ms) AS mean_ms,
        list_sort(list(duration_ms)) AS times
    FROM proxy_records WHERE route IS NOT NULL AND duration_ms IS NOT NULL GROUP BY template)"""


def bytes_by_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total bytes and exact response size percentiles per file type."""
    return routes.sizes_by_file_type(read_requests(spark, data_dir))


BYTES_BY_FILE_TYPE_SQL = rf"""
SELECT file_type, responses, bytes_sum, {terms.percentile("sizes", 50)} AS p50,
    {terms.percentile("sizes", 95)} AS p95, {terms.percentile("sizes", 99)} AS p99
FROM (
    SELECT
        coalesce(nullif(lower(regexp_extract(route, '\.([A-Za-z0-9]{{1,5}})$', 1)), ''), '(none)')
            AS file_type,
        count(*) AS responses, sum(response_bytes) AS bytes_sum,
        list(response_bytes ORDER BY response_bytes) AS sizes
    FROM staged_requests WHERE route IS NOT NULL AND response_bytes IS NOT NULL
    GROUP BY file_type)"""


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct values per route and query parameter."""
    return routes.parameter_usage(read_table(spark, data_dir, "access_fields"))


QUERY_PARAMETER_USAGE_SQL = """
WITH targets AS (
    SELECT row_number() OVER () AS request, string_split(c5, ' ')[2] AS target
    FROM access_fields WHERE contains(target, '?')),
items AS (
    SELECT request, string_split(target, '?')[1] AS route,
        unnest(string_split(target[instr(target, '?') + 1:], '&')) AS item
    FROM targets)
SELECT route, string_split(item, '=')[1] AS parameter, count(DISTINCT request) AS requests,
    count(DISTINCT if(contains(item, '='), item[instr(item, '=') + 1:], '')) AS distinct_values
FROM items WHERE parameter <> '' GROUP BY ALL"""


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes saved per route by 304 Not Modified responses."""
    return routes.not_modified_savings(read_requests(spark, data_dir))


CACHE_SAVINGS_SQL = f"""
WITH timed AS (FROM {terms.TIMESTAMPED_REQUESTS} WHERE route IS NOT NULL),
full_responses AS (
    SELECT route, moment, max(response_bytes) AS size
    FROM timed WHERE http_status = '200' AND response_bytes IS NOT NULL GROUP BY ALL)
SELECT route, count(*) AS not_modified, count(size) AS valued, sum(size) AS saved_bytes
FROM timed ASOF LEFT JOIN full_responses USING (route, moment)
WHERE http_status = '304' GROUP BY route"""
