"""Queries for hourly, daily and weekly traffic, outages and spikes."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import incidents, traffic, trends
from hitmill.plans import terms
from hitmill.sources.tables import read_requests


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's summary metrics for each day."""
    return traffic.compute_daily_metrics(read_requests(spark, data_dir))


DAILY_TRAFFIC_SQL = f"""
SELECT request_date, count(*) AS requests, count(DISTINCT [client_ip]) AS clients,
    sum(response_bytes) AS bytes_sum, max(response_bytes) AS bytes_max,
    min(response_bytes) AS bytes_min, avg(response_bytes) AS bytes_avg,
    count(*) FILTER ({terms.STATUS_400}) AS status_400
FROM staged_requests GROUP BY request_date"""


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's six most requested pages, excluding assets and downloads."""
    return traffic.top_pages_by_day(read_requests(spark, data_dir))


DAILY_TOP_PAGES_SQL = f"""
SELECT request_date,
    row_number() OVER (PARTITION BY request_date ORDER BY count(*) DESC, route)::INT AS rank,
    route, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY request_date) AS share
FROM staged_requests WHERE {terms.VALID_DATE} AND {terms.IS_PAGE}
GROUP BY request_date, route QUALIFY rank <= 6"""


def weekday_hour_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and client errors by weekday and hour."""
    return traffic.errors_by_hour_of_week(read_requests(spark, data_dir))


WEEKDAY_HOUR_ERRORS_SQL = f"""
SELECT weekday, hour(moment)::INT AS hour_of_day, count(*) AS requests,
    count(*) FILTER ({terms.CLIENT_ERROR}) AS client_errors, client_errors / requests AS error_share
FROM {terms.TIMESTAMPED_REQUESTS} WHERE weekday IS NOT NULL GROUP BY 1, 2"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, clients and bytes by date, verb and status class, with all subtotals."""
    return traffic.cube(read_requests(spark, data_dir))


TRAFFIC_CUBE_SQL = f"""
SELECT grouping(request_date, verb, status_class)::INT AS totalled,
    request_date, verb, status_class, count(*) AS requests, count(DISTINCT client_ip) AS clients,
    sum(response_bytes) AS bytes_sum
FROM (SELECT *, {terms.STATUS_CLASS} AS status_class FROM staged_requests)
GROUP BY CUBE (request_date, verb, status_class) HAVING count(*) > 0"""


def weekly_route_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten routes by absolute week-over-week change in requests."""
    return trends.top_route_changes(read_requests(spark, data_dir))


WEEKLY_ROUTE_MOVERS_SQL = f"""
WITH counts AS (
    SELECT {terms.WEEK_START} AS week_start, route, count(*) AS n
    FROM staged_requests WHERE {terms.VALID_DATE} AND route IS NOT NULL GROUP BY ALL),
earlier AS (SELECT week_start + 7 AS week_start, route, n FROM counts),
changes AS (
    SELECT week_start, route, coalesce(counts.n, 0) AS requests,
        coalesce(earlier.n, 0) AS previous_requests, requests - previous_requests AS difference
    FROM counts FULL JOIN earlier USING (week_start, route))
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY abs(difference) DESC, route)::INT AS rank,
    route, requests, previous_requests, difference
FROM changes
WHERE difference <> 0
    AND week_start IN (SELECT week_start FROM counts INTERSECT SELECT week_start FROM earlier)
QUALIFY rank <= 10"""


def server_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods with a high server error rate and count the affected clients."""
    return incidents.detect_error_episodes(read_requests(spark, data_dir))


SERVER_ERROR_EPISODES_SQL = f"""
WITH slotted AS (
    SELECT client_ip, time_bucket(INTERVAL 5 MINUTE, moment) AS slot, {terms.SERVER_ERROR} AS failed
    FROM {terms.TIMESTAMPED_REQUESTS}),
bad AS (
    SELECT slot, slot - INTERVAL 5 MINUTE * row_number() OVER (ORDER BY slot) AS episode
    FROM slotted GROUP BY slot
    HAVING count(*) FILTER (failed) >= 3 AND 5 * count(*) FILTER (failed) >= count(*))
SELECT min(slot) AS episode_start, max(slot) + INTERVAL 5 MINUTE AS episode_end,
    count(*) AS requests, count(*) FILTER (failed) AS server_errors,
    count(DISTINCT client_ip) FILTER (failed) AS clients_hit
FROM slotted JOIN bad USING (slot) GROUP BY episode"""


def traffic_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with over three times the baseline request count, and the top client in each."""
    return incidents.detect_hourly_spikes(read_requests(spark, data_dir))


TRAFFIC_SPIKE_HOURS_SQL = f"""
WITH clients AS (
    SELECT date_trunc('hour', moment) AS hour_start, client_ip, count(*) AS n
    FROM {terms.TIMESTAMPED_REQUESTS} GROUP BY ALL),
hours AS (
    SELECT hour_start, sum(n)::BIGINT AS requests,
        first(client_ip ORDER BY n DESC, client_ip) FILTER (client_ip IS NOT NULL) AS top_client
    FROM clients GROUP BY hour_start)
SELECT hour_start, requests,
    median(requests) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS usual,
    top_client
FROM hours QUALIFY requests > 3 * usual"""
