"""Client activity, retention and identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import audience, clients, identity
from hitmill.plans import terms
from hitmill.sources.tables import read_requests, read_table

CLIENT_DAYS = f"""(
    SELECT DISTINCT client_ip, request_date FROM staged_requests
    WHERE client_ip IS NOT NULL AND {terms.VALID_DATE})"""


def client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct routes, bytes and active days per client."""
    return clients.summarize_activity(read_requests(spark, data_dir))


CLIENT_ACTIVITY_SQL = """
SELECT client_ip, count(*) AS requests, count(DISTINCT route) AS distinct_routes,
    sum(response_bytes) AS bytes_sum, min(real_date) AS first_date, max(real_date) AS last_date,
    count(DISTINCT real_date) AS active_days
FROM (SELECT *, nullif(request_date, DATE '1970-01-01') AS real_date FROM staged_requests)
WHERE client_ip IS NOT NULL GROUP BY client_ip"""


def client_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's peak request count in a sliding 60-second window, to set rate limits."""
    return clients.peak_rates(read_requests(spark, data_dir))


CLIENT_PEAK_RATE_SQL = f"""
SELECT client_ip, max(rate) AS peak_requests, first(moment ORDER BY rate DESC, moment) AS peak_at
FROM (
    SELECT client_ip, moment, count(*) OVER (
        PARTITION BY client_ip ORDER BY moment RANGE INTERVAL 59 SECOND PRECEDING) AS rate
    FROM {terms.TIMESTAMPED_REQUESTS} WHERE client_ip IS NOT NULL)
GROUP BY client_ip"""


def scanner_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clients that probe many nonexistent routes in a single day."""
    return clients.detect_scanners(read_requests(spark, data_dir))


SCANNER_CLIENTS_SQL = f"""
SELECT client_ip, request_date, count(*) AS requests,
    count(*) FILTER ({terms.CLIENT_ERROR}) AS client_errors,
    count(DISTINCT route) FILTER (http_status = '404') AS missing_routes
FROM staged_requests WHERE client_ip IS NOT NULL AND {terms.VALID_DATE}
GROUP BY ALL HAVING missing_routes >= 10 AND 2 * client_errors >= requests"""


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by CIDR block, using the longest prefix match for each client IP."""
    blocks = read_table(spark, data_dir, "network_blocks")
    return clients.traffic_per_ip_block(read_requests(spark, data_dir), blocks)


def ipv4_to_int_sql(ip_expr: str) -> str:
    """Build SQL that converts a dotted IPv4 address to an integer, or NULL if it is invalid."""
    octets = f"try_cast(string_split({ip_expr}, '.') AS BIGINT[])"
    return rf"""if(
        regexp_full_match({ip_expr}, '\d{{1,3}}(\.\d{{1,3}}){{3}}') AND list_max({octets}) <= 255,
        try(list_reduce({octets}, lambda number, octet: number * 256 + octet)), NULL)"""


TRAFFIC_BY_NETWORK_SQL = rf"""
WITH ranges AS (
    SELECT block_id, network_name, {ipv4_to_int_sql("string_split(cidr, '/')[1]")} AS address,
        try_cast(regexp_extract(cidr, '^[^/]*/(\d\d?)$', 1) AS INT) AS length,
        (2 ** greatest(32 - length, 0))::BIGINT AS size, address - address % size AS low
    FROM network_blocks WHERE length <= 32),
per_client AS (
    SELECT client_ip, {ipv4_to_int_sql("client_ip")} AS address, count(*) AS requests,
        sum(response_bytes) AS bytes_sum
    FROM staged_requests GROUP BY client_ip),
placed AS (
    FROM per_client LEFT JOIN ranges ON per_client.address BETWEEN low AND low + size - 1
    QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY length DESC, block_id) = 1)
SELECT block_id, network_name, sum(requests)::BIGINT AS requests, count(client_ip) AS clients,
    sum(bytes_sum) AS bytes_sum
FROM placed GROUP BY ALL"""


def rolling_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new clients and rolling 1-, 7- and 28-day active clients for each date."""
    return audience.rolling_active(read_requests(spark, data_dir))


ROLLING_ACTIVE_CLIENTS_SQL = f"""
WITH active AS (
    SELECT client_ip, request_date AS seen, min(seen) OVER (PARTITION BY client_ip) AS first_seen
    FROM {CLIENT_DAYS})
SELECT request_date,
    count(DISTINCT client_ip) FILTER (seen = request_date) AS clients_1d,
    count(DISTINCT client_ip) FILTER (seen > request_date - 7) AS clients_7d,
    count(DISTINCT client_ip) AS clients_28d,
    count(DISTINCT client_ip) FILTER (first_seen = request_date) AS new_clients
FROM (SELECT DISTINCT seen AS request_date FROM active)
JOIN active ON seen BETWEEN request_date - 27 AND request_date
GROUP BY request_date"""


def weekly_client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client retention by weekly cohort."""
    return audience.weekly_retention(read_requests(spark, data_dir))


WEEKLY_CLIENT_RETENTION_SQL = f"""
WITH active AS (
    SELECT client_ip, {terms.WEEK_START} AS week, min(week) OVER (PARTITION BY client_ip) AS cohort_week
    FROM {CLIENT_DAYS}),
sizes AS (SELECT cohort_week, count(DISTINCT client_ip) AS size FROM active GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT client_ip) AS clients, clients / any_value(size) AS retention
FROM active JOIN sizes USING (cohort_week) GROUP BY 1, 2"""


def link_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client IPs linked by shared usernames into connected components, to count visitors."""
    return identity.resolve_visitor_groups(read_table(spark, data_dir, "access_fields"))


LINK_VISITORS_SQL = """
WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT c0, c2 FROM access_fields WHERE c0 IS NOT NULL AND c2 NOT IN ('', '-')),
links AS (SELECT DISTINCT a.c0 AS one, b.c0 AS other FROM sign_ins a JOIN sign_ins b USING (c2)),
reached AS (
    SELECT DISTINCT c0 AS client_ip, c0 AS member FROM access_fields WHERE c0 IS NOT NULL
    UNION
    SELECT client_ip, other FROM reached JOIN links ON member = one)
SELECT client_ip, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY client_ip"""
