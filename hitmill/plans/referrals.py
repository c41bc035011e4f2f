"""Queries on Combined Log Format data, which includes referrers and user agents."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.functions.dates import UNKNOWN_DATE
from hitmill.jobs import staging
from hitmill.operators import referrals
from hitmill.plans import terms
from hitmill.schemas import COMBINED_FIELDS
from hitmill.sources.scratch import scratch_path
from hitmill.sources.tables import read_table, ensure_parallelism

SITE = "kovlum.example"
GOAL = "/checkout/done"


def stage_combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the combined log, adding each request's referrer host and route."""
    lines = ensure_parallelism(read_table(spark, data_dir, "combined_lines"))
    return staging.stage_combined(
        lines, scratch_path(spark, "staged"), SITE, UNKNOWN_DATE
    )


_RAW_LOG = terms.split(
    f"(FROM combined_lines WHERE NOT {terms.IS_BLANK})", COMBINED_FIELDS
)

STAGE_COMBINED_LOG_SQL = rf"""
SELECT line_id, {terms.STAGED_SELECT_LIST}, nullif(c8, '-') AS referrer, nullif(c9, '-') AS user_agent,
    nullif(regexp_replace(
        translate(regexp_extract(c8, '^[Hh][Tt][Tt][Pp][Ss]?://([^:/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '^www\.', ''), '') AS referrer_host,
    if(referrer_host = '{SITE}',
        coalesce(nullif(regexp_extract(c8, '://[^/?#]*([^?#]*)', 1), ''), '/'),
        NULL) AS referrer_route
FROM {terms.parse_fields(_RAW_LOG)}"""

_SERVED_CTE = f"""served AS MATERIALIZED (
    SELECT *, row_number() OVER () AS request, {terms.IS_PAGE} AS is_page,
        epoch(request_date + try_cast(request_time AS TIME)) AS moment
    FROM ({STAGE_COMBINED_LOG_SQL})
    WHERE client_ip IS NOT NULL AND {terms.VALID_DATE} AND {terms.VALID_TIME}
        AND http_status[1] IN ('2', '3'))"""


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute visits and checkout conversions to external referrers."""
    return referrals.attribute_visits(stage_combined_log(spark, data_dir), SITE, GOAL)


TRAFFIC_SOURCES_SQL = f"""
WITH {_SERVED_CTE},
marked AS (
    SELECT *, coalesce(moment - lag(moment) OVER timeline > 1800, true) AS opens
    FROM served WHERE is_page WINDOW timeline AS (PARTITION BY client_ip ORDER BY moment)),
views AS (
    SELECT *, nullif(referrer_host, '{SITE}') AS source,
        max(if(opens, moment, NULL)) OVER (PARTITION BY client_ip ORDER BY moment) AS began
    FROM marked),
visits AS (
    SELECT client_ip, began, bool_or(route = '{GOAL}') AS converts,
        first(source ORDER BY moment, line_id, route, source NULLS FIRST) AS source_host
    FROM views GROUP BY client_ip, began),
credits AS (
    SELECT (
        SELECT arg_max(earlier.source_host, earlier.began) FROM visits earlier
        WHERE earlier.client_ip = visits.client_ip AND earlier.source_host IS NOT NULL
            AND visits.began - earlier.began BETWEEN 0 AND 604800) AS host
    FROM visits WHERE converts)
SELECT source_host, count(*) AS visits, count(DISTINCT client_ip) AS clients,
    count(*) FILTER (converts) AS conversions,
    (SELECT count(*) FROM credits WHERE host IS NOT DISTINCT FROM source_host) AS credited
FROM visits GROUP BY source_host"""


def broken_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal pages and external sites whose links or embedded resources return 404."""
    return referrals.find_broken_referrals(stage_combined_log(spark, data_dir))


BROKEN_REFERRALS_SQL = f"""
SELECT referrer_host, referrer_route, route AS missing_route, count(*) AS misses,
    count(DISTINCT client_ip) AS clients
FROM ({STAGE_COMBINED_LOG_SQL})
WHERE http_status = '404' AND referrer_host IS NOT NULL AND route IS NOT NULL GROUP BY ALL"""


def page_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes transferred per view of each page, including the assets it loads."""
    return referrals.compute_page_weights(stage_combined_log(spark, data_dir))


PAGE_WEIGHT_SQL = f"""
WITH {_SERVED_CTE},
owned AS (
    SELECT page.request, file.response_bytes AS loaded
    FROM served page JOIN served file
        ON page.client_ip = file.client_ip AND page.route = file.referrer_route
    WHERE page.is_page AND NOT file.is_page AND file.moment - page.moment BETWEEN 0 AND 10
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file.request
        ORDER BY page.moment DESC, page.line_id DESC, coalesce(page.response_bytes, 0) DESC,
            page.request)),
weighed AS (
    SELECT route, count(owned.request) AS files,
        coalesce(any_value(response_bytes), 0)::DOUBLE + coalesce(sum(loaded), 0) AS weight
    FROM served LEFT JOIN owned ON served.request = owned.request
    WHERE is_page GROUP BY served.request, route)
SELECT route, count(*) AS views, sum(files)::BIGINT AS loads, avg(weight) AS weight_avg,
    {terms.percentile("list(weight ORDER BY weight)", 50)} AS weight_p50, max(weight) AS weight_max
FROM weighed GROUP BY route"""
