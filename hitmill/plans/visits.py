"""Queries for sessionization and site navigation."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import navigation, sessions
from hitmill.plans import terms
from hitmill.sources.tables import read_requests

CHECKOUT_STEPS = ("/basket", "/checkout", "/checkout/done")


def sessions_sql(condition: str) -> str:
    """Build a subquery that sessionizes the timestamped requests matching `condition`.

    `place` and `session` are the per-client row number and session number.
    """
    return f"""(
    SELECT *, sum(opens::INT) OVER (PARTITION BY client_ip ORDER BY place) AS session
    FROM (
        SELECT *, row_number() OVER timeline AS place,
            coalesce(moment > lag(moment) OVER timeline + INTERVAL 1800 SECOND, true) AS opens
        FROM {terms.TIMESTAMPED_REQUESTS} WHERE client_ip IS NOT NULL AND {condition}
        WINDOW timeline AS (PARTITION BY client_ip ORDER BY moment, line_id, route)))"""


IS_SERVED = "regexp_matches(http_status, '^[23]')"
PAGE_VIEWS = sessions_sql(f"{terms.IS_PAGE} AND {IS_SERVED}")


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests, splitting on inactivity gaps of over 30 minutes."""
    return sessions.sessionize(read_requests(spark, data_dir))


CLIENT_SESSIONS_SQL = f"""
SELECT client_ip, min(moment) AS session_start, max(moment) AS session_end, count(*) AS requests,
    count(DISTINCT route) AS distinct_routes, sum(response_bytes) AS bytes_sum
FROM {sessions_sql("true")} GROUP BY client_ip, session"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day, for sizing the session store."""
    return sessions.daily_peak_concurrency(client_sessions(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""
WITH sessions AS ({CLIENT_SESSIONS_SQL}),
starts AS (SELECT session_start AS moment, count(*) AS started FROM sessions GROUP BY ALL),
loads AS (
    SELECT moment, started, count(*) AS open_sessions
    FROM starts JOIN sessions ON moment BETWEEN session_start AND session_end GROUP BY ALL)
SELECT moment::DATE AS request_date, sum(started)::BIGINT AS sessions,
    max(open_sessions) AS peak_open, first(moment ORDER BY open_sessions DESC, moment) AS peak_at
FROM loads GROUP BY ALL"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each ordered pair of distinct pages."""
    return navigation.transitions(read_requests(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
SELECT from_route, to_route, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_route) AS probability
FROM (
    SELECT lag(route) OVER (PARTITION BY client_ip, session ORDER BY place) AS from_route,
        route AS to_route
    FROM {PAGE_VIEWS})
WHERE from_route <> to_route GROUP BY from_route, to_route"""


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, exits and bounces per page."""
    return navigation.count_entries_and_exits(read_requests(spark, data_dir))


ENTRY_EXIT_PAGES_SQL = f"""
SELECT route, count(*) AS views, count(*) FILTER (opens) AS entries,
    count(*) FILTER (closes) AS exits, count(*) FILTER (opens AND routes = 1) AS bounces
FROM (
    SELECT *, place = max(place) OVER visit AS closes, count(DISTINCT route) OVER visit AS routes
    FROM {PAGE_VIEWS} WINDOW visit AS (PARTITION BY client_ip, session))
GROUP BY route"""


def route_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that reach each step of the checkout funnel."""
    return navigation.compute_funnel(read_requests(spark, data_dir), CHECKOUT_STEPS)


ROUTE_FUNNEL_SQL = f"""
WITH trails AS (
    SELECT client_ip,
        string_agg(list_position({list(CHECKOUT_STEPS)}, route), '' ORDER BY place) AS trail
    FROM {PAGE_VIEWS} GROUP BY client_ip, session),
steps (step, route, pattern) AS (
    VALUES (1, '/basket', '%1%'), (2, '/checkout', '%1%2%'), (3, '/checkout/done', '%1%2%3%'))
SELECT step, route, count(client_ip) AS visits, count(DISTINCT client_ip) AS clients
FROM steps LEFT JOIN trails ON trail LIKE pattern GROUP BY ALL"""


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, rank the top five pages viewed shortly before or after it by client count."""
    return navigation.related(read_requests(spark, data_dir))


RELATED_PAGES_SQL = f"""
WITH neighbours AS (
    SELECT client_ip, route, unnest(nearby) AS related_route
    FROM (
        SELECT *, list(route) OVER (
            PARTITION BY client_ip, session ORDER BY place
            ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS nearby
        FROM {PAGE_VIEWS})),
pairs AS (
    SELECT route, related_route, count(DISTINCT client_ip) AS clients
    FROM neighbours WHERE route <> related_route GROUP BY ALL HAVING clients >= 2)
SELECT route,
    row_number() OVER (PARTITION BY route ORDER BY clients DESC, related_route)::INT AS rank,
    related_route, clients
FROM pairs QUALIFY rank <= 5"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages from which visitors navigate directly to a 404."""
    return navigation.dead_links(read_requests(spark, data_dir))


BROKEN_LINKS_SQL = f"""
WITH attempts AS (
    SELECT *, http_status = '404' AS missing FROM {terms.TIMESTAMPED_REQUESTS}
    WHERE client_ip IS NOT NULL AND {terms.IS_PAGE} AND (missing OR {IS_SERVED})),
steps AS (
    SELECT *, lag(attempts) OVER (
        PARTITION BY client_ip ORDER BY moment, line_id, missing DESC, route) AS earlier
    FROM attempts)
SELECT earlier.route AS from_route, route AS missing_route,
    count(*) AS misses, count(DISTINCT client_ip) AS clients
FROM steps
WHERE missing AND NOT earlier.missing AND route <> earlier.route
    AND moment <= earlier.moment + INTERVAL 1800 SECOND
GROUP BY ALL"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by their centrality in the navigation graph."""
    return navigation.importance(read_requests(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest distance from the home page over observed transitions."""
    return navigation.compute_click_depths(read_requests(spark, data_dir))


CLICK_DEPTH_SQL = f"""
WITH RECURSIVE moves AS MATERIALIZED ({PAGE_TRANSITIONS_SQL}),
reached (route, depth) USING KEY (route) AS (
    SELECT '/', 0
    UNION ALL
    SELECT DISTINCT to_route, depth + 1 FROM reached JOIN moves ON route = from_route
    WHERE to_route NOT IN (SELECT route FROM recurring.reached))
SELECT route, depth
FROM (SELECT DISTINCT route FROM {PAGE_VIEWS}) LEFT JOIN reached USING (route)"""
