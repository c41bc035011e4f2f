"""Clickstream analysis of each client's ordered page views.

A *visit* is a session of page views. Views are ordered by event time (`moment`), then by `line_id`
if present, then by route.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.functions import http
from hitmill.operators.selection import filter_valid_timestamps
from hitmill.operators.sessions import SESSION_GAP_SECONDS, slot

VIEW_ORDER = ("moment", "line_id", "route")
# Time bucket width. Limits how much of a client's history is sorted in one window partition.
SLOT_SECONDS = 600


def filter_page_views(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return successful or redirected page requests with a client IP and a valid timestamp."""
    served_requests = requests.filter(http.is_success_or_redirect("http_status"))
    return _filter_page_requests(served_requests).select(
        "client_ip", *VIEW_ORDER, *extra_cols
    )


def pair_nearby_views(
    requests: DataFrame, max_lag: int, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return (client_ip, from_route, to_route) for views of different routes in the same visit,
    where `to_route` comes at most `max_lag` views after `from_route`."""
    pairs = _with_previous_routes(
        filter_page_views(requests), max_lag, max_pause
    ).select(
        "client_ip",
        F.explode("earlier").alias("from_route"),
        F.col("route").alias("to_route"),
    )
    return pairs.filter(F.col("from_route") != F.col("to_route"))


def find_not_found_transitions(
    requests: DataFrame, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return (client_ip, from_route, missing_route) for each page request that returned 404
    immediately after a view of another page."""
    is_not_found = F.col("http_status") == "404"
    page_requests = _filter_page_requests(
        requests.filter(http.is_success_or_redirect("http_status") | is_not_found)
    ).select(
        "client_ip",
        "moment",
        "line_id",
        F.when(~is_not_found, F.col("route")).alias("route"),
        F.when(is_not_found, F.col("route")).alias("missing_route"),
    )
    transitions = _with_previous_routes(page_requests, 1, max_pause).select(
        "client_ip", F.get("earlier", 0).alias("from_route"), "missing_route"
    )
    return transitions.filter(F.col("from_route") != F.col("missing_route"))


def _filter_page_requests(requests: DataFrame) -> DataFrame:
    if "line_id" not in requests.columns:
        requests = requests.withColumn("line_id", F.lit(0))
    return filter_valid_timestamps(requests.filter(http.is_page("route")), "client_ip")


def _with_previous_routes(views: DataFrame, max_lag: int, max_pause: int) -> DataFrame:
    """Add `earlier`, an array of the routes of the previous `max_lag` views.

    `views` must contain `client_ip` followed by the sort columns. Views are first sorted within
    time buckets. Only the first `max_lag` views of a bucket depend on earlier buckets, and only on
    their last `max_lag` views. A second window over just these boundary rows fills in their
    previous routes, so its size is bounded by the number of buckets rather than by traffic.
    """
    client_col, *sort_cols = views.columns
    bucket_window = Window.partitionBy(client_col, "slot").orderBy(*sort_cols)
    flagged_views = views.withColumn("slot", slot(SLOT_SECONDS)).select(
        *views.columns,
        _previous_routes(bucket_window, max_lag, max_pause),
        F.lag("moment", max_lag).over(bucket_window).isNull().alias("is_head"),
        F.lead("moment", max_lag).over(bucket_window).isNull().alias("is_tail"),
    )
    client_window = Window.partitionBy(client_col).orderBy(*sort_cols)
    boundary_views = flagged_views.filter(F.col("is_head") | F.col("is_tail"))
    head_views = boundary_views.withColumn(
        "earlier", _previous_routes(client_window, max_lag, max_pause)
    ).filter("is_head")
    return (
        flagged_views.filter(~F.col("is_head"))
        .union(head_views)
        .select(*views.columns, "earlier")
    )


def _previous_routes(window: WindowSpec, max_lag: int, max_pause: int) -> Column:
    """Return the routes of the previous `max_lag` views, with null for those in earlier visits."""
    event_times = [F.col("moment")]
    routes, same_visit = [], F.lit(True)
    for offset in range(1, max_lag + 1):
        event_times.append(F.lag("moment", offset).over(window))
        same_visit &= event_times[-2] - event_times[-1] <= max_pause
        routes.append(F.when(same_visit, F.lag("route", offset).over(window)))
    return F.array(*routes).alias("earlier")
