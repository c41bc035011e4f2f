"""Referrer analysis: traffic source attribution, broken links and page weight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import dates, http
from hitmill.operators.percentiles import exact_percentiles
from hitmill.operators.selection import known, filter_valid_timestamps
from hitmill.operators.sessions import (
    SESSION_GAP_SECONDS,
    slot,
    span_bounds,
    with_session,
)
from hitmill.operators.visits import VIEW_ORDER, filter_page_views
from hitmill.sources.scratch import materialize


def attribute_visits(
    requests: DataFrame,
    site_host: str,
    goal_route: str,
    lookback_seconds: int = dates.WEEK,
    max_pause: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Count visits, distinct clients, conversions and attributed conversions per `source_host`.

    A visit's source is the referrer of its first page view. It is null (direct) if the referrer is
    missing or equals `site_host`. A visit converts if it views `goal_route`. Attribution is last
    non-direct click: a conversion is credited to the client's latest non-direct visit, if that
    started at most `lookback_seconds` earlier.

    Views are pre-aggregated by time bucket, so the per-client windows hold only a few rows per day
    regardless of the client's request volume.
    """
    source = F.nullif("referrer_host", F.lit(site_host)).alias("source_host")
    spans = (
        filter_page_views(requests, "referrer_host")
        .groupBy("client_ip", slot(max_pause))
        .agg(
            *span_bounds(),
            F.min(F.struct(*VIEW_ORDER, source)).alias("entry"),
            F.max(F.col("route") == goal_route).alias("converts"),
        )
    )
    visits = (
        with_session(spans, max_pause)
        .groupBy("client_ip", "session")
        .agg(F.min("entry").alias("entry"), F.max("converts").alias("converts"))
        .withColumn("source_host", F.col("entry.source_host"))
    )
    referral = F.when(
        F.col("source_host").isNotNull(), F.struct("session", "source_host")
    )
    last_referral = F.max(referral).over(
        Window.partitionBy("client_ip").orderBy("session")
    )
    attributed_host = F.when(
        F.col("session") - last_referral["session"] <= lookback_seconds,
        last_referral["source_host"],
    )
    host_roles = visits.withColumn("credit", attributed_host).unpivot(
        ["client_ip", "converts"], ["source_host", "credit"], "role", "host"
    )
    is_visit = F.col("role") == "source_host"
    return (
        host_roles.filter(is_visit | F.col("converts"))
        .groupBy(F.col("host").alias("source_host"))
        .agg(
            F.count_if(is_visit).alias("visits"),
            F.count_distinct(F.when(is_visit, F.col("client_ip"))).alias("clients"),
            F.count_if(is_visit & F.col("converts")).alias("conversions"),
            F.count_if(~is_visit).alias("credited"),
        )
    )


def find_broken_referrals(requests: DataFrame) -> DataFrame:
    """Count 404 responses and affected clients per referrer and missing route.

    Internal referrers are identified by `referrer_route`, and external ones by host only.
    """
    return (
        known(requests, "referrer_host", "route")
        .filter(F.col("http_status") == "404")
        .groupBy(
            "referrer_host", "referrer_route", F.col("route").alias("missing_route")
        )
        .agg(
            F.count("*").alias("misses"), F.count_distinct("client_ip").alias("clients")
        )
    )


def compute_page_weights(requests: DataFrame, max_delay: int = 10) -> DataFrame:
    """Compute views, asset loads, and mean, exact median and max page weight per viewed `route`.

    An asset load is a successful or redirected non-page request. It is attributed to the same
    client's latest view of the referring page, at most `max_delay` seconds earlier. A view's page
    weight is its own response bytes plus those of its asset loads.
    """
    size = F.coalesce(F.col("response_bytes").cast("double"), F.lit(0.0))
    views = filter_page_views(requests.withColumn("size", size), "size")
    asset_requests = requests.filter(
        http.is_success_or_redirect("http_status") & ~http.is_page("route")
    )
    asset_loads = filter_valid_timestamps(
        asset_requests, "client_ip", "referrer_route"
    ).select(
        "client_ip",
        "moment",
        F.col("referrer_route").alias("route"),
        size.alias("loaded"),
    )
    views_with_loads = materialize(
        _attribute_loads_to_views(views, asset_loads, max_delay)
    )
    # Count every view at its own size, then retract views with asset loads and re-add them at
    # their full weight. This avoids joining the loads back to all views.
    adjustments = views_with_loads.selectExpr(
        "route", "stack(2, size, -1, size + loaded, 1)"
    )
    weights = views.select("route", "size", F.lit(1).alias("views")).union(adjustments)
    weight_stats = exact_percentiles(weights, "route", "size", [50, 100], times="views")
    load_counts = views_with_loads.groupBy("route").agg(F.sum("loads").alias("loads"))
    return weight_stats.join(load_counts, "route", "left").selectExpr(
        "route",
        "n AS views",
        "coalesce(loads, 0) AS loads",
        "total / n AS weight_avg",
        "p50 AS weight_p50",
        "p100 AS weight_max",
    )


def _attribute_loads_to_views(
    views: DataFrame, asset_loads: DataFrame, max_delay: int
) -> DataFrame:
    """Return (route, size, loads, loaded) for each view that has asset loads.

    Both inputs are aggregated per second and sorted within hourly buckets. A view near the end of
    a bucket is replicated into the next, so each window partition holds at most one row per second
    of the bucket plus a small overlap.
    """
    bucket_seconds = max(dates.HOUR, max_delay)
    page_keys = ["client_ip", "route"]
    event_time = F.col("moment")
    view = F.when(F.col("size").isNotNull(), F.struct("moment", "line_id", "size"))
    per_second = (
        views.unionByName(asset_loads, allowMissingColumns=True)
        .groupBy(*page_keys, "moment")
        .agg(
            F.max(view).alias("view"),
            F.count("loaded").alias("loads"),
            F.sum("loaded").alias("loaded"),
        )
    )
    buckets = F.array(
        dates.time_bucket_start(event_time, bucket_seconds),
        dates.time_bucket_start(event_time + max_delay, bucket_seconds),
    )
    bucket_window = Window.partitionBy(*page_keys, "hour").orderBy("moment")
    bucketed = per_second.withColumn("hour", F.explode(F.array_distinct(buckets)))
    with_latest_view = bucketed.withColumn("view", F.max("view").over(bucket_window))
    return (
        known(with_latest_view, "loaded")
        .filter(
            (event_time >= F.col("hour"))
            & (event_time - F.col("view.moment") <= max_delay)
        )
        .groupBy(*page_keys, "view")
        .agg(F.sum("loads").alias("loads"), F.sum("loaded").alias("loaded"))
        .select("route", "view.size", "loads", "loaded")
    )
