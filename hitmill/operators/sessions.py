"""Sessionization: split each client's requests into sessions by inactivity gap.

A client's requests in one time bucket (a *slot*) as wide as the maximum gap always share a session.
Pre-aggregating them into one interval (a *span*) per bucket therefore preserves session boundaries
and, with the default gap, leaves at most 48 rows per client per day regardless of request volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import dates
from hitmill.operators.selection import filter_valid_timestamps
from hitmill.sources.scratch import lookup_table, materialize

SESSION_GAP_SECONDS = 1_800


def slot(max_pause: int = SESSION_GAP_SECONDS) -> Column:
    """Return the start of the time bucket containing `moment`, aliased as `slot`."""
    return dates.time_bucket_start("moment", max_pause).alias("slot")


def span_bounds() -> list[Column]:
    """Return aggregate expressions for the `first` and `last` event time of a span."""
    return [F.min("moment").alias("first"), F.max("moment").alias("last")]


def with_session(spans: DataFrame, max_pause: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add `session`, the session start time, to spans (client_ip, first, last).

    Spans may overlap or be nested.
    """
    client_window = Window.partitionBy("client_ip").orderBy("first")
    max_prior_end = F.max("last").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(F.col("first") - max_prior_end > max_pause, F.lit(True))
    with_starts = spans.withColumn("session", F.when(is_new_session, F.col("first")))
    return with_starts.withColumn("session", F.max("session").over(client_window))


def assign_slot_sessions(
    df: DataFrame, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Map each non-empty (client_ip, slot) bucket to its `session`."""
    spans = df.groupBy("client_ip", slot(max_pause)).agg(*span_bounds())
    return with_session(spans, max_pause).select("client_ip", "slot", "session")


def sessionize(requests: DataFrame, max_pause: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session with its start, end, request count, distinct routes and bytes.

    Only spans are sorted per client. Requests are joined to their session by time bucket and then
    aggregated, so even an arbitrarily long session is distributed across tasks.
    """
    valid_requests = filter_valid_timestamps(requests, "client_ip")
    session_lookup = lookup_table(assign_slot_sessions(valid_requests, max_pause))
    return (
        valid_requests.withColumn("slot", slot(max_pause))
        .join(session_lookup, ["client_ip", "slot"])
        .groupBy("client_ip", "session")
        .agg(
            dates.wall_clock("session").alias("session_start"),
            dates.wall_clock(F.max("moment")).alias("session_end"),
            F.count("*").alias("requests"),
            F.count_distinct("route").alias("distinct_routes"),
            F.sum("response_bytes").alias("bytes_sum"),
        )
        .drop("session")
    )


def daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return the sessions started, peak concurrency and earliest peak time for each day.

    Concurrency is measured at session starts, so days without one are omitted. A session is active
    from its first through its last request. Starts and ends are aggregated into a net change per
    second. The running sum is computed within each day, then across days on one row per day.
    """
    start = dates.to_epoch_seconds("session_start")
    end = dates.to_epoch_seconds("session_end")
    per_second = materialize(
        sessions.select(F.stack(F.lit(2), start, F.lit(1), end + 1, F.lit(-1)))
        .toDF("moment", "change")
        .groupBy(dates.time_bucket_start("moment", dates.DAY).alias("day"), "moment")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    per_day = per_second.groupBy("day").agg(F.sum("change").alias("change"))
    carryover_count = F.sum("change").over(Window.orderBy("day")) - F.col("change")
    peak = F.max(F.struct("opened_today", (-F.col("moment")).alias("earliness")))
    intraday_window = Window.partitionBy("day").orderBy("moment")
    return (
        per_second.withColumn("opened_today", F.sum("change").over(intraday_window))
        .filter(F.col("starts") > 0)
        .groupBy("day")
        .agg(F.sum("starts").alias("sessions"), peak.alias("peak"))
        .join(per_day.select("day", carryover_count.alias("overnight")), "day")
        .select(
            dates.wall_clock("day").cast("date").alias("request_date"),
            "sessions",
            (F.col("overnight") + F.col("peak.opened_today")).alias("peak_open"),
            dates.wall_clock(-F.col("peak.earliness")).alias("peak_at"),
        )
    )
