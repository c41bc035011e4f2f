"""Detect outages and traffic spikes. Window functions run over time buckets, never raw requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import dates, http
from hitmill.operators.selection import filter_valid_timestamps
from hitmill.sources.scratch import lookup_table


def detect_error_episodes(
    requests: DataFrame,
    slot_seconds: int = 300,
    min_errors: int = 3,
    min_error_rate: float = 0.2,
) -> DataFrame:
    """Find runs of consecutive time slots with high 5xx rates and count the affected clients."""
    is_error = http.is_server_error("http_status")
    slot = dates.time_bucket_start("moment", slot_seconds).alias("slot")
    # Gaps and islands: slot index minus row number is constant across consecutive slots. The
    # unpartitioned window has only one row per high-error slot, regardless of traffic volume.
    episode_id = F.col("slot") / slot_seconds - F.row_number().over(
        Window.orderBy("slot")
    )
    error_slots = (
        filter_valid_timestamps(requests)
        .groupBy(slot)
        .agg(F.count("*").alias("requests"), F.count_if(is_error).alias("errors"))
        .filter(F.col("errors") >= min_errors)
        .filter(F.col("errors") / F.col("requests") >= min_error_rate)
        .withColumn("run", episode_id)
    )
    episode_window = Window.partitionBy("run")
    episode_metrics = {
        "episode_start": dates.wall_clock(F.min("slot").over(episode_window)),
        "episode_end": dates.wall_clock(
            F.max("slot").over(episode_window) + slot_seconds
        ),
        "requests": F.sum("requests").over(episode_window),
        "server_errors": F.sum("errors").over(episode_window),
    }
    error_requests = filter_valid_timestamps(requests.filter(is_error)).select(
        slot, "client_ip"
    )
    return (
        error_requests.join(
            lookup_table(error_slots.withColumns(episode_metrics)), "slot"
        )
        .groupBy(*episode_metrics)
        .agg(F.count_distinct("client_ip").alias("clients_hit"))
    )


def detect_hourly_spikes(requests: DataFrame, factor: float = 3) -> DataFrame:
    """Find hours whose request count exceeds `factor` times the median for that hour of the week.

    `top_client` is the client with the most requests in the hour.
    """
    hourly = filter_valid_timestamps(requests).withColumn(
        "hour", dates.time_bucket_start("moment", dates.HOUR)
    )
    hour_of_week_window = Window.partitionBy(F.pmod("hour", F.lit(dates.WEEK)))
    spikes = (
        hourly.groupBy("hour")
        .agg(F.count("*").alias("requests"))
        .withColumn("usual", F.median("requests").over(hour_of_week_window))
        .filter(F.col("requests") > factor * F.col("usual"))
    )
    # Join before aggregating so that clients from non-spike hours are not shuffled.
    client_counts = (
        hourly.join(lookup_table(spikes), "hour")
        .groupBy("hour", "requests", "usual", "client_ip")
        .agg(F.count("client_ip").alias("sent"))
    )
    top_client = F.min(F.struct(-F.col("sent"), "client_ip"))["client_ip"]
    return (
        client_counts.groupBy("hour", "requests", "usual")
        .agg(top_client.alias("top_client"))
        .select(
            dates.wall_clock("hour").alias("hour_start"),
            "requests",
            "usual",
            "top_client",
        )
    )
