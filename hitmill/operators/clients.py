"""Per-client analytics: activity, peak request rates, scanner detection and IP block traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import dates, http, network
from hitmill.functions.text import split_part
from hitmill.operators.metrics import bytes_sum
from hitmill.operators.selection import (
    filter_valid_dates,
    known,
    filter_valid_timestamps,
)
from hitmill.sources.scratch import lookup_table


def summarize_activity(requests: DataFrame) -> DataFrame:
    """Return each client's requests, distinct routes, bytes, date range and active day count."""
    client_requests = known(requests, "client_ip")
    route_counts = client_requests.groupBy("client_ip").agg(
        F.count_distinct("route").alias("distinct_routes")
    )
    # Two distinct counts in one aggregation would triple the rows before the shuffle. Computed
    # separately, each shuffles only its own pairs, and both are partitioned by client for the join.
    day = F.when(dates.is_known_date("request_date"), F.col("request_date"))
    activity = (
        client_requests.groupBy("client_ip", day.alias("day"))
        .agg(F.count("*").alias("requests"), bytes_sum())
        .groupBy("client_ip")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("bytes_sum").alias("bytes_sum"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("day").alias("active_days"),
        )
    )
    return activity.join(route_counts, "client_ip").select(
        "client_ip",
        "requests",
        "distinct_routes",
        "bytes_sum",
        "first_date",
        "last_date",
        "active_days",
    )


def peak_rates(requests: DataFrame, window_seconds: int = dates.MINUTE) -> DataFrame:
    """Return each client's peak request count in a sliding window and when it was first reached.

    The rolling sum runs over per-second counts, partitioned by client and day. The end of each day
    is replicated into the next partition, so windows that cross midnight are complete.
    """
    block_seconds = max(dates.DAY, window_seconds)
    current_block, last_block = (
        dates.time_bucket_start(F.col("moment") + offset, block_seconds)
        for offset in (0, window_seconds - 1)
    )
    sliding_window = (
        Window.partitionBy("client_ip", "block")
        .orderBy("moment")
        .rangeBetween(1 - window_seconds, 0)
    )
    rates = (
        filter_valid_timestamps(requests, "client_ip")
        .groupBy("client_ip", "moment")
        .count()
        .withColumn(
            "block",
            F.explode(F.sequence(current_block, last_block, F.lit(block_seconds))),
        )
        .withColumn("rate", F.sum("count").over(sliding_window))
        .filter(F.col("block") == current_block)
    )
    peak = F.max(F.struct("rate", (-F.col("moment")).alias("earliness")))
    return rates.groupBy("client_ip").agg(
        peak["rate"].alias("peak_requests"),
        dates.wall_clock(-peak["earliness"]).alias("peak_at"),
    )


def detect_scanners(
    requests: DataFrame, min_missing_routes: int = 10, min_error_rate: float = 0.5
) -> DataFrame:
    """Return the (client, date) pairs with many distinct 404 routes and a high 4xx error rate."""
    missing_route = F.when(F.col("http_status") == "404", F.col("route"))
    return (
        filter_valid_dates(requests, "client_ip")
        .groupBy("client_ip", "request_date")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(http.is_client_error("http_status")).alias("client_errors"),
            F.count_distinct(missing_route).alias("missing_routes"),
        )
        .filter(F.col("missing_routes") >= min_missing_routes)
        .filter(F.col("client_errors") / F.col("requests") >= min_error_rate)
    )


def traffic_per_ip_block(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate traffic per CIDR block, assigning clients by longest prefix match.

    Unmatched clients are grouped into one row with a null `block_id`. To avoid a range join, each
    distinct client is equi-joined on its prefix at every prefix length in use (at most 33).
    """
    ip_ranges = lookup_table(_get_valid_ip_ranges(blocks))
    prefix_lengths = ip_ranges.agg(F.collect_set("length")).scalar()
    candidates = (
        requests.groupBy("client_ip")
        .agg(F.count("*").alias("requests"), bytes_sum())
        .withColumns(
            {"address": network.ipv4_number("client_ip"), "lengths": prefix_lengths}
        )
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn("prefix", network.network_prefix("address", "length"))
        .join(ip_ranges, ["length", "prefix"], "left")
    )
    matched_length = F.when(F.col("block_id").isNotNull(), F.col("length"))
    clients = candidates.groupBy("client_ip", "requests", "bytes_sum").agg(
        F.max_by("block_id", matched_length).alias("block_id")
    )
    traffic = clients.groupBy("block_id").agg(
        F.sum("requests").alias("requests"),
        F.count("client_ip").alias("clients"),
        F.sum("bytes_sum").alias("bytes_sum"),
    )
    enriched = traffic.join(blocks, "block_id", "left")
    return enriched.select(
        "block_id", "network_name", "requests", "clients", "bytes_sum"
    )


def _get_valid_ip_ranges(blocks: DataFrame) -> DataFrame:
    """Return the smallest `block_id` for each valid IPv4 range, ignoring host bits."""
    address = network.ipv4_number(split_part("cidr", "/", 0))
    return (
        blocks.withColumn("length", network.prefix_length("cidr"))
        .withColumn("prefix", network.network_prefix(address, "length"))
        .transform(known, "prefix")
        .groupBy("length", "prefix")
        .agg(F.min("block_id").alias("block_id"))
    )
