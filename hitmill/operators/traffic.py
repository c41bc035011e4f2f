"""Traffic metrics by day, hour, HTTP method and status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions import http
from hitmill.operators.metrics import BAD_REQUEST, byte_aggregates, bytes_sum
from hitmill.operators.ranking import top_k
from hitmill.operators.selection import filter_valid_dates, filter_valid_timestamps


def compute_daily_metrics(requests: DataFrame) -> DataFrame:
    """Compute the report's summary metrics per date, including null and the sentinel date."""
    has_unknown_client = F.max(F.isnull("client_ip").cast("int"))
    return requests.groupBy("request_date").agg(
        F.count("*").alias("requests"),
        (F.count_distinct("client_ip") + has_unknown_client).alias("clients"),
        *byte_aggregates(),
        F.count_if(http.has_status("http_status", BAD_REQUEST)).alias("status_400"),
    )


def top_pages_by_day(requests: DataFrame, k: int = 6) -> DataFrame:
    """Return each day's `k` most requested pages and their `share` of its page requests."""
    counts = (
        filter_valid_dates(requests)
        .filter(http.is_page("route"))
        .groupBy("request_date", "route")
        .agg(F.count("*").alias("requests"))
    )
    totals = counts.groupBy("request_date").agg(F.sum("requests").alias("total"))
    return (
        top_k(counts, k, "requests", "route", per=["request_date"])
        .join(totals, "request_date")
        .withColumn("share", F.col("requests") / F.col("total"))
        .drop("total")
    )


def errors_by_hour_of_week(requests: DataFrame) -> DataFrame:
    """Count requests and client errors per weekday label and hour of the day."""
    hour = F.substring("request_time", 1, 2).try_cast("int").alias("hour_of_day")
    return (
        filter_valid_timestamps(requests, "weekday")
        .groupBy("weekday", hour)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(http.is_client_error("http_status")).alias("client_errors"),
        )
        .withColumn("error_share", F.col("client_errors") / F.col("requests"))
    )


def cube(requests: DataFrame) -> DataFrame:
    """Build a cube of requests, exact distinct clients and bytes by date, method and status class.

    `totalled` is the grouping ID bitmask: 4, 2 and 1 mark subtotals over date, method and status
    class. Requests are pre-aggregated per client, so the 8x expansion applies to far fewer rows.
    """
    dimensions = ["request_date", "verb", "status_class"]
    per_client = (
        requests.withColumn("status_class", http.status_class("http_status"))
        .groupBy(*dimensions, "client_ip")
        .agg(F.count("*").alias("requests"), bytes_sum())
    )
    cube_df = per_client.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("requests").alias("requests"),
        F.count_distinct("client_ip").alias("clients"),
        F.sum("bytes_sum").alias("bytes_sum"),
    )
    return cube_df.select("totalled", *dimensions, "requests", "clients", "bytes_sum")
