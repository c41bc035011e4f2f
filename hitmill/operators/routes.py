"""Route metrics: health, templates, query parameters, file types and caching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import dates, http
from hitmill.functions.text import after, split_part
from hitmill.operators.metrics import bytes_sum
from hitmill.operators.percentiles import exact_percentiles
from hitmill.operators.selection import known, filter_valid_timestamps


def compute_route_health(requests: DataFrame) -> DataFrame:
    """Aggregate requests, distinct clients, errors and bytes per route."""
    client_errors = F.count_if(http.is_client_error("http_status"))
    server_errors = F.count_if(http.is_server_error("http_status"))
    return (
        known(requests, "route")
        .groupBy("route")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("client_ip").alias("clients"),
            client_errors.alias("client_errors"),
            server_errors.alias("server_errors"),
            ((client_errors + server_errors) / F.count("*")).alias("error_share"),
            bytes_sum(),
        )
    )


def traffic_by_template(requests: DataFrame) -> DataFrame:
    """Count requests and distinct routes and clients per template (IDs and tokens normalized)."""
    return (
        known(requests, "route")
        .groupBy(http.route_template("route").alias("template"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("route").alias("routes"),
            F.count_distinct("client_ip").alias("clients"),
        )
    )


def sizes_by_file_type(requests: DataFrame) -> DataFrame:
    """Compute the response count, total bytes and exact p50, p95 and p99 size per file type."""
    with_size = known(requests, "route", "response_bytes")
    with_file_type = with_size.withColumn("file_type", http.file_type("route"))
    size_stats = exact_percentiles(
        with_file_type, "file_type", "response_bytes", (50, 95, 99)
    )
    return size_stats.withColumnsRenamed({"n": "responses", "total": "bytes_sum"})


def parameter_usage(raw_df: DataFrame, request_col: str = "c5") -> DataFrame:
    """Count requests and distinct values per route and query parameter.

    `request_col` holds the request line. No URL decoding is applied. Requests are pre-aggregated
    by target, so each distinct target is parsed once.
    """
    targets = (
        raw_df.filter(F.col(request_col).contains("?"))
        .groupBy(http.target(request_col).alias("target"))
        .agg(F.count("*").alias("copies"))
        .select(
            split_part("target", "?", 0).alias("route"),
            F.split(after("target", "?"), "&").alias("items"),
            "copies",
        )
        .withColumn(
            "names", F.transform("items", lambda item: split_part(item, "=", 0))
        )
    )
    params = targets.select("*", F.posexplode("items").alias("place", "item"))
    param_name = F.get("names", F.col("place"))
    is_first_occurrence = F.array_position("names", param_name) == F.col("place") + 1
    param_values = params.select(
        "route",
        param_name.alias("parameter"),
        F.coalesce(after("item", "="), F.lit("")).alias("value"),
        F.when(is_first_occurrence, F.col("copies")).alias("requests"),
    )
    return (
        param_values.filter(F.col("parameter") != "")
        .groupBy("route", "parameter")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )


def not_modified_savings(requests: DataFrame) -> DataFrame:
    """Return each route's 304 count, how many follow a full 200 response, and the bytes saved.

    Each 304 is assumed to save the size of the route's latest 200 at or before it. This as-of join
    runs on one row per route and second, first within each day and then across days, so a window
    partition holds at most 86,400 rows even for the hottest route.
    """
    is_not_modified = F.col("http_status") == "304"
    is_full_response = (F.col("http_status") == "200") & F.col(
        "response_bytes"
    ).isNotNull()
    per_second = (
        filter_valid_timestamps(requests, "route")
        .filter(is_not_modified | is_full_response)
        .groupBy("route", "moment")
        .agg(
            F.count_if(is_not_modified).alias("not_modified"),
            F.max(F.when(is_full_response, F.col("response_bytes")))
            .cast("double")
            .alias("size"),
        )
        .withColumn("day", dates.time_bucket_start("moment", dates.DAY))
    )
    size = F.col("size")
    not_modified = F.col("not_modified")
    latest_size = F.last(size, ignorenulls=True)
    intraday_window = Window.partitionBy("route", "day").orderBy("moment")
    per_day = (
        per_second.withColumn("size", latest_size.over(intraday_window))
        .groupBy("route", "day")
        .agg(
            F.sum(not_modified).alias("not_modified"),
            F.sum(F.when(size.isNull(), not_modified)).alias("early"),
            F.sum(F.when(not_modified > 0, size * not_modified)).alias("saved"),
            F.max_by(size, "moment").alias("size"),
        )
    )

    # `early` counts the 304s before a day's first 200. Forward-fill their size from earlier days.
    prior_days_window = (
        Window.partitionBy("route")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    early_saved_bytes = size * F.col("early")
    unmatched_count = F.coalesce(F.when(size.isNull(), F.col("early")), F.lit(0))
    saved_bytes = F.coalesce(
        F.col("saved") + early_saved_bytes, F.col("saved"), early_saved_bytes
    )
    return (
        per_day.withColumn("size", latest_size.over(prior_days_window))
        .groupBy("route")
        .agg(
            F.sum(not_modified).alias("not_modified"),
            F.sum(not_modified - unmatched_count).alias("valued"),
            F.sum(saved_bytes).alias("saved_bytes"),
        )
        .filter(not_modified > 0)
    )
