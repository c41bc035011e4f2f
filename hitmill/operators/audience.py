"""Audience metrics: active clients, new clients and cohort retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import dates
from hitmill.operators.selection import filter_valid_dates


def rolling_active(
    requests: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return each day's new client count and exact distinct client count per trailing window.

    A client is counted from each active day until the window expires or its next active day.
    Rows are pre-aggregated by date and the length of that gap before being exploded across the
    window, so the exploded size scales with the date range rather than the number of clients.
    """
    max_window_days = F.lit(max(window_days))
    client_window = Window.partitionBy("client_ip").orderBy("request_date")
    gap_days = F.datediff(F.lead("request_date").over(client_window), "request_date")
    activity_counts = (
        filter_valid_dates(requests, "client_ip")
        .select("client_ip", "request_date")
        .distinct()
        .select(
            "request_date",
            F.least(gap_days, max_window_days).alias("wait"),
            F.lag("request_date").over(client_window).isNull().alias("is_new"),
        )
        .groupBy("request_date", "wait", "is_new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
    )

    def count_clients(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    days_since_active = F.col("age")
    daily_counts = activity_counts.groupBy(
        F.date_add("request_date", days_since_active).alias("request_date")
    ).agg(
        *[
            count_clients(days_since_active < days).alias(f"clients_{days}d")
            for days in window_days
        ],
        count_clients((days_since_active == 0) & F.col("is_new")).alias("new_clients"),
        F.min(days_since_active).alias("idle_days"),
    )
    return daily_counts.filter(F.col("idle_days") == 0).drop("idle_days")


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Return active clients and retention for each weekly cohort, by weeks since first activity."""
    cohorts = (
        filter_valid_dates(requests, "client_ip")
        .select("client_ip", dates.week_start("request_date").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_ip")))
        .withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_later")
        .agg(F.count("*").alias("clients"))
    )
    cohort_size = F.max("clients").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", F.col("clients") / cohort_size)
