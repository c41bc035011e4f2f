"""Week-over-week distribution drift and traffic changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions import dates
from hitmill.operators.profiling import value_counts
from hitmill.operators.ranking import top_k
from hitmill.operators.selection import filter_valid_dates
from hitmill.sources.scratch import lookup_table


def distribution_drift(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's week-over-week total variation `distance` (0 to 1) and count the
    values that appeared or disappeared. Null is treated as a value."""
    weekly_requests = _with_week(filter_valid_dates(requests))
    counts = value_counts(weekly_requests, columns, ["week_start"])
    comparison = _compare_weeks(
        weekly_requests, counts, ["column_name", "field_value"], "occurrences"
    )
    share_delta = F.col("now") / F.col("all_now") - F.col("before") / F.col(
        "all_before"
    )
    return comparison.groupBy("column_name", "week_start").agg(
        F.least(F.sum(F.abs(share_delta)) / 2, F.lit(1.0)).alias("distance"),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("now") == 0).alias("lost_values"),
    )


def top_route_changes(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top `k` routes by absolute week-over-week change in requests."""
    weekly_requests = _with_week(filter_valid_dates(requests, "route"))
    counts = weekly_requests.groupBy("week_start", "route").count()
    changes = _compare_weeks(weekly_requests, counts, ["route"], "count").select(
        "week_start",
        "route",
        F.col("now").alias("requests"),
        F.col("before").alias("previous_requests"),
        (F.col("now") - F.col("before")).alias("difference"),
    )
    changed_routes = changes.filter(F.col("difference") != 0)
    return top_k(changed_routes, k, F.abs("difference"), "route", per=["week_start"])


def _with_week(requests: DataFrame) -> DataFrame:
    return requests.withColumn("week_start", dates.week_start("request_date"))


def _compare_weeks(
    weekly_requests: DataFrame, counts: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Return per-key `now` and `before` counts with weekly totals, where both weeks have rows."""
    totals = (
        _with_previous_week_counts(
            weekly_requests.groupBy("week_start").count(), [], "count"
        )
        .filter((F.col("now") > 0) & (F.col("before") > 0))
        .withColumnsRenamed({"now": "all_now", "before": "all_before"})
    )
    return _with_previous_week_counts(counts, keys, count_col).join(
        lookup_table(totals), "week_start"
    )


def _with_previous_week_counts(
    counts: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Explode each count into its own week and the next to avoid a full outer self-join."""
    exploded = counts.withColumn("days_on", F.explode(F.lit([0, 7])))
    week = F.date_add("week_start", "days_on").alias("week_start")
    return exploded.groupBy(*keys, week).agg(
        F.sum(F.when(F.col("days_on") == 0, F.col(count_col)).otherwise(0)).alias(
            "now"
        ),
        F.sum(F.when(F.col("days_on") == 7, F.col(count_col)).otherwise(0)).alias(
            "before"
        ),
    )
