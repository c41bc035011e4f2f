"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.operators.selection import known
from hitmill.sources.scratch import materialize, materialize_counted

MAX_SORT_ROWS = 200_000
_BUCKETS_PER_DOUBLING = 64
_SUB_BUCKETS_PER_BUCKET = 4_096
# Exceeds the magnitude of the binary exponent of any finite double.
_EXPONENT_LIMIT = 1_100.0


def exact_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    times: str | None = None,
    max_sorted: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return the count `n`, sum `total` and `p<percent>` columns of `value_col` per non-null group.

    Uses the nearest-rank method: a percentile is the value at rank ceil(n * percent / 100), so it
    always occurs in the data. Each row counts once, unless `times` names a frequency column.

    Values are counted into narrow histogram buckets, whose cumulative counts locate the bucket
    containing each target rank. That bucket is subdivided until it has at most `max_sorted`
    distinct values, and only then is it sorted.
    """
    frequency = F.count("*") if times is None else F.sum(times)
    counts = materialize(
        df.groupBy(group_col, value_col)
        .agg(frequency.alias("copies"))
        .filter("copies > 0")
    )
    counts = known(counts, group_col, value_col).withColumn(
        "band", _bucket_index(F.col(value_col))
    )
    group_window = Window.partitionBy(group_col)
    candidate_buckets = (
        _compute_bucket_stats(counts, [group_col], "band", value_col)
        .withColumn("n", F.sum("in_band").over(group_window))
        .withColumn("total", F.sum("band_total").over(group_window))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("place", F.expr("(n * percent + 99) div 100"))
    )
    search_keys = [group_col, "band", "percent", "place", "n", "total"]
    while True:
        matching_buckets = candidate_buckets.withColumn(
            "place", F.col("place") - F.col("below")
        )
        matching_buckets = matching_buckets.filter(
            F.col("place").between(1, F.col("in_band"))
        )
        # Allow at least two values: infinity and NaN share a bucket that cannot be split.
        is_oversized = (F.col("values") > max(max_sorted, 2)).alias("is_crowded")
        target_buckets, oversized_count = materialize_counted(
            matching_buckets.select(*search_keys, "low", "high", is_oversized),
            "is_crowded",
        )
        bucket_values = counts.join(target_buckets, [group_col, "band"])
        bucket_values = bucket_values.filter(
            F.col(value_col).between(F.col("low"), F.col("high"))
        )
        if not oversized_count:
            break
        sub_bucket = F.when(F.col("is_crowded"), _sub_bucket_index(F.col(value_col)))
        candidate_buckets = _compute_bucket_stats(
            bucket_values.withColumn("part", sub_bucket), search_keys, "part", value_col
        )

    cumulative_count = F.sum("copies").over(
        Window.partitionBy(group_col, "percent").orderBy(value_col)
    )
    at_or_above_rank = bucket_values.withColumn("reached", cumulative_count).filter(
        F.col("reached") >= F.col("place")
    )
    return at_or_above_rank.groupBy(group_col).agg(
        F.max("n").alias("n"),
        F.max("total").alias("total"),
        *[
            F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(f"p{p}")
            for p in percentiles
        ],
    )


def _compute_bucket_stats(
    counts: DataFrame, keys: list[str], bucket_col: str, value_col: str
) -> DataFrame:
    """Return the count, distinct count, range, sum and count `below` for each key and bucket."""
    bucket_stats = counts.groupBy(*keys, bucket_col).agg(
        F.sum("copies").alias("in_band"),
        F.count("*").alias("values"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.sum(F.col(value_col).cast("double") * F.col("copies")).alias("band_total"),
    )
    cumulative_count = F.sum("in_band").over(
        Window.partitionBy(*keys).orderBy(bucket_col)
    )
    return bucket_stats.withColumn("below", cumulative_count - F.col("in_band"))


def _bucket_index(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in `value`. Each bucket spans about 1%."""
    exponent = F.least(F.log2(F.abs(value.cast("double"))), F.lit(_EXPONENT_LIMIT))
    magnitude = F.floor((exponent + _EXPONENT_LIMIT) * _BUCKETS_PER_DOUBLING)
    return F.when(value < 0, -magnitude).when(value > 0, magnitude).otherwise(0)


def _sub_bucket_index(value: Column) -> Column:
    return F.floor(
        (value - F.col("low"))
        / (F.col("high") - F.col("low"))
        * _SUB_BUCKETS_PER_BUCKET
    )
