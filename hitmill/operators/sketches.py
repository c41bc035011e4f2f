"""Approximate aggregations using fixed-size sketches, for when exact results shuffle too much.

Sketches are merged in two stages, first within a *merge group* of input partitions and then across
groups, so no single task receives the sketches from every partition of a large table.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from hitmill.functions import dates
from hitmill.operators.profiling import column_names, to_groupable_types, quoted
from hitmill.operators.selection import filter_valid_dates

# 2^14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8 percent.
_HLL_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.04 percent.
_KLL_SIZE = 8_000
# A frequent-items sketch with m counters overestimates by at most 2.7/m of the row count.
_COUNTERS_PER_HEAVY_VALUE = 27
_MERGE_GROUPS = 1_024


def daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of each day's clients."""
    return (
        filter_valid_dates(requests, "client_ip")
        .groupBy("request_date", _merge_group())
        .agg(_distinct_sketch(F.col("client_ip")).alias("sketch"))
        .groupBy("request_date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_clients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per day, week, month and overall, using only daily sketches."""
    day = F.col("request_date")
    period_starts = [
        day.alias("day"),
        dates.week_start(day).alias("week"),
        F.trunc(day, "month").alias("month"),
        F.lit(None).cast("date").alias("all"),
    ]
    return (
        sketches.unpivot(["sketch"], period_starts, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients_estimate"))
    )


def daily_size_quantiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count each day's `responses` with a non-null size and estimate their size percentiles."""
    return (
        filter_valid_dates(requests, "response_bytes")
        .groupBy("request_date", _merge_group())
        .agg(*_quantile_sketch_aggregates(F.col("response_bytes")))
        .groupBy("request_date")
        .agg(*_merge_quantile_sketches())
        .select(
            "request_date",
            F.col("numbers").alias("responses"),
            *[
                _quantile(percentile / 100).cast("float").alias(f"p{percentile}")
                for percentile in percentiles
            ],
        )
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values making up at least `min_share` of a string column's non-null rows, in one pass.

    A frequent-items sketch has a fixed number of counters and never underestimates, so there are no
    false negatives. Counts are overestimated by at most `min_share` / 10 of the rows.
    """
    num_counters = F.lit(math.ceil(_COUNTERS_PER_HEAVY_VALUE / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("field_value"), num_counters
    )
    partial_sketches = [
        df.filter(quoted(name).isNotNull())
        .select(quoted(name).alias("field_value"))
        .groupBy(_merge_group())
        .agg(
            F.lit(name).alias("column_name"),
            sketch.alias("sketch"),
            F.count("*").alias("rows"),
        )
        for name in columns
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_values = F.call_function("approx_top_k_estimate", merged_sketch, num_counters)
    return (
        reduce(DataFrame.union, partial_sketches)
        .groupBy("column_name")
        .agg(top_values.alias("leaders"), F.sum("rows").alias("rows"))
        .select("*", F.inline("leaders").alias("field_value", "requests_estimate"))
        .filter(F.col("requests_estimate") / F.col("rows") >= min_share)
        .drop("leaders", "rows")
    )


def estimate_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact null count and estimated cardinality and median (if numeric)."""
    partial_summaries = (
        to_groupable_types(df)
        .groupBy(_merge_group())
        .agg(F.array(*map(_column_summary, df.schema)).alias("summaries"))
        .select(F.inline("summaries"))
        .unionByName(column_names(df), allowMissingColumns=True)
    )
    merged_summaries = partial_summaries.groupBy("column_name").agg(
        F.sum("nulls").alias("nulls"),
        F.hll_union_agg("values").alias("values"),
        *_merge_quantile_sketches(),
    )
    return merged_summaries.select(
        "column_name",
        F.coalesce("nulls", F.lit(0)).alias("null_count"),
        F.hll_sketch_estimate("values").alias("distinct_estimate"),
        _quantile(0.5).alias("median_estimate"),
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _column_summary(field: StructField) -> Column:
    value = quoted(field.name)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        (F.count("*") - F.count(value)).alias("nulls"),
        _distinct_sketch(value).alias("values"),
        *_quantile_sketch_aggregates(
            value if isinstance(field.dataType, NumericType) else F.lit(None)
        ),
    )


def _distinct_sketch(value: Column) -> Column:
    # Hash first to support every type and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)


def _quantile_sketch_aggregates(value: Column) -> list[Column]:
    """Return the aggregate expressions that `_quantile` depends on.

    The sketch would skip NaN, which sorts above every number, so NaN is replaced with infinity.
    Separate NaN and infinity counts are used to distinguish them afterwards.
    """
    numeric_value = value.cast("double")
    return [
        F.count(numeric_value).alias("numbers"),
        F.count_if(F.isnan(numeric_value)).alias("nans"),
        F.count_if(numeric_value == math.inf).alias("infinities"),
        F.kll_sketch_agg_double(
            F.nanvl(numeric_value, F.lit(math.inf)), _KLL_SIZE
        ).alias("ranks"),
    ]


def _merge_quantile_sketches() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("numbers", "nans", "infinities")]
    return [*counts, F.kll_merge_agg_double("ranks", _KLL_SIZE).alias("ranks")]


def _quantile(probability: float) -> Column:
    value = F.kll_sketch_get_quantile_double("ranks", F.lit(probability))
    inf_represents_nan = (F.col("infinities") == 0) | (
        F.col("nans") > (1 - probability) * F.col("numbers")
    )
    value = F.when((value == math.inf) & inf_represents_nan, math.nan).otherwise(value)
    return F.when(F.col("numbers") > 0, value)
