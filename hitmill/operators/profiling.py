"""Exact column profiling for any DataFrame, scanning each column once.

Each profile unpivots the columns and counts rows per (column, value). Partial aggregation before
the shuffle reduces each placeholder value or hot key to one row per task.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
)

from hitmill.functions.ratios import exceeds_percent, percent
from hitmill.operators.ranking import top_k

# A column is too sparse above this percentage of nulls: 0.95 percent, not 95.
MAX_NULL_PCT = 0.95


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and distinct counts per column, plus mean, max and min for numeric columns.

    Distinct counts exclude nulls. Percentages have six significant digits.
    """
    placeholders = column_names(df).withColumn("occurrences", F.lit(0))
    counts = _typed_value_counts(df).unionByName(placeholders, allowMissingColumns=True)
    numeric_value = F.col("number")
    occurrences = F.col("occurrences")
    profile = counts.groupBy("column_name").agg(
        *_count_aggregates(),
        F.sum(numeric_value * occurrences).alias("total"),
        F.max(numeric_value).alias("max_value"),
        F.min(numeric_value).alias("min_value"),
    )
    return profile.select(
        "column_name",
        "row_count",
        "null_count",
        percent("null_count", "row_count").alias("null_pct"),
        "distinct_count",
        percent("distinct_count", "row_count").alias("distinct_pct"),
        F.try_divide("total", F.col("row_count") - F.col("null_count")).alias(
            "mean_value"
        ),
        "max_value",
        "min_value",
    )


def profile_by_group(
    df: DataFrame, group_col: str, max_null_pct: float = MAX_NULL_PCT
) -> DataFrame:
    """Return row, null and distinct counts for every other column, grouped by `group_col`."""
    return (
        _typed_value_counts(df, [group_col])
        .groupBy(group_col, "column_name")
        .agg(*_count_aggregates())
        .withColumn(
            "too_many_nulls", exceeds_percent("null_count", "row_count", max_null_pct)
        )
    )


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct count as `values`, counting null as a value."""
    counts = _typed_value_counts(df).unionByName(
        column_names(df), allowMissingColumns=True
    )
    return counts.groupBy("column_name").agg(F.count("occurrences").alias("values"))


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the `occurrences` of each `field_value`, including null, in columns of one type."""
    unpivoted = df.unpivot(
        list(group_cols), list(map(quoted, columns)), "column_name", "field_value"
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("occurrences"))


def frequent_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return each column's `k` most frequent non-null values and their `share` of all rows."""
    counts = value_counts(df, columns).filter(F.col("field_value").isNotNull())
    top_values = top_k(counts, k, "occurrences", "field_value", per=["column_name"])
    return top_values.withColumn(
        "share", F.col("occurrences") / df.groupBy().count().scalar()
    )


def count_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count string values by pattern, masking runs of digits as `9` and runs of letters as `a`."""
    pattern = F.regexp_replace(
        F.regexp_replace("field_value", "[0-9]+", "9"), "[A-Za-z]+", "a"
    )
    return (
        value_counts(df, columns)
        .groupBy("column_name", pattern.alias("shape"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("field_value").alias("example"),
        )
    )


def column_names(df: DataFrame) -> DataFrame:
    """Return one row per `column_name`, so profiles of empty inputs still list every column."""
    names = F.explode(F.lit(df.columns)).alias("column_name")
    return df.sparkSession.range(1, numPartitions=1).select(names)


def to_groupable_types(df: DataFrame) -> DataFrame:
    """Serialize columns containing maps or variants to JSON, as Spark cannot hash or group them."""
    ungroupable_cols = [
        name for name, dtype in df.dtypes if re.search(r"\b(map<|variant\b)", dtype)
    ]
    return df.withColumns({name: F.to_json(quoted(name)) for name in ungroupable_cols})


def quoted(name: str) -> Column:
    """Return a quoted column reference, supporting names that contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _count_aggregates() -> list[Column]:
    return [
        F.sum("occurrences").alias("row_count"),
        F.sum(F.when(F.col("is_null"), F.col("occurrences")).otherwise(0)).alias(
            "null_count"
        ),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
    ]


def _typed_value_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return `is_null`, `number` and `occurrences` for each distinct value of each column.

    Values keep their type because casting to string would merge some (timestamps in the repeated
    DST hour) and split others (0.0 and -0.0). Columns of the same type are counted together, so
    shuffled rows stay narrow regardless of the number of columns.
    """
    df, columns_by_type = to_groupable_types(df), defaultdict(list)
    for field in df.schema:
        if field.name not in group_cols:
            columns_by_type[_widen_type(field.dataType)].append(field.name)

    def count_values_for_type(dtype: DataType) -> DataFrame:
        numeric_value = (
            F.col("field_value") if isinstance(dtype, NumericType) else F.lit(None)
        )
        return value_counts(df, columns_by_type[dtype], group_cols).select(
            *group_cols,
            "column_name",
            "occurrences",
            F.isnull("field_value").alias("is_null"),
            numeric_value.cast("double").alias("number"),
        )

    return reduce(DataFrame.union, map(count_values_for_type, columns_by_type))


def _widen_type(dtype: DataType) -> DataType:
    if isinstance(dtype, IntegralType):
        return LongType()
    return DoubleType() if isinstance(dtype, FloatType) else dtype
