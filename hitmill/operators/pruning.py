"""Operators that drop sparse or low-cardinality columns.

The output schema depends on the data, so these operators run eagerly. Each collects one row of
statistics per column to the driver.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitmill.functions.ratios import exceeds_percent
from hitmill.functions.variety import variety
from hitmill.operators.profiling import (
    MAX_NULL_PCT,
    to_groupable_types,
    count_distinct_values,
    profile_columns,
    quoted,
)
from hitmill.sources.tables import from_records

# A column is low-cardinality if it has at most this many distinct values, including null.
LOW_CARDINALITY_THRESHOLD = 5

KEPT = "kept"
TOO_MANY_NULLS = "too_many_nulls"
TOO_FEW_VALUES = "too_few_values"
PROFILE_METRICS = ("null_count", "null_pct", "distinct_count", "distinct_pct")


@dataclass(frozen=True)
class PruningResult:
    """The pruned DataFrame, the dropped column names in schema order, and per-column findings."""

    table: DataFrame
    dropped: list[str]
    findings: list[dict[str, Any]]
    findings_schema: StructType

    def findings_frame(self) -> DataFrame:
        """Return the findings as a DataFrame with one row per input column."""
        return from_records(
            self.table.sparkSession, self.findings, self.findings_schema
        )


def drop_sparse_columns(
    df: DataFrame, max_null_pct: float = MAX_NULL_PCT
) -> PruningResult:
    """Drop the columns in which strictly more than `max_null_pct` percent of rows are null."""
    row_count, *non_null_counts = df.agg(
        F.count("*"), *[F.count(quoted(c)) for c in df.columns]
    ).first()
    max_nulls = Fraction(str(max_null_pct)) * row_count / 100
    findings = [
        {
            "column_name": name,
            "null_count": row_count - count,
            "dropped": row_count - count > max_nulls,
        }
        for name, count in zip(df.columns, non_null_counts)
    ]
    return _apply_pruning(
        df, findings, "column_name string, null_count bigint, dropped boolean"
    )


def prune_low_cardinality_columns(
    df: DataFrame, cardinality_threshold: int = LOW_CARDINALITY_THRESHOLD
) -> PruningResult:
    """Drop the columns with at most `cardinality_threshold` distinct values, including null.

    A first pass computes a lower bound on cardinality, ruling out most columns without shuffling
    their values. Only the rest are counted exactly, so IDs and free text are never shuffled.
    """
    lower_bounds_expr = F.array([variety(quoted(name)) for name in df.columns])
    (lower_bounds,) = to_groupable_types(df).agg(lower_bounds_expr).first()
    candidate_cols = [
        name
        for name, bound in zip(df.columns, lower_bounds)
        if bound <= cardinality_threshold
    ]
    counts = (
        count_distinct_values(df.select(*map(quoted, candidate_cols))).collect()
        if candidate_cols
        else []
    )
    low_cardinality = {
        name: count for name, count in counts if count <= cardinality_threshold
    }
    findings = [
        {
            "column_name": name,
            "dropped": name in low_cardinality,
            "distinct_values": low_cardinality.get(name),
        }
        for name in df.columns
    ]
    return _apply_pruning(
        df, findings, "column_name string, dropped boolean, distinct_values bigint"
    )


def screen_columns(
    df: DataFrame,
    max_null_pct: float = MAX_NULL_PCT,
    cardinality_threshold: int = LOW_CARDINALITY_THRESHOLD,
) -> PruningResult:
    """Drop sparse columns, then low-cardinality ones, and profile the rest, all in one scan."""
    cardinality = F.col("distinct_count") + (F.col("null_count") > 0).cast("int")
    verdict = (
        F.when(exceeds_percent("null_count", "row_count", max_null_pct), TOO_MANY_NULLS)
        .when(cardinality <= cardinality_threshold, TOO_FEW_VALUES)
        .otherwise(KEPT)
    )
    metrics = [
        F.when(verdict == KEPT, F.col(name)).alias(name) for name in PROFILE_METRICS
    ]
    findings_df = profile_columns(df).select(
        "column_name", verdict.alias("verdict"), "row_count", *metrics
    )
    findings_by_column = {
        row.column_name: row.asDict() for row in findings_df.collect()
    }
    findings = [findings_by_column[name] for name in df.columns]
    dropped = [
        finding["column_name"] for finding in findings if finding["verdict"] != KEPT
    ]
    return PruningResult(df.drop(*dropped), dropped, findings, findings_df.schema)


def _apply_pruning(
    df: DataFrame, findings: list[dict[str, Any]], schema: str
) -> PruningResult:
    dropped = [finding["column_name"] for finding in findings if finding["dropped"]]
    return PruningResult(
        df.drop(*dropped), dropped, findings, StructType.fromDDL(schema)
    )
