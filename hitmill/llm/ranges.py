"""Global ranks and prefix sums for any sort order, without an unpartitioned window."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.llm.batches import get_shuffle_partitions

# Use several ranges per shuffle partition to reduce task skew. Boundaries come from sampled keys.
RANGES_PER_PARTITION = 4
MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class Ranges:
    """Sort key ranges of similar row count, with the cumulative row count and size before each.

    The boundaries are literals in the query plan, so a retried task sees the same ranges. They
    only affect partitioning, never results. A skewed value can span several ranges as long as
    later fields of the key distinguish its rows.
    """

    borders: Column
    rows_before: list[int]
    size_before: list[int]

    @classmethod
    def measure(cls, df: DataFrame, key: Column, size: Column) -> "Ranges":
        """Sample boundaries for a struct `key`, then count rows and sum `size` per range."""
        num_partitions = get_shuffle_partitions(df)
        sample_size = (
            min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES) * _SAMPLES_PER_RANGE
        )
        sample_df = df.sample(
            sample_size / max(df.count(), sample_size), seed=0
        ).select(key.alias("key"))
        boundary_keys = F.filter(
            F.sort_array(F.collect_list("key")),
            lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0,
        )
        boundaries_json, num_boundaries = sample_df.agg(
            F.to_json(boundary_keys), F.size(boundary_keys)
        ).first()
        boundaries = F.sort_array(
            F.from_json(F.lit(boundaries_json), f"array<{sample_df.dtypes[0][1]}>")
        )

        counts = [0] * (num_boundaries + 1)
        sizes = [0] * (num_boundaries + 1)
        assigned_df = df.select(
            search_sorted(boundaries, num_boundaries, key).alias("range"),
            size.alias("size"),
        )
        for i, row_count, range_size in (
            assigned_df.groupBy("range").agg(F.count("*"), F.sum("size")).collect()
        ):
            counts[i], sizes[i] = row_count, range_size
        return cls(boundaries, [0, *accumulate(counts)], [0, *accumulate(sizes)])

    @property
    def total_size(self) -> int:
        """The total size of all rows."""
        return self.size_before[-1]

    def range_of(self, key: Column) -> Column:
        """Return a row's range id. Store it in a column to pass to `rank` and `offset`.

        Both then share one shuffle, which excludes columns that are only needed for the key.
        """
        return search_sorted(self.borders, len(self.rows_before) - 2, key)

    def rank(self, range_id: Column, key: Column) -> Column:
        """Return a row's zero-based global rank, given its range id."""
        return (
            array_literal(self.rows_before)[range_id]
            + F.row_number().over(_cumulative_window(range_id, key))
            - 1
        )

    def offset(self, range_id: Column, key: Column, size: Column) -> Column:
        """Return the total size of all preceding rows (the exclusive global prefix sum)."""
        return (
            array_literal(self.size_before)[range_id]
            + F.sum(size).over(_cumulative_window(range_id, key))
            - size
        )


def sort_key(*fields: str | Column) -> Column:
    """Build a struct that sorts rows by the given fields, ascending with nulls first."""
    columns = [F.col(field) if isinstance(field, str) else field for field in fields]
    return F.struct(*[column.alias(f"k{i}") for i, column in enumerate(columns)])


def array_literal(values: Sequence[Any], element_type: str = "long") -> Column:
    """Build an array literal that is a single expression in the plan, regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def search_sorted(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in a sorted array of the given length, by binary search."""
    steps = array_literal(
        [2**bit for bit in reversed(range(length.bit_length()))], "int"
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide as integers, avoiding the precision loss of floating-point division."""
    return F.call_function("div", dividend, F.lit(divisor))


def _cumulative_window(range_id: Column, key: Column) -> WindowSpec:
    window = Window.partitionBy(range_id).orderBy(key)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
