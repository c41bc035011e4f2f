"""Utilities for data skew caused by hot keys, such as a gateway IP or the home page.

Plain aggregations do not need these, because Spark partially aggregates before the shuffle. Windows
and joins do: without salting, they send every row for a key to a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.text import ColumnOrName

# A key with more rows than this is a hot key and is distributed across several tasks.
HOT_KEY_ROWS = 100_000
NUM_SALTS = 1_024

Combiner = Callable[[ColumnOrName], Column]


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[Combiner, ColumnOrName]],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window over non-null `keys`, but salted.

    `aggregations` maps each output column to `F.sum`, `F.min` or `F.max` and its input. Each group
    is split into at most `NUM_SALTS` buckets by hashing `salt_by`, so the window processes only one
    partial aggregate per bucket. `df` is read twice, so materialize it first if it is expensive
    to compute.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(group_aggs, [*keys, "salt"]).select(*df.columns, *aggregations)
