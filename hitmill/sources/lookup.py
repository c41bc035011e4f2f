"""Key lookups on large tables using partition pruning and predicate pushdown."""

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.sources.versioned import NULL_PARTITION, PARTITION_KEY, VersionedTable

_MAX_FILTER_RANGES = 16


def rows_near(table: VersionedTable, keys_df: DataFrame, *columns: str) -> DataFrame:
    """Return a superset of the table's rows that match `keys_df` on `partition_key` and `columns`.

    Only matching partitions are read. Per-partition min/max ranges are pushed down to the Parquet
    reader, which skips row groups and pages outside them. Lookup values must not be null.
    """
    partition_name = F.col(PARTITION_KEY).cast("string")
    min_max_exprs = [F.array(F.min(column), F.max(column)) for column in columns]
    partitions = keys_df.groupBy(partition_name).agg(*min_max_exprs).collect()
    bounds = sorted(column_bounds for _, *column_bounds in partitions)

    def build_range_filter(group_bounds: list[list]) -> Column:
        conditions = []
        for column, ranges in zip(columns, zip(*group_bounds)):
            min_max = min(low for low, _ in ranges), max(high for _, high in ranges)
            data_type = keys_df.schema[column].dataType
            conditions.append(
                F.col(column).between(
                    *[F.lit(str(bound)).cast(data_type) for bound in min_max]
                )
            )
        return reduce(and_, conditions)

    step = math.ceil(len(bounds) / _MAX_FILTER_RANGES) or 1
    filters = [
        build_range_filter(bounds[i : i + step]) for i in range(0, len(bounds), step)
    ]
    df = table.read(
        {partition_name or NULL_PARTITION for partition_name, *_ in partitions}
    )
    return df.filter(reduce(or_, filters, F.lit(False)))
