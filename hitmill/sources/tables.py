"""Readers for the named Parquet tables in a data directory."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hitmill.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, with its fixed schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `staged_requests` table, the input to most queries."""
    return read_table(spark, data_dir, "staged_requests")


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few summary records without starting Python workers."""
    rows = F.from_json(F.lit(json.dumps(records)), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def count_input_splits(df: DataFrame) -> int:
    """Return the number of input partitions in a scan, which grows with the size of its files."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame, at_least: int = 1) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise leave most of them idle.

    Useful before expensive per-row work on a few small or gzipped files. A scan with enough splits
    (and no fewer than `at_least`) is returned unchanged, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if count_input_splits(df) >= max(num_cores / 2, at_least):
        return df
    return df.repartition(max(num_cores, at_least))
