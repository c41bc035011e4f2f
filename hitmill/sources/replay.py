"""Replay stored rows as log files or as a stream to backfill downstream jobs."""

import math

from pyspark.sql import DataFrame

from hitmill.sources.scratch import scratch_path
from hitmill.sources.tables import ensure_parallelism

DEFAULT_NUM_BATCHES = 3


def write_log_files(lines: DataFrame) -> str:
    """Write the `line` column to text files in a scratch directory and return its path."""
    log_dir = scratch_path(lines.sparkSession, "log-files")
    lines.select("line").write.text(log_dir)
    return log_dir


def replay_as_stream(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay `df` as a stream of about `num_batches` micro-batches, with no ordering guarantee."""
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    ensure_parallelism(df, num_batches).write.parquet(replay_dir)
    max_files = files_per_batch(
        spark.read.schema(df.schema).parquet(replay_dir), num_batches
    )
    return spark.readStream.load(
        replay_dir, "parquet", df.schema, maxFilesPerTrigger=max_files
    )


def files_per_batch(df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES) -> int:
    """Return the `maxFilesPerTrigger` needed to read the files of `df` within `num_batches`."""
    return max(1, math.ceil(len(df.inputFiles()) / num_batches))
