"""Checkpoint, materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hitmill.errors import HitmillError

# Measured on JSON-serialized rows, which approximates their in-memory size.
MAX_BROADCAST_BYTES = 16 * 2**20


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below the shared folder that `spark.checkpoint.dir` names."""
    return f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    _get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    Unlike a checkpoint, the result has accurate size statistics. Spark broadcasts it in a join if
    it is under the session's threshold, and otherwise shuffles it and can split skewed partitions.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_counted(
    frame: DataFrame, flag: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize `frame` and, in the same pass, count all rows or those where `flag` is true."""
    return _materialize_with_metric(frame, F.count_if(flag) if flag else F.count("*"))


def lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it only if it is small enough.

    Above `MAX_BROADCAST_BYTES`, a sort-merge join is used and Spark splits skewed partitions.
    """
    size_expr = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    lookup_df, size_bytes = _materialize_with_metric(frame, size_expr)
    return lookup_df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a `with` block and unpersist it on exit, unless already cached.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        materialize(frame.observe(observation, metric.alias("size"))),
        observation.get["size"],
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise HitmillError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hitmill-"))
    return sc.getCheckpointDir()
