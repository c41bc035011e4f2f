"""Helpers for running vectorised code over a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Small enough for the arrays built from one slice to fit in the CPU cache.
SLICE_BYTES = 2**19

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]]
Model = TypeVar("Model")


class BroadcastModel(Generic[Model]):
    """A model of bounded size, broadcast together with its class definitions."""

    def __init__(self, spark: SparkSession, model: Model):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self) -> Model:
        """Deserialise a copy of the model. Call once per task."""
        return cloudpickle.loads(self._broadcast.value)

    def release(self) -> None:
        """Unpersist the broadcast on the executors. It is sent again if a task needs it."""
        self._broadcast.unpersist()


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select `doc_id`, `text` cleaned by `sanitize_text`, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text(), *extra_columns
    )


def map_batches(df: DataFrame, task: BatchTask, schema: str) -> DataFrame:
    """Apply `task` to each partition. It must yield sequences of columns, as lists or arrays."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def block_size(df: DataFrame, total: int, max_size: int) -> int:
    """Return a block size, capped at `max_size`, that spreads `total` across the shuffle partitions."""
    return max(min(total // get_shuffle_partitions(df), max_size), max_size // 32, 1)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `size` bytes of `text`. Individual texts are never split."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], size):
            yield batch.slice(start, end - start)


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices that split `texts` into slices of about `size` bytes."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // size
    )
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )
