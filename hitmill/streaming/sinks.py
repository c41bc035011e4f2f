"""Exactly-once micro-batch writes to versioned tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hitmill.errors import TableConflictError
from hitmill.operators.skew import Combiner
from hitmill.sources.scratch import cached
from hitmill.sources.versioned import VersionedTable

Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sink:
    """A target table and the ID of the micro-batch to commit to it."""

    table: VersionedTable
    batch: int

    @property
    def receipt(self) -> dict[str, int]:
        """The metadata to commit with the rows to mark this batch as processed."""
        return {"stream_batch": self.batch}

    @property
    def is_done(self) -> bool:
        """Whether this batch is already committed, which can happen after a restart."""
        last_batch_id = self.table.version.notes.get("stream_batch", -1)
        if last_batch_id not in (self.batch - 1, self.batch):
            raise TableConflictError(
                f"{self.table.path} is at batch {last_batch_id}, not {self.batch}"
            )
        return last_batch_id == self.batch

    def append(self, rows: DataFrame) -> None:
        """Commit the batch by appending rows."""
        self.table.append(rows, **self.receipt)

    def merge(self, updates_df: DataFrame, reducer: Reducer, partition_by: str) -> None:
        """Commit the batch by re-aggregating the affected partitions together with its rows.

        This suits tables whose size depends only on the time range. Use `TotalsSpec` for tables
        that grow with traffic.
        """
        if not self.table.exists:
            self.table.replace(updates_df, partition_by, **self.receipt)
            return
        with cached(updates_df):
            partitions = self.table.partitions_of(updates_df)
            merged_df = reducer(self.table.read(partitions).unionByName(updates_df))
            self.table.replace_partitions(merged_df, partitions, **self.receipt)


def table_writer(
    stream_df: DataFrame,
    table_path: str,
    process_batch: Callable[[DataFrame, Sink], None],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` to commit each batch to the table exactly once.

    If the job stops between the table commit and Spark's checkpoint commit, Spark replays the
    batch and it is skipped. The checkpoint is stored in the table's folder, since neither is
    usable without the other.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        sink = Sink(VersionedTable(batch_df.sparkSession, table_path), batch_id)
        if sink.is_done:
            # Stateful operators must still process the replayed batch to update their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, sink)

    writer = stream_df.writeStream.option("checkpointLocation", f"{table_path}/stream")
    return writer.foreachBatch(process_batch_once)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, in as many batches as needed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def make_totals_reducer(keys: list[str], combiners: Mapping[str, Combiner]) -> Reducer:
    """Build a reducer that aggregates to one row per key and can be reapplied to its own output."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in combiners.items()]
    return lambda rows: rows.groupBy(*keys).agg(*agg_exprs)


def period_partition_expr(timestamp_col: str, period_hours: int = 28 * 24) -> str:
    """Return SQL that maps a timezone-naive timestamp column to its `period_hours` period index."""
    return f"floor((unix_date(date({timestamp_col})) * 24L + hour({timestamp_col})) / {period_hours})"
