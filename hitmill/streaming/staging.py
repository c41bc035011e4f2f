"""Streaming ingestion of log lines into the staging table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hitmill.jobs.merging import upsert
from hitmill.operators.deliveries import DELIVERY_COLUMNS
from hitmill.operators.parsing import parse_requests
from hitmill.sources.raw_log import stream_raw_log
from hitmill.streaming.sinks import Sink, table_writer


def stage_arriving_files(
    spark: SparkSession,
    input_path: str,
    staging_path: str,
    run_date: dt.date | None = None,
    files_per_batch: int = 1_000,
) -> DataStreamWriter:
    """Parse each new file in `input_path` and append it to the staging table exactly once."""
    requests = parse_requests(
        stream_raw_log(spark, input_path, files_per_batch), run_date
    )
    return table_writer(
        requests, staging_path, lambda batch_df, sink: sink.append(batch_df)
    )


def upsert_lines(
    lines: DataFrame, staging_path: str, run_date: dt.date | None = None
) -> DataStreamWriter:
    """Upsert the latest delivery of each `line_id`, regardless of processing order.

    The table stores `received_at` and `line` alongside the staged columns, since they determine
    whether a delivery in a later batch replaces the existing row.
    """

    def process_batch(batch_df: DataFrame, sink: Sink) -> None:
        upsert(sink.table, batch_df, run_date, keep_deliveries=True, **sink.receipt)

    return table_writer(lines.select(*DELIVERY_COLUMNS), staging_path, process_batch)
