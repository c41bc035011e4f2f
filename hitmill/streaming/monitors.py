"""Streaming log monitors for status codes, request rates, field quality and new clients."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hitmill.functions import dates, http
from hitmill.functions.ratios import exceeds_percent
from hitmill.operators.metrics import bytes_sum
from hitmill.operators.profiling import MAX_NULL_PCT
from hitmill.operators.selection import known, filter_valid_timestamps
from hitmill.schemas import RAW_FIELDS
from hitmill.sources.raw_log import split_lines
from hitmill.sources.scratch import lookup_table
from hitmill.sources.versioned import VersionedTable
from hitmill.streaming.sinks import (
    Sink,
    period_partition_expr,
    table_writer,
    make_totals_reducer,
)
from hitmill.streaming.totals import TotalsSpec

CLIENT_PARTITION_EXPR = "pmod(xxhash64(client_ip), 32)"


def status_windows(
    requests: DataFrame, table_path: str, length: int = 600, slide: int = 300
) -> DataStreamWriter:
    """Sum requests and bytes per status class in `length`-second windows every `slide` seconds."""
    window = F.window(dates.wall_clock("slot"), f"{length} seconds", f"{slide} seconds")
    reducer = make_totals_reducer(
        ["window_start", "status_class"], {"requests": F.sum, "bytes_sum": F.sum}
    )

    def process_batch(batch_df: DataFrame, sink: Sink) -> None:
        bucket_totals = batch_df.groupBy("slot", "status_class").agg(
            F.count("*").alias("requests"), bytes_sum()
        )
        window_totals = reducer(
            bucket_totals.withColumn("window_start", window["start"])
        )
        sink.merge(window_totals, reducer, period_partition_expr("window_start"))

    # No window boundary falls inside a bucket, so rows can be pre-aggregated before windowing.
    time_bucket = dates.time_bucket_start("moment", math.gcd(length, slide)).alias(
        "slot"
    )
    status_class = http.status_class("http_status").alias("status_class")
    classified_df = filter_valid_timestamps(requests).select(
        time_bucket, status_class, "response_bytes"
    )
    return table_writer(classified_df, table_path, process_batch)


def field_quality(
    lines: DataFrame, table_path: str, max_null_pct: float = MAX_NULL_PCT
) -> DataStreamWriter:
    """Count nulls per raw field and arrival hour, flagging fields the null check would drop."""
    reducer = make_totals_reducer(
        ["hour_start", "column_name"], {"row_count": F.sum, "null_count": F.sum}
    )
    too_many_nulls = exceeds_percent("null_count", "row_count", max_null_pct)
    null_counts = [F.count_if(F.isnull(field)).alias(field) for field in RAW_FIELDS]

    def flag_null_rate(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn("too_many_nulls", too_many_nulls)

    def process_batch(batch_df: DataFrame, sink: Sink) -> None:
        counts_df = (
            batch_df.groupBy("hour_start")
            .agg(F.count("*").alias("row_count"), *null_counts)
            .unpivot(
                ["hour_start", "row_count"],
                list(RAW_FIELDS),
                "column_name",
                "null_count",
            )
            .select("hour_start", "column_name", "row_count", "null_count")
        )
        sink.merge(
            flag_null_rate(counts_df),
            lambda df: flag_null_rate(reducer(df)),
            period_partition_expr("hour_start"),
        )

    hour_start = dates.wall_clock(
        dates.time_bucket_start(dates.to_epoch_seconds("received_at"), dates.HOUR)
    )
    fields_df = split_lines(
        lines.withColumn("hour_start", hour_start), keep=["hour_start"]
    )
    return table_writer(fields_df, table_path, process_batch)


def rate_alerts(
    requests: DataFrame, table_path: str, limit: int = 30, period_hours: int = 24
) -> DataStreamWriter:
    """Emit an alert with the count for each client and clock minute with at least `limit` requests.

    Late data can push any minute over the limit, so all per-minute counts are kept in a second
    table, `counts`, inside the alert table's folder and partitioned into periods of
    `period_hours`. Each batch appends its own counts and looks up totals for those keys only.
    """
    keys = ["minute_start", "client_ip"]
    counts_spec = TotalsSpec(
        keys, {"requests": "sum"}, period_partition_expr("minute_start", period_hours)
    )
    alerts_spec = TotalsSpec(keys, {"requests": "max"})

    def process_batch(batch_df: DataFrame, sink: Sink) -> None:
        counts_sink = Sink(
            VersionedTable(batch_df.sparkSession, f"{table_path}/counts"), sink.batch
        )
        batch_counts = lookup_table(counts_spec.fold(batch_df))
        if not counts_sink.is_done:
            counts_spec.add(counts_sink.table, batch_counts, **counts_sink.receipt)
        alerts_df = counts_spec.look_up(counts_sink.table, batch_counts).filter(
            F.col("requests") >= limit
        )
        alerts_spec.add(sink.table, alerts_df, **sink.receipt)

    minute_start = dates.wall_clock(
        dates.time_bucket_start("moment", dates.MINUTE)
    ).alias("minute_start")
    events_df = filter_valid_timestamps(requests, "client_ip").select(
        "client_ip", minute_start, F.lit(1).alias("requests")
    )
    return table_writer(events_df, table_path, process_batch)


def new_clients(
    lines: DataFrame, history: DataFrame, table_path: str
) -> DataStreamWriter:
    """Track clients absent from `history`, with their first arrival time and line count.

    On the stream's first start, historical clients are stored in hash buckets inside the table's
    folder. Each batch looks up its clients in their buckets and appends a row per new client.
    """
    history_spec = TotalsSpec(["client_ip"], {"requests": "sum"}, CLIENT_PARTITION_EXPR)
    new_clients_spec = TotalsSpec(
        ["client_ip"], {"first_received_at": "min", "requests": "sum"}
    )
    history_table = VersionedTable(history.sparkSession, f"{table_path}/history")
    if not history_table.exists:
        history_spec.add(
            history_table,
            history.groupBy("client_ip").agg(F.count("*").alias("requests")),
        )

    def process_batch(batch_df: DataFrame, sink: Sink) -> None:
        clients_df = lookup_table(new_clients_spec.fold(batch_df))
        new_clients_df = clients_df.join(
            history_spec.look_up(history_table, clients_df), "client_ip", "left_anti"
        )
        new_clients_spec.add(sink.table, new_clients_df, **sink.receipt)

    events_df = split_lines(lines, keep=["received_at"]).selectExpr(
        "c0 AS client_ip", "received_at AS first_received_at", "1 AS requests"
    )
    return table_writer(known(events_df, "client_ip"), table_path, process_batch)
