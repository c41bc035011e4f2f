"""Streaming sessionization of client requests, allowing arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hitmill.functions import dates
from hitmill.operators.selection import filter_valid_timestamps
from hitmill.operators.sessions import (
    SESSION_GAP_SECONDS,
    slot,
    span_bounds,
    with_session,
)
from hitmill.sources.lookup import rows_near
from hitmill.sources.scratch import lookup_table, materialize
from hitmill.sources.versioned import NULL_PARTITION, PARTITION_KEY, VersionedTable
from hitmill.streaming.sinks import Sink, period_partition_expr, table_writer
from hitmill.streaming.totals import TotalsSpec


def maintain_sessions(
    requests: DataFrame,
    table_path: str,
    max_pause: int = SESSION_GAP_SECONDS,
    period_hours: int = 24,
) -> DataStreamWriter:
    """Maintain one row per session, including open ones. Late requests extend or merge sessions.

    Each batch writes only the sessions it changes, and retracts the ones they supersede.
    The table is partitioned by session end into periods of `period_hours`. The few sessions
    that span more than two periods go to a separate partition, so the lookup for a late request
    never has to scan beyond its own period and the next.
    """
    start_period, end_period = (
        period_partition_expr(column, period_hours)
        for column in ("session_start", "session_end")
    )
    sessions_spec = TotalsSpec(
        keys=["client_ip", "session_start", "session_end"],
        figures={"requests": "sum"},
        layout=f"if({end_period} - {start_period} <= 1, {end_period}, NULL)",
        vanishes_with="requests",
    )

    def process_batch(batch_df: DataFrame, sink: Sink) -> None:
        spans = batch_df.groupBy("client_ip", slot(max_pause)).agg(
            *span_bounds(), F.count("*").alias("requests")
        )
        incoming_df = _merge_spans(spans, max_pause)
        if not sink.table.exists:
            sessions_spec.add(
                sink.table, incoming_df, period_hours=period_hours, **sink.receipt
            )
            return
        incoming_df = lookup_table(incoming_df)
        existing_df = materialize(
            sessions_spec.fold(
                _read_candidate_sessions(sink.table, incoming_df, max_pause)
            )
        )
        merged_df = _merge_spans(
            _to_spans(existing_df.unionByName(incoming_df)), max_pause
        )
        retractions_df = existing_df.withColumn("requests", -F.col("requests"))
        sessions_spec.add(
            sink.table,
            sessions_spec.fold(merged_df.unionByName(retractions_df)),
            **sink.receipt,
        )

    events_df = filter_valid_timestamps(requests, "client_ip").select(
        "client_ip", "moment"
    )
    return table_writer(events_df, table_path, process_batch)


def _to_spans(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            "first": dates.to_epoch_seconds("session_start"),
            "last": dates.to_epoch_seconds("session_end"),
        }
    )


def _merge_spans(spans: DataFrame, max_pause: int) -> DataFrame:
    return (
        with_session(spans, max_pause)
        .groupBy("client_ip", "session")
        .agg(
            dates.wall_clock("session").alias("session_start"),
            dates.wall_clock(F.max("last")).alias("session_end"),
            F.sum("requests").alias("requests"),
        )
        .drop("session")
    )


def _read_candidate_sessions(
    table: VersionedTable, incoming_df: DataFrame, max_pause: int
) -> DataFrame:
    """Read the incoming clients' rows from every partition that may hold a mergeable session."""
    period_seconds = table.version.notes["period_hours"] * dates.HOUR
    first_period = F.floor((F.col("first") - max_pause) / period_seconds)
    last_period = F.floor((F.col("last") + max_pause) / period_seconds) + 1
    periods = F.sequence(first_period, last_period)
    end_bounds = F.array(
        *map(
            dates.wall_clock,
            (F.col("first") - max_pause, (last_period + 1) * period_seconds),
        )
    )
    lookup_keys = (
        _to_spans(incoming_df)
        .withColumn(PARTITION_KEY, F.explode(periods))
        .withColumn("session_end", F.explode(end_bounds))
    )
    short_sessions = rows_near(table, lookup_keys, "session_end", "client_ip")
    return short_sessions.union(table.read({NULL_PARTITION})).join(
        incoming_df, "client_ip", "left_semi"
    )
