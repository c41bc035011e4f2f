"""Incremental updates to the traffic report from a stream of staged requests.

Spark's state store keeps an exact running total per client, route and weekday, plus response size
aggregates, and emits only those a batch updated. Counts never decrease, so the new top-k entries
come from the previous top-k and the updated totals: batch cost does not grow with the stream's
age. Use the RocksDB state store when the state outgrows the executors' heap.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hitmill.functions import http
from hitmill.jobs.report import write_report
from hitmill.operators import metrics
from hitmill.operators.metrics import BYTE_METRICS, CLIENT_COUNT, RANKINGS
from hitmill.operators.ranking import top_k
from hitmill.schemas import REPORT_SCHEMA
from hitmill.sources.tables import from_records
from hitmill.streaming.sinks import Sink, table_writer

_SIZES = "sizes"
_EMPTY_REPORT = [
    {"metric": CLIENT_COUNT, "value": 0},
    *({"metric": name} for name in BYTE_METRICS),
]


def maintain_report(
    requests: DataFrame, table_path: str, report_path: str
) -> DataStreamWriter:
    """Overwrite the JSON report after each batch, and store it in long format at `table_path`."""

    def process_batch(updates_df: DataFrame, sink: Sink) -> None:
        spark, table = updates_df.sparkSession, sink.table
        previous_df = (
            table.read()
            if table.exists
            else from_records(spark, _EMPTY_REPORT, REPORT_SCHEMA)
        )
        rows = _merge_report_updates(previous_df, updates_df).collect()
        # Write the JSON first: if the job stops before the commit, the replayed batch rewrites it.
        write_report(spark, rows, report_path)
        table.replace(
            from_records(spark, [row.asDict() for row in rows], REPORT_SCHEMA),
            **sink.receipt,
        )

    return table_writer(
        _report_updates(_running_totals(requests)), table_path, process_batch
    ).outputMode("update")


def _running_totals(requests: DataFrame) -> DataFrame:
    """Aggregate running totals per (metric, key); `is_new` marks keys first seen in this batch."""
    null = F.lit(None)
    is_bad_request = http.has_status("http_status", metrics.BAD_REQUEST)
    stacked_metrics = F.stack(
        F.lit(4),
        *(F.lit(metrics.TOP_CLIENTS.metric), "client_ip", null),
        *(F.lit(metrics.TOP_ENDPOINTS.metric), "route", null),
        *(F.when(is_bad_request, metrics.WORST_WEEKDAY.metric), "weekday", null),
        *(F.lit(_SIZES), null, "response_bytes"),
    ).alias("metric", "key", "response_bytes")
    return (
        requests.select(
            stacked_metrics, _batch_token(requests.sparkSession).alias("batch")
        )
        .filter(F.col("metric").isNotNull())
        .groupBy("metric", "key")
        .agg(
            F.count("key").alias("requests"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            *metrics.byte_aggregates(),
        )
    )


def _batch_token(spark: SparkSession) -> Column:
    """Return a random token shared by all rows of a batch, independent of the system clock.

    The scalar subquery runs once per batch. Spark's built-in random functions would reuse their
    seed in it.
    """
    random_uuid = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    return spark.range(1, numPartitions=1).select(F.xxhash64(random_uuid)).scalar()


def _report_updates(totals_df: DataFrame) -> DataFrame:
    """Build report entries (metric, key, new_value). Each new client adds 1 to the client count."""
    metric, null_key = F.col("metric"), F.lit(None)
    count_entry = _report_entry(metric, F.col("key"), F.col("requests"))
    new_client_entry = _report_entry(F.lit(CLIENT_COUNT), null_key, F.lit(1))
    size_entries = [
        _report_entry(F.lit(name), null_key, F.col(name)) for name in BYTE_METRICS
    ]
    entries = (
        F.when(metric == _SIZES, F.array(*size_entries))
        .when(
            (metric == metrics.TOP_CLIENTS.metric) & F.col("is_new"),
            F.array(count_entry, new_client_entry),
        )
        .otherwise(F.array(count_entry))
    )
    return totals_df.select(F.inline(entries))


def _report_entry(metric: Column, key: Column, value: Column) -> Column:
    return F.struct(metric, key, value).cast(
        "struct<metric string, key string, new_value double>"
    )


def _merge_report_updates(previous_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge a batch's updates into the previous report, returning at most 22 rows."""
    metric = F.col("metric")
    summed_value = F.sum(F.coalesce("new_value", "value"))
    latest_value = F.coalesce(F.max("new_value"), F.max("value"))
    merged_df = (
        previous_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy("metric", "key")
        .agg(
            F.when(metric == CLIENT_COUNT, summed_value)
            .otherwise(latest_value)
            .alias("value")
        )
    )
    max_k = max(ranking.size for ranking in RANKINGS)
    rank_limit = F.coalesce(
        *[F.when(metric == name, size) for name, _, size in RANKINGS], F.lit(1)
    )
    return top_k(merged_df, max_k, "value", "key", per=["metric"]).filter(
        F.col("rank") <= rank_limit
    )
