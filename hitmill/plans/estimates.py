"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import sketches
from hitmill.sources.scratch import scratch_path
from hitmill.sources.tables import read_requests, read_table
from hitmill.sources.versioned import VersionedTable


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct clients by day, week, month and overall."""
    sketch_table = VersionedTable(spark, scratch_path(spark, "client-sketches"))
    sketch_table.replace(sketches.daily_client_sketches(read_requests(spark, data_dir)))
    return sketches.estimate_clients_by_period(sketch_table.read())


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the proxy log, using approximate distinct counts and medians to reduce cost."""
    return sketches.estimate_profile(read_table(spark, data_dir, "proxy_records"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter clients and routes at a 0.5% traffic threshold, in bounded memory."""
    return sketches.heavy_hitters(
        read_requests(spark, data_dir), ["client_ip", "route"]
    )


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of response size."""
    return sketches.daily_size_quantiles(read_requests(spark, data_dir))
