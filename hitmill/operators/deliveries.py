"""Deduplicate and audit shipped log lines, which may be duplicated, truncated, late or missing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.text import is_blank

DELIVERY_COLUMNS = ("line_id", "received_at", "line")
LINES_PER_BLOCK = 16_384


def get_latest_deliveries(lines: DataFrame) -> DataFrame:
    """Return the latest non-blank delivery per `line_id`, breaking ties by the greatest `line`.

    A truncated line is a prefix of the complete line, so ties resolve to the complete one.
    """
    return (
        lines.filter(~is_blank("line"))
        .groupBy("line_id")
        .agg(F.max(F.struct("received_at", "line")).alias("latest"))
        .select("line_id", "latest.*")
    )


def dedupe_deliveries(lines: DataFrame) -> DataFrame:
    """Return the latest delivery per `line_id`, even if blank, with delivery and version counts."""
    versions = lines.groupBy("line_id", "line").agg(
        F.max("received_at").alias("received_at"), F.count("*").alias("deliveries")
    )
    return (
        versions.groupBy("line_id")
        .agg(
            F.max(F.struct("received_at", "line")).alias("latest"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
        )
        .select(
            "line_id", "latest.line", "latest.received_at", "deliveries", "versions"
        )
    )


def audit_files(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Count deliveries and distinct, missing, conflicting and late line numbers per `log_file`.

    A line is late if a higher-numbered line arrived before it. Files are partitioned into blocks
    of line numbers, and each line is compared with the rest of its block and with the earliest
    arrival across all later blocks, so no task has to sort a whole file.
    """
    lines_with_block = lines.withColumn(
        "block", F.floor(F.col("line_no") / lines_per_block)
    )
    block_keys = ["log_file", "block"]
    first_arrival = F.min("received_at").alias("received_at")

    def min_following_arrival(partition_cols: list[str], order_col: str) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.min("received_at").over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    later_block_arrivals = (
        lines_with_block.groupBy(*block_keys)
        .agg(first_arrival)
        .select(
            *block_keys,
            min_following_arrival(["log_file"], "block").alias("in_later_blocks"),
        )
    )
    line_stats = (
        lines_with_block.groupBy(*block_keys, "line_no", "line")
        .agg(first_arrival, F.count("*").alias("deliveries"))
        .groupBy(*block_keys, "line_no")
        .agg(
            first_arrival,
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("texts"),
        )
        .withColumn("in_block", min_following_arrival(block_keys, "line_no"))
        .join(later_block_arrivals, block_keys)
    )
    expected_lines = F.greatest(F.max("line_no"), F.lit(0))
    is_late = F.col("received_at") > F.least("in_block", "in_later_blocks")
    return line_stats.groupBy("log_file").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("distinct_lines"),
        (expected_lines - F.count_if(F.col("line_no") >= 1)).alias("missing_lines"),
        F.count_if(F.col("texts") > 1).alias("conflicting_lines"),
        F.count_if(is_late).alias("late_lines"),
    )
