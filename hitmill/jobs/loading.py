"""Incremental loading of log files into the staged table, exactly once per file across reruns."""

import datetime as dt
import logging
import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.errors import TableConflictError
from hitmill.operators.metrics import bytes_sum
from hitmill.operators.parsing import parse_requests
from hitmill.sources.files import escape_glob
from hitmill.sources.raw_log import list_files, read_lines, split_lines
from hitmill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 10_000


def load_unseen_files(
    spark: SparkSession,
    input_path: str,
    staging_path: str,
    *,
    run_date: dt.date | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> int:
    """Append new log files under `input_path` and return the number of files loaded.

    New files are first registered in numbered batches in a ledger inside the table directory. Each
    batch is then appended in a single commit that also records its batch ID. After an interruption,
    the next run resumes from the first uncommitted batch. Files are tracked by path, so each must
    be fully written by the time it appears.
    """
    ledger = _open_ledger(spark, staging_path)
    staged_table = VersionedTable(spark, staging_path)
    if staged_table.exists and not 0 < _get_last_batch_id(
        staged_table
    ) <= _get_last_batch_id(ledger):
        raise TableConflictError(
            f"{staging_path} has no record of the files that it came from"
        )
    _register_new_files(ledger, input_path, files_per_commit)

    file_count = 0
    for batch_id in range(
        _get_last_batch_id(staged_table) + 1, _get_last_batch_id(ledger) + 1
    ):
        batch_files = (
            ledger.read()
            .filter(F.col("file_batch") == batch_id)
            .select("source_file")
            .collect()
        )
        lines_df = read_lines(
            spark, [escape_glob(unquote(path)) for (path,) in batch_files]
        )
        raw_df = split_lines(lines_df, keep=["source_file"])
        staged_table.append(parse_requests(raw_df, run_date), file_batch=batch_id)
        file_count += len(batch_files)
    log.info("loaded %d files from %s", file_count, input_path)
    return file_count


def describe_loads(spark: SparkSession, staging_path: str) -> DataFrame:
    """Return the registering run, staged row count and total bytes per ledger `source_file`."""
    ledger_df = (
        _open_ledger(spark, staging_path).read().select("source_file", "loaded_in")
    )
    staged_table = VersionedTable(spark, staging_path)
    if not staged_table.exists:
        empty_stats = {
            "staged_rows": F.lit(0).cast("long"),
            "bytes_sum": F.lit(None).cast("double"),
        }
        return ledger_df.withColumns(empty_stats)
    stats_df = (
        staged_table.read()
        .groupBy("source_file")
        .agg(F.count("*").alias("staged_rows"), bytes_sum())
    )
    return ledger_df.join(stats_df, "source_file", "left").fillna({"staged_rows": 0})


def _open_ledger(spark: SparkSession, staging_path: str) -> VersionedTable:
    return VersionedTable(spark, f"{staging_path}/ledger")


def _get_last_batch_id(table: VersionedTable) -> int:
    return table.version.notes.get("file_batch", 0)


def _register_new_files(
    ledger: VersionedTable, input_path: str, files_per_commit: int
) -> None:
    new_files_df = list_files(ledger.spark, input_path)
    if ledger.exists:
        new_files_df = new_files_df.join(ledger.read(), "source_file", "left_anti")

    run_id = ledger.version.notes.get("run", 0) + 1
    last_batch_id = _get_last_batch_id(ledger)
    batch_count = math.ceil(new_files_df.count() / files_per_commit)
    if ledger.exists and not batch_count:
        ledger.annotate(run=run_id)
        return
    batch_id = (
        last_batch_id + 1 + F.pmod(F.hash("source_file"), F.lit(max(batch_count, 1)))
    )
    entries_df = new_files_df.withColumns(
        {"loaded_in": F.lit(run_id), "file_batch": batch_id}
    )
    ledger.append(entries_df, run=run_id, file_batch=last_batch_id + batch_count)
