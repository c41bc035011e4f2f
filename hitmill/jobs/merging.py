"""Upsert shipped log lines by line ID, so a replayed line repairs a truncated row."""

import datetime as dt
import re
from typing import Any

from pyspark.sql import DataFrame

from hitmill.errors import TableConflictError, require_columns
from hitmill.functions.text import is_blank
from hitmill.operators.deliveries import DELIVERY_COLUMNS, get_latest_deliveries
from hitmill.operators.parsing import parse_requests
from hitmill.schemas import STAGED_COLUMNS
from hitmill.sources.lookup import rows_near
from hitmill.sources.raw_log import split_lines
from hitmill.sources.scratch import lookup_table
from hitmill.sources.versioned import VersionedTable, collect_partition_names

# IDs increase over time, so a batch touches few range partitions, each spanning ~4 million IDs.
# If IDs are sparse, create the table with a larger shift to keep the partition count low.
BY_LINE_ID = "shiftright(line_id, 22)"


def merge_lines(
    lines: DataFrame, staging_path: str, run_date: dt.date | None = None
) -> DataFrame:
    """Upsert each ID's latest non-blank delivery, replacing all its rows, and return the table."""
    table = VersionedTable(lines.sparkSession, staging_path)
    upsert(table, lines, run_date)
    return table.read()


def upsert(
    table: VersionedTable,
    lines: DataFrame,
    run_date: dt.date | None = None,
    *,
    keep_deliveries: bool = False,
    **notes: Any,
) -> None:
    """Parse and upsert the latest delivery of each line, with `notes` as commit metadata.

    Existing rows are matched on `line_id` only, and only partitions containing a match are
    rewritten. All other lines are appended.

    With `keep_deliveries`, the table also stores `received_at` and `line`. Existing and incoming
    deliveries are then deduplicated together, so late-arriving data cannot overwrite a newer row.
    """
    passthrough_columns = DELIVERY_COLUMNS if keep_deliveries else ["line_id"]

    def parse_latest(deliveries_df: DataFrame) -> DataFrame:
        return parse_requests(
            split_lines(get_latest_deliveries(deliveries_df), passthrough_columns),
            run_date,
        )

    lines = (
        require_columns(lines, DELIVERY_COLUMNS, "a merge")
        .select(*DELIVERY_COLUMNS)
        .filter(~is_blank("line"))
    )
    if not table.exists:
        table.replace(parse_latest(lines), BY_LINE_ID, **notes)
        return
    expected_columns = [*passthrough_columns, *STAGED_COLUMNS]
    if (
        require_columns(table.read(()), expected_columns, "a merge").columns
        != expected_columns
    ):
        raise TableConflictError(
            f"{table.path} must have just the columns {', '.join(expected_columns)}"
        )
    matched_ids_df = _find_existing_ids(table, lines)
    partitions = collect_partition_names(matched_ids_df)
    existing_df = table.read(partitions)
    if keep_deliveries:
        lines = lines.unionByName(
            existing_df.join(matched_ids_df, "line_id", "left_semi").select(
                *DELIVERY_COLUMNS
            )
        )
    unchanged_df = existing_df.join(matched_ids_df, "line_id", "left_anti")
    table.replace_partitions(
        parse_latest(lines), partitions, carried_over=unchanged_df, **notes
    )


def _find_existing_ids(table: VersionedTable, lines: DataFrame) -> DataFrame:
    """Return the incoming line IDs that already exist in the table, with their partition keys."""
    ids_df = lookup_table(lines.select("line_id").distinct())
    # Partition pruning requires partitioning by ID; otherwise an ID can be in any partition.
    if re.fullmatch(r"shiftright\(line_id, \d+\)", table.version.partition_by or ""):
        candidates_df = rows_near(
            table, ids_df.select("line_id", table.partition_key), "line_id"
        )
    else:
        candidates_df = table.read()
    matched_df = candidates_df.join(ids_df, "line_id", "left_semi")
    return lookup_table(matched_df.select("line_id", table.partition_key).distinct())
