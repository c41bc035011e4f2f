"""Parse raw log lines into a staging table of typed requests."""

import datetime as dt
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.errors import RequiredFieldError, require_columns
from hitmill.operators import pruning
from hitmill.operators.parsing import (
    FIELD_NAMES,
    DateFormat,
    parse_combined_requests,
    parse_exact_requests,
    parse_requests,
)
from hitmill.operators.profiling import MAX_NULL_PCT
from hitmill.operators.validation import with_rejection_reason
from hitmill.schemas import COMBINED_FIELDS, STAGED_COLUMNS
from hitmill.sources import files
from hitmill.sources.published import PublishedTable
from hitmill.sources.raw_log import read_raw_log, split_lines
from hitmill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def screen_log(
    raw_df: DataFrame,
    max_null_pct: float = MAX_NULL_PCT,
    variety_limit: int = pruning.LOW_CARDINALITY_THRESHOLD,
    record_path: str | None = None,
) -> pruning.PruningResult:
    """Screen the raw columns and log a summary, also writing it as JSON if `record_path` is set."""
    screening = pruning.screen_columns(raw_df, max_null_pct, variety_limit)
    summary = build_screening_summary(screening)
    log.info(
        "the screen dropped the fields %s",
        screening.dropped,
        extra={"details": summary},
    )
    if record_path:
        files.write_json(raw_df.sparkSession, record_path, summary)
    return screening


def build_screening_summary(screening: pruning.PruningResult) -> dict[str, Any]:
    """Return the dropped columns grouped by reason, and profile metrics for the retained columns."""
    summary: dict[str, Any] = {
        pruning.TOO_MANY_NULLS: [],
        pruning.TOO_FEW_VALUES: [],
        "profile": {},
    }
    for finding in screening.findings:
        name = finding["column_name"]
        status = finding["verdict"]
        summary["row_count"] = finding["row_count"]
        if status == pruning.KEPT:
            summary["profile"][name] = {
                key: finding[key] for key in pruning.PROFILE_METRICS
            }
        else:
            summary[status].append(name)
    return summary


def stage_log(
    spark: SparkSession,
    input_path: str,
    staging_path: str,
    *,
    max_null_pct: float = MAX_NULL_PCT,
    variety_limit: int = pruning.LOW_CARDINALITY_THRESHOLD,
    run_date: dt.date | None = None,
    strict: bool = False,
    date_form: DateFormat = DateFormat(),
    partition_by: str | None = None,
    table_format: str | None = None,
) -> DataFrame:
    """Screen and parse log files, overwrite the staging table, and return its contents.

    Nothing is written if the input is missing or screening drops a column required for parsing.
    The screening summary is stored in the commit metadata under `screen`. `date_form` sets the
    separator, position and converter for servers that use a different date format.

    Writes a `VersionedTable` by default. If `table_format` is set (e.g. parquet or orc), writes a
    `PublishedTable` that other tools can read by path, and `partition_by` must be a column.
    """
    screening = screen_log(read_raw_log(spark, input_path), max_null_pct, variety_limit)
    dropped_required = [
        f"{finding['column_name']} ({finding['verdict']})"
        for finding in screening.findings
        if finding["column_name"] in FIELD_NAMES and finding["verdict"] != pruning.KEPT
    ]
    if dropped_required:
        raise RequiredFieldError(
            f"the screen dropped required fields: {', '.join(dropped_required)}"
        )
    requests_df = parse_requests(screening.table, run_date, strict, date_form)
    if table_format is None:
        versioned_table = VersionedTable(spark, staging_path)
        versioned_table.replace(
            requests_df, partition_by, screen=build_screening_summary(screening)
        )
        staged_df = versioned_table.read()
    else:
        published_table = PublishedTable(spark, staging_path, table_format)
        published_table.replace(
            requests_df, partition_by, screen=build_screening_summary(screening)
        )
        staged_df = published_table.read(requests_df.schema)
    log.info("staged %s in %s", input_path, staging_path)
    return staged_df


def stage_with_quarantine(
    lines: DataFrame, staging_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Stage valid log lines and quarantine invalid ones with a rejection reason.

    Returns the contents of the staging and quarantine tables. The quarantine table is committed
    first, so staged rows are never visible without the corresponding rejected rows.
    """
    validated = with_rejection_reason(
        require_columns(lines, ["line_id", "log_file", "line"], "validation")
    )
    is_valid = F.col("reason").isNull()
    quarantine_table = VersionedTable(lines.sparkSession, quarantine_path)
    quarantine_table.replace(
        validated.filter(~is_valid).select("line_id", "log_file", "line", "reason")
    )
    staging_table = VersionedTable(lines.sparkSession, staging_path)
    staging_table.replace(validated.filter(is_valid).select("line_id", *STAGED_COLUMNS))
    return staging_table.read(), quarantine_table.read()


def restage_exact(lines: DataFrame, staging_path: str) -> DataFrame:
    """Overwrite the staging table and its schema, using exact sizes and UTC timestamps."""
    raw_df = split_lines(
        require_columns(lines, ["line_id", "line"], "restaging"), keep=["line_id"]
    )
    table = VersionedTable(lines.sparkSession, staging_path)
    table.replace(parse_exact_requests(raw_df))
    return table.read()


def stage_combined(
    lines: DataFrame, staging_path: str, site: str, run_date: dt.date | None = None
) -> DataFrame:
    """Parse Combined Log Format lines, overwrite the staging table, and return its contents.

    `site` is the hostname of the site that produced the log, in lowercase and without `www.`.
    """
    require_columns(lines, ["line_id", "line"], "staging")
    raw_df = split_lines(lines, keep=["line_id"], fields=COMBINED_FIELDS)
    table = VersionedTable(lines.sparkSession, staging_path)
    table.replace(parse_combined_requests(raw_df, site, run_date))
    return table.read()
