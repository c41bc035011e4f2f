"""Command-line interface with one subcommand per job.

Master, memory and all other Spark settings come from `spark-submit`, `spark-defaults.conf` or
`--conf`.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hitmill.errors import HitmillError, reporting_missing
from hitmill.functions.dates import parse_log_or_iso_date
from hitmill.jobs import loading, maintenance, merging, report, retention, staging
from hitmill.logs import json_log
from hitmill.operators.parsing import DateFormat
from hitmill.operators.profiling import MAX_NULL_PCT, profile_columns
from hitmill.operators.pruning import LOW_CARDINALITY_THRESHOLD
from hitmill.plans.catalog import discover_queries
from hitmill.session import get_or_create_session
from hitmill.sources import files
from hitmill.sources.database import DatabaseTable
from hitmill.sources.published import PublishedTable
from hitmill.sources.raw_log import read_raw_log
from hitmill.sources.versioned import VersionedTable
from hitmill.streaming.sinks import run_available_now
from hitmill.streaming.staging import stage_arriving_files
from hitmill.streaming.totals import read_current

log = logging.getLogger(__name__)

Options = argparse.Namespace

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "logs": {"help": "raw log files, plain or compressed"},
    "lines": {
        "help": "Parquet table of shipped lines, with line_id, log_file, received_at, line"
    },
    "table": {"help": "folder of the staged table"},
    "quarantine": {"help": "folder of the table of rejected lines"},
    "report": {"help": "path of the JSON report"},
    "name": {"help": "a name that the command `queries` lists"},
    "data_dir": {"help": "folder of the Parquet tables that the query reads"},
    "url": {"help": "JDBC URL of the database"},
    "target": {"help": "name of the database table to replace"},
    "site": {"help": "the logged site's own host, in lower case and without www."},
    "expire_before": {"type": dt.date.fromisoformat, "help": "first date to keep"},
    "mask_before": {
        "type": dt.date.fromisoformat,
        "help": "first date to keep full addresses of",
    },
    "--max-null-pct": {
        "type": float,
        "default": MAX_NULL_PCT,
        "help": "drop fields with a higher percentage of nulls (default: %(default)s)",
    },
    "--variety-limit": {
        "type": int,
        "default": LOW_CARDINALITY_THRESHOLD,
        "help": "drop fields with at most this many values (default: %(default)s)",
    },
    "--run-date": {
        "type": dt.date.fromisoformat,
        "help": "date for lines that have none (default: today)",
    },
    "--strict": {"action": "store_true", "help": "stop on a malformed date"},
    "--iso-dates": {
        "action": "store_true",
        "help": "also read the dates of ISO timestamps",
    },
    "--partition-by": {"help": "column or SQL expression to divide the table by"},
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep looking for files at this interval (default: stop when none is left)",
    },
    "--date": {
        "type": dt.date.fromisoformat,
        "action": "append",
        "help": "rewrite only this date; may be repeated",
    },
    "--format": {
        "help": "format of a plain table that other tools share: parquet, orc, ..."
    },
    "--properties": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as credentials",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print its start)"
    },
}
_SCREENING_OPTIONS = ("--max-null-pct", "--variety-limit")
_STAGING_OPTIONS = (
    *_SCREENING_OPTIONS,
    "--run-date",
    "--strict",
    "--iso-dates",
    "--partition-by",
    "--format",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    with json_log(options.log_file):
        try:
            options.command(options)
        except HitmillError as error:
            log.error("%s", error)
            return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hitmill", description="Web access log jobs on Spark."
    )
    parser.add_argument(
        "--log-file", help="file for the JSON log (default: standard error)"
    )
    parser.add_argument(
        "--conf",
        type=_parse_conf,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, format=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command("run", _run, "logs", "table", "report", *_STAGING_OPTIONS)
    add_command("screen", _screen, "logs", *_SCREENING_OPTIONS)
    add_command("stage", _stage, "logs", "table", *_STAGING_OPTIONS)
    add_command("report", _report, "table", "report", "--format")
    add_command("load", _load, "logs", "table", "--run-date")
    add_command("follow", _follow, "logs", "table", "--run-date", "--every")
    add_command("validate", _validate, "lines", "table", "quarantine")
    add_command("merge", _merge, "lines", "table", "--run-date")
    add_command("restage", _restage, "lines", "table")
    add_command(
        "stage-combined", _stage_combined, "lines", "table", "site", "--run-date"
    )
    add_command("retain", _retain, "table", "expire_before", "mask_before", "--format")
    add_command("compact", _compact, "table", "--date")
    add_command("superseded", _list_superseded, "table")
    add_command("export", _export, "table", "url", "target", "--properties", "--format")
    add_command("profile", _profile, "table", "--output", "--format")
    add_command("query", _run_query, "name", "data_dir", "--output")
    add_command("queries", _list_queries)
    return parser


def _run(options: Options) -> None:
    """Screen, parse and stage log files, then write and print the traffic report."""
    _stage(options)
    _report(options)


def _screen(options: Options) -> None:
    """Print the sparse or low-cardinality raw fields and a profile of the remaining fields."""
    raw_df = read_raw_log(_get_spark(options), options.logs)
    screening_result = staging.screen_log(
        raw_df, options.max_null_pct, options.variety_limit
    )
    print(files.format_json(staging.build_screening_summary(screening_result)))


def _stage(options: Options) -> None:
    """Screen and parse log files, and replace the staged table."""
    staging.stage_log(
        _get_spark(options),
        options.logs,
        options.table,
        max_null_pct=options.max_null_pct,
        variety_limit=options.variety_limit,
        run_date=options.run_date,
        strict=options.strict,
        date_form=(
            DateFormat(converter=parse_log_or_iso_date)
            if options.iso_dates
            else DateFormat()
        ),
        partition_by=options.partition_by,
        table_format=options.format,
    )


def _report(options: Options) -> None:
    """Write and print the traffic report on a staged table."""
    report.publish_report(_read_table(options), options.report)
    print(files.format_json(files.read_json(_get_spark(options), options.report)))


def _load(options: Options) -> None:
    """Incrementally load new log files from a directory."""
    spark = _get_spark(options)
    loading.load_unseen_files(
        spark, options.logs, options.table, run_date=options.run_date
    )


def _follow(options: Options) -> None:
    """Stream log files into the staged table as they arrive in a directory."""
    writer = stage_arriving_files(
        _get_spark(options), options.logs, options.table, options.run_date
    )
    if options.every is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{options.every} seconds"
        ).start().awaitTermination()


def _validate(options: Options) -> None:
    """Stage valid shipped log lines and quarantine the rest with a rejection reason."""
    staging.stage_with_quarantine(
        _read_lines(options), options.table, options.quarantine
    )


def _merge(options: Options) -> None:
    """Upsert shipped log lines into a staged table by line ID."""
    merging.merge_lines(_read_lines(options), options.table, options.run_date)


def _restage(options: Options) -> None:
    """Rebuild a staged table with exact response sizes, numeric status codes and UTC times."""
    staging.restage_exact(_read_lines(options), options.table)


def _stage_combined(options: Options) -> None:
    """Rebuild a staged table from shipped log lines that include a referrer and user agent."""
    staging.stage_combined(
        _read_lines(options), options.table, options.site, options.run_date
    )


def _retain(options: Options) -> None:
    """Expire and mask old requests in a plain date-partitioned table; print the path to delete."""
    table = PublishedTable(
        _get_spark(options), options.table, options.format or "parquet"
    )
    if replaced_dir := retention.enforce_retention(
        table, options.expire_before, options.mask_before
    ):
        print(replaced_dir)


def _compact(options: Options) -> None:
    """Compact a staged table by date and remove duplicates from repeated loads."""
    table = VersionedTable(_get_spark(options), options.table)
    maintenance.compact_by_date(table.read(), table, options.date)


def _list_superseded(options: Options) -> None:
    """List the directories that the current table version no longer references."""
    for directory in VersionedTable(
        _get_spark(options), options.table
    ).superseded_folders():
        print(directory)


def _export(options: Options) -> None:
    """Overwrite a database table with the staged requests."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    target = DatabaseTable(options.url, options.target, properties)
    maintenance.export_requests(_read_table(options), target)


def _profile(options: Options) -> None:
    """Profile every column of a table."""
    _write_or_show(profile_columns(_read_table(options)), options.output)


def _run_query(options: Options) -> None:
    """Run a named query on a directory of tables."""
    query = discover_queries().get(options.name)
    if query is None:
        raise HitmillError(
            f"there is no query named {options.name}; `queries` lists them"
        )
    _write_or_show(query(_get_spark(options), options.data_dir), options.output)


def _list_queries(_: Options) -> None:
    """List the named queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _get_spark(options: Options) -> SparkSession:
    return get_or_create_session(dict(options.conf))


def _parse_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _read_lines(options: Options) -> DataFrame:
    with reporting_missing(options.lines):
        return _get_spark(options).read.parquet(options.lines)


def _read_table(options: Options) -> DataFrame:
    if options.format is None:
        return read_current(_get_spark(options), options.table)
    with reporting_missing(options.table):
        return _get_spark(options).read.load(options.table, options.format)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=60)
