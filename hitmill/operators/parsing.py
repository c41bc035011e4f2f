"""Parse the eight raw log fields into typed requests, without a shuffle or a Python worker.

Columns other than the raw fields, such as a line's id, pass through every step.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.errors import RequiredFieldError
from hitmill.functions import dates, http
from hitmill.functions.text import bracketed, split_part
from hitmill.schemas import RAW_FIELDS, STAGED_COLUMNS

# Maps the raw fields required for staging to descriptive column names.
FIELD_NAMES = {
    "c0": "client_ip",
    "c3": "request_ts_raw",
    "c5": "request",
    "c6": "http_status",
    "c7": "response_bytes",
}

DateConverter = Callable[[Column], Column]


class DateFormat(NamedTuple):
    """The date format of a server's timestamps, expressed as arguments to `with_logged_date`."""

    separator: str = ":"
    position: int = 0
    converter: DateConverter = dates.parse_log_date


def name_fields(raw: DataFrame) -> DataFrame:
    """Rename the five required fields, drop ident, user and offset, and parse the response size."""
    missing_fields = [field for field in FIELD_NAMES if field not in raw.columns]
    if missing_fields:
        raise RequiredFieldError(f"the raw log lacks {', '.join(missing_fields)}")
    unused_fields = [field for field in RAW_FIELDS if field not in FIELD_NAMES]
    typed_rows = raw.withColumn("c7", http.float_bytes("c7"))
    return typed_rows.drop(*unused_fields).withColumnsRenamed(FIELD_NAMES)


def with_verb_and_route(rows: DataFrame, column: str) -> DataFrame:
    """Add `verb` and `route` (without the query string) from the request line in `column`."""
    return rows.withColumns({"verb": http.verb(column), "route": http.route(column)})


def with_time(rows: DataFrame, column: str) -> DataFrame:
    """Add `request_time` as an unvalidated string from the log timestamp in `column`."""
    return rows.withColumn("request_time", dates.time_text(column))


def with_weekday(
    rows: DataFrame, labels: Sequence[str] = dates.WEEKDAY_LABELS
) -> DataFrame:
    """Add the `weekday` label of `request_date`."""
    return rows.withColumn("weekday", dates.weekday_label("request_date", labels))


def with_logged_date(
    rows: DataFrame,
    column: str,
    separator: str = ":",
    position: int = 0,
    converter: DateConverter = dates.parse_log_date,
) -> DataFrame:
    """Extract `date_text` and parse it into `request_date` using `converter`.

    `column` is split on `separator`, and `date_text` is the bracketed part of the token at
    `position`. The defaults match `[05/Mar/2024:10:00:07`; override them for other log formats.
    """
    extracted = rows.withColumn(
        "date_text", bracketed(split_part(column, separator, position))
    )
    return extracted.withColumn("request_date", converter(F.col("date_text")))


def with_date(
    rows: DataFrame,
    column: str,
    run_date: dt.date | None = None,
    strict: bool = False,
    date_form: DateFormat = DateFormat(),
) -> DataFrame:
    """Add `date_text`, `request_date` and `weekday` from the log timestamp in `column`.

    A missing date falls back to `run_date`, which defaults to today. A malformed date becomes null
    or, if `strict`, fails the job with an error that includes the value.
    """
    date_text = F.col("date_text")
    default_date = (
        F.current_date() if run_date is None else dates.date_literal(run_date)
    )
    fallback = F.when(date_text.isNull() | (date_text == ""), default_date)
    if strict:
        fallback = fallback.otherwise(
            F.raise_error(F.concat(F.lit("malformed log date: "), date_text))
        )
    parsed = with_logged_date(rows, column, *date_form)
    return with_weekday(
        parsed.withColumn("request_date", F.coalesce("request_date", fallback))
    )


def parse_requests(
    raw: DataFrame,
    run_date: dt.date | None = None,
    strict: bool = False,
    date_form: DateFormat = DateFormat(),
) -> DataFrame:
    """Parse raw rows into the staging schema. The UTC offset is ignored, so times remain local."""
    return (
        name_fields(raw)
        .transform(with_verb_and_route, "request")
        .transform(with_date, "request_ts_raw", run_date, strict, date_form)
        .transform(with_time, "request_ts_raw")
        .select(*_passthrough_columns(raw), *STAGED_COLUMNS)
    )


def parse_combined_requests(
    raw: DataFrame, site_host: str, run_date: dt.date | None = None
) -> DataFrame:
    """Parse Combined Log Format rows (ten raw fields) into the staged columns plus `referrer`,
    `user_agent`, `referrer_host` and, if that host is `site_host`, `referrer_route`."""
    null_marker = F.lit("-")
    internal_route = F.when(
        F.col("referrer_host") == site_host, http.referrer_route("referrer")
    )
    return (
        parse_requests(raw, run_date)
        .withColumns(
            {
                "referrer": F.nullif("c8", null_marker),
                "user_agent": F.nullif("c9", null_marker),
            }
        )
        .withColumn("referrer_host", http.referrer_host("referrer"))
        .withColumn("referrer_route", internal_route)
        .drop("c8", "c9")
    )


def parse_exact_requests(raw: DataFrame) -> DataFrame:
    """Parse raw rows into requests with a numeric status, exact byte count and UTC timestamp.

    Missing or malformed values become null; there is no fallback to the run date.
    """
    local_seconds = dates.moment("request_date", "request_time")
    utc_timestamp = dates.wall_clock(local_seconds - dates.utc_offset_seconds("c4"))
    return with_time(with_logged_date(raw, "c3"), "c3").select(
        *_passthrough_columns(raw),
        F.col("c0").alias("client_ip"),
        http.status_code("c6").alias("status_code"),
        http.exact_bytes("c7").alias("response_bytes"),
        http.verb("c5").alias("verb"),
        http.route("c5").alias("route"),
        F.when(dates.is_valid_time("request_time"), utc_timestamp).alias(
            "requested_at_utc"
        ),
    )


def _passthrough_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name not in RAW_FIELDS]
