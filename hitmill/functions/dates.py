"""Date and wall-clock time expressions, independent of the session time zone and locale.

A `moment` is a wall-clock time in epoch seconds (whole seconds since 1970-01-01 00:00:00).
Operators compute in epoch seconds and convert to `timestamp_ntz` only in their output.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.text import ColumnOrName, as_column, ascii_lower, full_match

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800

# Portuguese weekday labels, Sunday to Saturday.
WEEKDAY_LABELS = ("Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sab")

# Sentinel run date for rows staged from lines without a date.
UNKNOWN_DATE = dt.date(1970, 1, 1)

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR_PATTERN = r"(?!0000)\d{4}"


def parse_log_date(text: ColumnOrName) -> Column:
    """Parse a date like `5/Mar/2024` or `05/MAR/2024`; other formats and invalid dates are null."""
    day = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    month_name = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    month = F.find_in_set(ascii_lower(month_name), F.lit(_MONTHS)).cast("string")
    iso_text = F.concat_ws("-", year, month, day)
    return F.when(
        full_match(text, r"\d\d?/[A-Za-z]{3}/" + _YEAR_PATTERN),
        iso_text.try_cast("date"),
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict `yyyy-MM-dd` date; other formats and invalid dates are null."""
    return F.when(
        full_match(text, _YEAR_PATTERN + r"-\d\d-\d\d"),
        as_column(text).try_cast("date"),
    )


def parse_log_or_iso_date(text: ColumnOrName) -> Column:
    """Parse a log date or `yyyy-MM-ddTHH` (an ISO timestamp truncated at its first colon)."""
    iso_date = F.when(
        full_match(text, r".{10}T\d\d"), parse_iso_date(F.substring(text, 1, 10))
    )
    return F.coalesce(parse_log_date(text), iso_date)


def weekday_label(date: ColumnOrName, labels: Sequence[str] = WEEKDAY_LABELS) -> Column:
    """Return the date's weekday label, given seven labels ordered Sunday to Saturday."""
    if len(labels) != 7:
        raise ValueError(f"a week needs 7 labels, got {len(labels)}")
    return F.get(F.lit(list(labels)), F.dayofweek(date) - 1)


def time_text(timestamp: ColumnOrName) -> Column:
    """Extract the unvalidated time from `date:HH:mm:ss`, or null if a component is missing."""
    has_four_parts = F.substring_index(timestamp, ":", 3) != as_column(timestamp)
    first_four_parts = F.substring_index(timestamp, ":", 4)
    return F.when(has_four_parts, F.substring_index(first_four_parts, ":", -3))


def utc_offset_seconds(offset: ColumnOrName) -> Column:
    """Convert the log's `+hhmm]` or `-hhmm]` UTC offset to seconds, or null if malformed."""
    seconds = (
        _parse_two_digits(offset, 2) * HOUR + _parse_two_digits(offset, 4) * MINUTE
    )
    sign = F.when(as_column(offset).startswith("-"), -1).otherwise(1)
    return F.when(full_match(offset, r"[+-](?:0\d|1[0-4])[0-5]\d\]"), sign * seconds)


def is_known_date(date: ColumnOrName) -> Column:
    """Check whether the date differs from the `UNKNOWN_DATE` sentinel used for missing dates."""
    return as_column(date) != date_literal(UNKNOWN_DATE)


def is_valid_time(time: ColumnOrName) -> Column:
    """Check whether the string is exactly `HH:mm:ss`, from 00:00:00 to 23:59:59."""
    return full_match(time, r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d")


def moment(date: ColumnOrName, valid_time: ColumnOrName) -> Column:
    """Combine a date and a time into epoch seconds. The time must satisfy `is_valid_time`."""
    return (
        F.unix_date(date).cast("long") * DAY
        + _parse_two_digits(valid_time, 1) * HOUR
        + _parse_two_digits(valid_time, 4) * MINUTE
        + _parse_two_digits(valid_time, 7)
    )


def time_bucket_start(seconds: ColumnOrName, bucket_seconds: int) -> Column:
    """Round epoch seconds down to the start of their clock-aligned time bucket."""
    return as_column(seconds) - F.pmod(seconds, F.lit(bucket_seconds))


def wall_clock(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a `timestamp_ntz`."""
    return F.timestamp_add(
        "SECOND", seconds, date_literal(UNKNOWN_DATE).cast("timestamp_ntz")
    )


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to epoch seconds."""
    return (
        F.unix_date(as_column(timestamp).cast("date")).cast("long") * DAY
        + F.hour(timestamp) * HOUR
        + F.minute(timestamp) * MINUTE
        + F.second(timestamp)
    )


def week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def date_literal(date: dt.date) -> Column:
    """Build a date literal that is independent of the JVM's default time zone."""
    return F.lit(date.isoformat()).cast("date")


def _parse_two_digits(text: ColumnOrName, start: int) -> Column:
    return F.substring(text, start, 2).try_cast("int")
