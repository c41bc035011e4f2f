"""Queries for each step of parsing raw log lines into typed requests."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.functions import dates
from hitmill.functions.text import bracketed, split_part
from hitmill.operators import parsing
from hitmill.operators.selection import known
from hitmill.plans import terms
from hitmill.sources.raw_log import read_raw_log
from hitmill.sources.replay import write_log_files
from hitmill.sources.tables import read_table


def scan_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `access_lines` as log files and read them into the eight raw fields."""
    return read_raw_log(
        spark, write_log_files(read_table(spark, data_dir, "access_lines"))
    )


SCAN_ACCESS_LOG_SQL = f"SELECT {terms.RAW_SELECT_LIST} FROM {terms.RAW_LOG}"


def rename_and_cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw fields, drop unused ones and cast the response size to a numeric type."""
    return parsing.name_fields(_read_access_fields(spark, data_dir))


RENAME_AND_CAST_FIELDS_SQL = f"""
SELECT entry_id, client_ip, c3 AS request_ts_raw, c5 AS request, http_status, response_bytes
FROM {terms.PARSED_FIELDS}"""


def split_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request line into its HTTP verb and route, dropping the query string."""
    entries = parsing.with_verb_and_route(_read_access_fields(spark, data_dir), "c5")
    return entries.select("entry_id", "verb", "route")


SPLIT_REQUEST_SQL = f"SELECT entry_id, verb, route FROM {terms.PARSED_FIELDS}"


def extract_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date part of each log timestamp, with and without its leading bracket."""
    date_part = split_part("c3", ":", 0)
    return _read_access_fields(spark, data_dir).select(
        "entry_id", date_part.alias("part"), bracketed(date_part).alias("in_brackets")
    )


EXTRACT_PART_SQL = f"""
SELECT entry_id, string_split(c3, ':')[1] AS part, date_text AS in_brackets
FROM {terms.PARSED_FIELDS}"""


def build_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each entry's date and weekday, defaulting missing dates to 1970-01-01."""
    entries = parsing.with_date(
        _read_access_fields(spark, data_dir), "c3", dates.UNKNOWN_DATE
    )
    return entries.select("entry_id", "date_text", "request_date", "weekday")


BUILD_DATE_SQL = (
    f"SELECT entry_id, date_text, request_date, weekday FROM {terms.PARSED_FIELDS}"
)


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each entry's time of day as an unvalidated string."""
    return parsing.with_time(_read_access_fields(spark, data_dir), "c3").select(
        "entry_id", "request_time"
    )


BUILD_TIME_SQL = f"SELECT entry_id, request_time FROM {terms.PARSED_FIELDS}"


def recover_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates from entries with ISO timestamps (`[yyyy-MM-ddTHH:mm:ss`)."""
    entries = parsing.with_logged_date(
        _read_access_fields(spark, data_dir), "c3", "T", 0, dates.parse_iso_date
    )
    return parsing.with_weekday(
        known(entries, "request_date").select("entry_id", "request_date")
    )


RECOVER_ISO_DATES_SQL = rf"""
SELECT entry_id, request_date, {terms.weekday("request_date")} AS weekday
FROM (
    SELECT entry_id,
        string_split(string_split(string_split(c3, 'T')[1], '[')[2], ']')[1] AS date_text,
        try_cast(date_text AS DATE) AS request_date
    FROM access_fields)
WHERE regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d') AND request_date IS NOT NULL"""


def staged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all parsing steps to pre-split log entries without writing any output."""
    return parsing.parse_requests(
        _read_access_fields(spark, data_dir), dates.UNKNOWN_DATE
    )


STAGED_LOG_SQL = (
    f"SELECT entry_id, {terms.STAGED_SELECT_LIST} FROM {terms.PARSED_FIELDS}"
)


def _read_access_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_fields")
