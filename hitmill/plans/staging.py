"""Jobs that write the staged table, each using a new scratch directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.errors import HitmillError
from hitmill.functions.dates import UNKNOWN_DATE, parse_log_or_iso_date
from hitmill.jobs import maintenance, merging, retention, staging
from hitmill.operators import deliveries
from hitmill.operators.parsing import DateFormat
from hitmill.plans import terms
from hitmill.sources.database import DatabaseTable
from hitmill.sources.published import PublishedTable
from hitmill.sources.replay import write_log_files
from hitmill.sources.scratch import is_local, scratch_path
from hitmill.sources.tables import read_requests, read_table, ensure_parallelism
from hitmill.sources.versioned import VersionedTable

DATABASE_URL_SETTING = "spark.hitmill.database.url"
EMBEDDED_DATABASE_URL = "jdbc:derby:memory:hitmill;create=true"
EXPIRE_BEFORE = dt.date(2024, 1, 15)
MASK_BEFORE = dt.date(2024, 2, 26)


def stage_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `access_lines` as log files, then screen and parse them into the staged table."""
    log_files = write_log_files(read_table(spark, data_dir, "access_lines"))
    return staging.stage_log(
        spark, log_files, scratch_path(spark, "staged"), run_date=UNKNOWN_DATE
    )


STAGE_ACCESS_LOG_SQL = f"SELECT {terms.STAGED_SELECT_LIST} FROM {terms.PARSED_LOG}"


def stage_with_date_converter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the access log with a date parser that also accepts ISO timestamps."""
    log_files = write_log_files(read_table(spark, data_dir, "access_lines"))
    path = scratch_path(spark, "staged")
    date_format = DateFormat(":", 0, parse_log_or_iso_date)
    return staging.stage_log(
        spark, log_files, path, run_date=UNKNOWN_DATE, date_form=date_format
    )


STAGE_WITH_DATE_CONVERTER_SQL = rf"""
SELECT client_ip, http_status, response_bytes, verb, route, converted AS request_date,
    request_time, {terms.weekday("converted")} AS weekday
FROM (
    SELECT *, if(regexp_full_match(date_text, '\d{{4}}-\d\d-\d\dT\d\d'),
        try_cast(date_text[1:10] AS DATE), request_date) AS converted
    FROM {terms.PARSED_LOG})"""


def publish_staged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged table twice each as Parquet and ORC, then load both with `spark.read`."""
    log_files = write_log_files(read_table(spark, data_dir, "access_lines"))

    def publish_and_read(table_format: str) -> DataFrame:
        path = scratch_path(spark, table_format)
        for _ in range(2):
            staging.stage_log(
                spark, log_files, path, run_date=UNKNOWN_DATE, table_format=table_format
            )
        published_df = spark.read.load(path, table_format)
        return published_df.select(F.lit(table_format).alias("table_format"), "*")

    return publish_and_read("parquet").union(publish_and_read("orc"))


PUBLISH_STAGED_TABLE_SQL = f"""
SELECT unnest(['parquet', 'orc']) AS table_format, * FROM ({STAGE_ACCESS_LOG_SQL})"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid lines and return the quarantined lines with their first validation failure."""
    lines = ensure_parallelism(read_table(spark, data_dir, "access_lines"))
    _, quarantined_df = staging.stage_with_quarantine(
        lines, scratch_path(spark, "staged"), scratch_path(spark, "quarantine")
    )
    return quarantined_df


QUARANTINE_BAD_LINES_SQL = rf"""
SELECT line_id, log_file, line,
    CASE
        WHEN {terms.IS_BLANK} THEN 'blank'
        WHEN c0 IS NULL OR c3 IS NULL OR c5 IS NULL OR c6 IS NULL OR c7 IS NULL
            THEN 'missing_field'
        WHEN logged_date IS NULL THEN 'bad_date'
        WHEN {terms.VALID_TIME} IS NOT TRUE THEN 'bad_time'
        WHEN coalesce(route, '') = '' THEN 'bad_request'
        WHEN NOT regexp_full_match(c6, '[1-5]\d\d') THEN 'bad_status'
        WHEN NOT regexp_full_match(c7, '-|\d+') THEN 'bad_bytes'
    END AS reason
FROM {terms.parse_fields(terms.split("access_lines"))}
WHERE reason IS NOT NULL"""


def dedupe_reshipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log lines, keeping the latest delivery and counting deliveries and versions."""
    return deliveries.dedupe_deliveries(read_table(spark, data_dir, "access_lines"))


DEDUPE_RESHIPPED_LINES_SQL = """
SELECT line_id, first(line ORDER BY received_at DESC, line DESC) AS line,
    max(received_at) AS received_at, count(*) AS deliveries, count(DISTINCT line) AS versions
FROM access_lines GROUP BY line_id"""


def merge_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming log lines into a copy of the staged table."""
    target = VersionedTable(spark, scratch_path(spark, "staged"))
    target.replace(read_requests(spark, data_dir), merging.BY_LINE_ID)
    lines = read_table(spark, data_dir, "access_lines")
    return merging.merge_lines(lines, target.path, UNKNOWN_DATE)


MERGE_NEW_LINES_SQL = f"""
WITH delivered AS (
    SELECT line_id, {terms.STAGED_SELECT_LIST} FROM {terms.parse_fields(terms.split(terms.LATEST_DELIVERIES))})
FROM delivered
UNION ALL
FROM staged_requests WHERE line_id NOT IN (SELECT line_id FROM delivered)"""


def compact_staged_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the staged table by date, returning per-date row and byte totals."""
    target = VersionedTable(spark, scratch_path(spark, "compacted"))
    return maintenance.compact_by_date(read_requests(spark, data_dir), target)


COMPACT_STAGED_BY_DATE_SQL = """
SELECT request_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    sum(response_bytes) AS bytes_sum
FROM (SELECT *, count(*) AS copies FROM staged_requests GROUP BY ALL)
GROUP BY request_date"""


def apply_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired requests and mask older client IPs in a copy of the staged table."""
    requests = read_requests(spark, data_dir)
    target = PublishedTable(spark, scratch_path(spark, "staged"))
    target.replace(requests, retention.DATE_COLUMN)
    retention.enforce_retention(target, EXPIRE_BEFORE, MASK_BEFORE)
    return target.read(requests.schema)


APPLY_LOG_RETENTION_SQL = rf"""
SELECT * REPLACE (
    CASE
        WHEN request_date >= DATE '{MASK_BEFORE}' THEN client_ip
        WHEN regexp_full_match(client_ip, '\d{{1,3}}(\.\d{{1,3}}){{3}}')
            AND list_max(try_cast(string_split(client_ip, '.') AS INT[])) <= 255
            THEN regexp_replace(client_ip, '\d+$', '0')
        ELSE nullif(regexp_extract(client_ip, '^([0-9A-Fa-f]{{1,4}}:){{3}}'), '') || ':'
    END AS client_ip)
FROM staged_requests
WHERE ({terms.VALID_DATE} AND request_date < DATE '{EXPIRE_BEFORE}') IS NOT TRUE"""


def export_staged_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged requests to a database table and return that table.

    The JDBC URL is read from the session config `spark.hitmill.database.url`. In local mode it
    defaults to an in-memory database embedded in the driver, which other processes cannot access.
    """
    url = spark.conf.get(
        DATABASE_URL_SETTING, EMBEDDED_DATABASE_URL if is_local(spark) else None
    )
    if url is None:
        raise HitmillError(
            f"set {DATABASE_URL_SETTING} to a database that all executors reach"
        )
    requests = read_requests(spark, data_dir)
    return maintenance.export_requests(requests, DatabaseTable(url, "staged_requests"))


EXPORT_STAGED_TO_DATABASE_SQL = (
    f"SELECT {terms.STAGED_SELECT_LIST} FROM staged_requests"
)
