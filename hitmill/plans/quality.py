"""Data quality queries: profiling, column screening and delivery audits."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.jobs.staging import screen_log
from hitmill.operators import deliveries, latency, profiling, pruning, trends
from hitmill.plans import terms
from hitmill.schemas import RAW_FIELDS
from hitmill.sources.raw_log import split_lines
from hitmill.sources.scratch import scratch_path
from hitmill.sources.tables import read_requests, read_table, ensure_parallelism

PROXY_MAX_NULL_PCT = 50

# Unpivot proxy_records to one row per cell, cast to text and, for numeric columns, to a double.
PROXY_CELLS = """(
    SELECT column_name, if(cell.number = 0, '0', cell.text) AS text, cell.number
    FROM (
        SELECT {
            text: columns(*)::VARCHAR,
            number: if(regexp_matches(typeof(columns(*)), 'INT$|INTEGER|FLOAT|DOUBLE|DECIMAL'),
                       try_cast(columns(*) AS DOUBLE), NULL)
        } AS "\\0"
        FROM proxy_records)
    UNPIVOT (cell FOR column_name IN (columns(*))))"""

PROXY_PROFILE = f"""(
    SELECT column_name, (SELECT count(*) FROM proxy_records) AS row_count,
        (SELECT count(*) FROM proxy_records) - count(text) AS null_count,
        count(DISTINCT text) AS distinct_count,
        avg(number) AS mean_value, max(number) AS max_value, min(number) AS min_value
    FROM (DESCRIBE proxy_records) LEFT JOIN {PROXY_CELLS} USING (column_name)
    GROUP BY column_name)"""


def screen_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw fields with too many nulls or low cardinality, and profile the rest."""
    raw_df = split_lines(
        ensure_parallelism(read_table(spark, data_dir, "access_lines"))
    )
    record_path = f"{scratch_path(spark, 'screen')}/screen.json"
    return screen_log(raw_df, record_path=record_path).findings_frame()


SCREEN_RAW_LOG_SQL = f"""
WITH raw AS (SELECT {terms.RAW_SELECT_LIST} FROM {terms.RAW_LOG}),
counts AS (
    SELECT column_name, (SELECT count(*) FROM raw) AS row_count,
        (SELECT count(*) FROM raw) - count(field_value) AS nulls,
        count(DISTINCT field_value) AS variety
    FROM unnest({list(RAW_FIELDS)}) AS names (column_name)
    LEFT JOIN {terms.cells("raw", terms.RAW_SELECT_LIST)} USING (column_name)
    GROUP BY column_name)
SELECT column_name,
    CASE
        WHEN 10000 * nulls > 95 * row_count THEN 'too_many_nulls'
        WHEN variety + (nulls > 0)::INT <= 5 THEN 'too_few_values'
        ELSE 'kept'
    END AS verdict,
    row_count,
    if(verdict = 'kept', nulls, NULL) AS null_count,
    if(verdict = 'kept', {terms.percent("nulls", "row_count")}, NULL) AS null_pct,
    if(verdict = 'kept', variety, NULL) AS distinct_count,
    if(verdict = 'kept', {terms.percent("variety", "row_count")}, NULL) AS distinct_pct
FROM counts"""


def profile_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the proxy log."""
    return profiling.profile_columns(read_table(spark, data_dir, "proxy_records"))


PROFILE_TYPED_TABLE_SQL = f"""
SELECT column_name, row_count,
    null_count, {terms.percent("null_count", "row_count")} AS null_pct,
    distinct_count, {terms.percent("distinct_count", "row_count")} AS distinct_pct,
    mean_value, max_value, min_value
FROM {PROXY_PROFILE}"""


def drop_high_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which proxy log columns are dropped for being more than 50% null."""
    records = read_table(spark, data_dir, "proxy_records")
    return pruning.drop_sparse_columns(records, PROXY_MAX_NULL_PCT).findings_frame()


DROP_HIGH_NULL_COLUMNS_SQL = f"""
SELECT column_name, null_count, 2 * null_count > row_count AS dropped FROM {PROXY_PROFILE}"""


def drop_low_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which proxy log columns are dropped for having at most five distinct values."""
    records = read_table(spark, data_dir, "proxy_records")
    return pruning.prune_low_cardinality_columns(records).findings_frame()


DROP_LOW_CARDINALITY_COLUMNS_SQL = f"""
SELECT column_name, variety <= 5 AS dropped, if(variety <= 5, variety, NULL) AS distinct_values
FROM (SELECT column_name, distinct_count + (null_count > 0)::INT AS variety FROM {PROXY_PROFILE})"""


def pruned_proxy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all proxy log rows with sparse and low-cardinality columns dropped."""
    records = read_table(spark, data_dir, "proxy_records")
    non_sparse_df = pruning.drop_sparse_columns(records, PROXY_MAX_NULL_PCT).table
    return pruning.prune_low_cardinality_columns(non_sparse_df).table


def profile_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged columns by date to find days with data quality issues."""
    requests = read_requests(spark, data_dir).drop("line_id", "weekday")
    return profiling.profile_by_group(requests, "request_date")


PROFILE_BY_DATE_SQL = f"""
WITH texts AS (
    SELECT * REPLACE ((response_bytes + 0)::VARCHAR AS response_bytes) FROM staged_requests)
SELECT request_date, column_name, count(*) AS row_count,
    count(*) - count(field_value) AS null_count, count(DISTINCT field_value) AS distinct_count,
    10000 * null_count > 95 * row_count AS too_many_nulls
FROM {terms.cells("texts", "client_ip, http_status, response_bytes, verb, route, request_time")}
GROUP BY request_date, column_name"""


def profile_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw field's ten most frequent values, to reveal placeholders and hot keys."""
    return profiling.frequent_values(
        read_table(spark, data_dir, "access_fields"), RAW_FIELDS
    )


PROFILE_FREQUENT_VALUES_SQL = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, field_value)::INT AS rank,
    field_value, count(*) AS occurrences, count(*) / (SELECT count(*) FROM access_fields) AS share
FROM {terms.cells("access_fields", terms.RAW_SELECT_LIST)}
WHERE field_value IS NOT NULL GROUP BY column_name, field_value QUALIFY rank <= 10"""


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count character patterns in the structured raw fields to detect malformed values."""
    fields = read_table(spark, data_dir, "access_fields")
    return profiling.count_value_patterns(fields, ["c0", "c3", "c4", "c6", "c7"])


PROFILE_VALUE_SHAPES_SQL = f"""
SELECT column_name,
    regexp_replace(regexp_replace(field_value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS occurrences, min(field_value) AS example
FROM {terms.cells("access_fields", "c0, c3, c4, c6, c7")} GROUP BY ALL"""


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week distribution drift in the staged string columns."""
    columns = ["client_ip", "http_status", "verb", "route"]
    return trends.distribution_drift(read_requests(spark, data_dir), columns)


PROFILE_DRIFT_SQL = f"""
WITH shares AS (
    SELECT column_name, {terms.WEEK_START} AS week_start, [field_value] AS value,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, week_start) AS share
    FROM {terms.cells("staged_requests", "client_ip, http_status, verb, route")}
    WHERE {terms.VALID_DATE} GROUP BY 1, 2, 3),
earlier AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM shares)
SELECT column_name, week_start,
    sum(abs(coalesce(shares.share, 0) - coalesce(earlier.share, 0))) / 2 AS distance,
    count(*) - count(earlier.share) AS new_values, count(*) - count(shares.share) AS lost_values
FROM shares FULL JOIN earlier USING (column_name, week_start, value)
GROUP BY ALL HAVING count(shares.share) > 0 AND count(earlier.share) > 0"""


def audit_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each log file for missing, duplicate, conflicting and late-arriving lines."""
    return deliveries.audit_files(read_table(spark, data_dir, "access_lines"))


AUDIT_LOG_FILES_SQL = """
WITH numbers AS (
    SELECT log_file, line_no, count(*) AS deliveries, count(DISTINCT line) AS texts,
        min(received_at) > min(min(received_at)) OVER (
            PARTITION BY log_file ORDER BY line_no DESC) AS is_late
    FROM access_lines GROUP BY log_file, line_no)
SELECT log_file, sum(deliveries)::BIGINT AS deliveries, count(*) AS distinct_lines,
    greatest(max(line_no), 0) - count(*) FILTER (line_no >= 1) AS missing_lines,
    count(*) FILTER (texts > 1) AS conflicting_lines, count(*) FILTER (is_late) AS late_lines
FROM numbers GROUP BY log_file"""


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily ingestion latency to determine when a day's data is complete."""
    return latency.arrival_delays(
        ensure_parallelism(read_table(spark, data_dir, "access_lines"))
    )


SHIPPING_DELAYS_SQL = f"""
SELECT received_on, len(delays) AS deliveries, {terms.percentile("delays", 50)} AS p50_seconds,
    {terms.percentile("delays", 95)} AS p95_seconds,
    {terms.percentile("delays", 99)} AS p99_seconds, delays[-1] AS max_seconds
FROM (
    SELECT received_at::DATE AS received_on, list_sort(list(delay)) AS delays
    FROM (SELECT *, date_diff('second', {terms.UTC_TIME}, received_at) AS delay
          FROM {terms.PARSED_LOG})
    WHERE delay IS NOT NULL GROUP BY ALL)"""
