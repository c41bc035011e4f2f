"""DuckDB SQL fragments shared by the queries."""

from collections.abc import Sequence

from hitmill.schemas import RAW_FIELDS, STAGED_COLUMNS

RAW_SELECT_LIST = ", ".join(RAW_FIELDS)
STAGED_SELECT_LIST = ", ".join(STAGED_COLUMNS)

IS_BLANK = r"regexp_full_match(line, '[ \t\n\v\f\r]*')"
VALID_DATE = "request_date <> DATE '1970-01-01'"
VALID_TIME = r"regexp_full_match(request_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
WEEK_START = "date_trunc('week', request_date)::DATE"
STATUS_400 = r"regexp_full_match(http_status, ' *\+?0*400 *')"
CLIENT_ERROR = r"regexp_full_match(http_status, '4\d\d')"
SERVER_ERROR = r"regexp_full_match(http_status, '5\d\d')"
STATUS_CLASS = (
    r"if(regexp_full_match(http_status, '[1-5]\d\d'), http_status[1] || 'xx', 'other')"
)
IS_PAGE = (
    r"(starts_with(route, '/') AND regexp_matches(route, '(/[^./]*|\.html|\.php)$'))"
)

ROUTE_TEMPLATE = """array_to_string([
    CASE
        WHEN regexp_full_match(segment, '[0-9]+') THEN '{id}'
        WHEN regexp_full_match(segment, '[0-9A-Fa-f]{16,}') THEN '{token}'
        ELSE segment
    END
    FOR segment IN string_split(route, '/')], '/')"""

UTC_TIME = rf"""if(
    {VALID_TIME} AND regexp_full_match(c4, '[+-](0\d|1[0-4])[0-5]\d\]'),
    logged_date + try_cast(request_time AS TIME)
        - to_hours(try_cast(c4[1:3] AS INT)) - to_minutes(try_cast(c4[1] || c4[4:5] AS INT)),
    NULL)"""

TIMESTAMPED_REQUESTS = f"""(
    SELECT *, request_date + try_cast(request_time AS TIME) AS moment
    FROM staged_requests WHERE {VALID_DATE} AND {VALID_TIME})"""

LATEST_DELIVERIES = f"""(
    SELECT * FROM access_lines WHERE NOT {IS_BLANK}
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC, line DESC) = 1)"""


def split(relation: str, field_names: Sequence[str] = RAW_FIELDS) -> str:
    """Build a subquery that adds the raw fields split from a relation's `line` column."""
    select_list = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(field_names, 1)
    )
    return rf"""(
    SELECT *, {select_list} FROM (
        SELECT *, [
            nullif(if(starts_with(token, '"'),
                      replace(regexp_extract(token, '(?s)^"((?:[^"\\]|\\.?)*)', 1), '\"', '"'),
                      token), '')
            FOR token IN regexp_extract_all(' ' || line, '(?s) ("(?:[^"\\]|\\.?)*"?|[^ ]*)', 1)
        ] AS fields
        FROM {relation}))"""


def parse_fields(raw_relation: str) -> str:
    """Build a subquery that adds staged columns parsed from raw fields (run date 1970-01-01)."""
    return rf"""(
    SELECT *,
        c0 AS client_ip,
        c6 AS http_status,
        try_cast(c7 AS FLOAT) AS response_bytes,
        string_split(c5, ' ')[1] AS verb,
        string_split(string_split(c5, ' ')[2], '?')[1] AS route,
        string_split(string_split(string_split(c3, ':')[1], '[')[2], ']')[1] AS date_text,
        if(regexp_full_match(date_text, '\d\d?/[A-Za-z]{{3}}/\d{{4}}'),
           try_strptime(date_text, '%d/%b/%Y')::DATE, NULL) AS logged_date,
        if(coalesce(date_text, '') = '', DATE '1970-01-01', logged_date) AS request_date,
        string_split(c3, ':')[2] || ':' || string_split(c3, ':')[3] || ':'
            || string_split(c3, ':')[4] AS request_time,
        {weekday("request_date")} AS weekday
    FROM {raw_relation})"""


def weekday(date_expr: str) -> str:
    """Build an expression that maps a date to its weekday label."""
    return (
        f"['Dom', 'Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sab'][dayofweek({date_expr}) + 1]"
    )


def cells(table: str, columns: str) -> str:
    """Build a subquery that unpivots `columns` into (`column_name`, `field_value`) rows."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS (field_value FOR column_name IN ({columns})))"


def percentile(sorted_values: str, percent: int) -> str:
    """Build an expression for the nearest-rank percentile of a list in ascending order."""
    return f"{sorted_values}[({percent} * len({sorted_values}) + 99) // 100]"


def percent(part: str, total: str) -> str:
    """Build a percentage expression, rounded half up to six significant digits by integer math."""
    scale = f"(10 ** (5 - floor(log10(100 * greatest({part}, 1) / nullif({total}, 0)))))::HUGEINT"
    return f"((200 * {part} * {scale} + {total}) // (2 * nullif({total}, 0))) / {scale}"


RAW_LOG = split(f"(FROM access_lines WHERE NOT {IS_BLANK})")
PARSED_LOG = parse_fields(RAW_LOG)
PARSED_FIELDS = parse_fields("access_fields")
