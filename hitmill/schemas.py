"""Fixed schemas for the raw log, the staged table and related tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# client, ident, user, [timestamp, offset], "request", status, bytes
RAW_FIELDS = ("c0", "c1", "c2", "c3", "c4", "c5", "c6", "c7")
RAW_SCHEMA = _build_schema(**dict.fromkeys(RAW_FIELDS, StringType()))
# The combined log format adds "referrer" and "user agent".
COMBINED_FIELDS = (*RAW_FIELDS, "c8", "c9")

STAGED_SCHEMA = _build_schema(
    client_ip=StringType(),
    http_status=StringType(),
    response_bytes=FloatType(),
    verb=StringType(),
    route=StringType(),
    request_date=DateType(),
    request_time=StringType(),
    weekday=StringType(),
)
STAGED_COLUMNS = tuple(STAGED_SCHEMA.names)

REPORT_SCHEMA = _build_schema(
    metric=StringType(), rank=IntegerType(), key=StringType(), value=DoubleType()
)

TABLE_SCHEMAS = {
    "access_lines": _build_schema(
        line_id=LongType(),
        log_file=StringType(),
        line_no=LongType(),
        received_at=TimestampNTZType(),
        line=StringType(),
    ),
    "combined_lines": _build_schema(line_id=LongType(), line=StringType()),
    "access_fields": StructType([StructField("entry_id", LongType()), *RAW_SCHEMA]),
    "staged_requests": StructType([StructField("line_id", LongType()), *STAGED_SCHEMA]),
    "client_labels": _build_schema(
        client_ip=StringType(), is_bot=BooleanType(), labelled_on=DateType()
    ),
    "network_blocks": _build_schema(
        block_id=LongType(), cidr=StringType(), network_name=StringType()
    ),
}
