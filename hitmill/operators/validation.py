"""Data quality validation for raw log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions import dates, http
from hitmill.functions.text import full_match, is_blank
from hitmill.operators import parsing
from hitmill.schemas import STAGED_COLUMNS
from hitmill.sources.raw_log import with_raw_fields


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Parse `line` into staged columns and add `reason`: the first failed check, null if valid."""
    checks = {
        "blank": ~is_blank("line"),
        "missing_field": sum(
            F.isnull(field).cast("int") for field in parsing.FIELD_NAMES
        )
        == 0,
        "bad_date": F.col("request_date").isNotNull(),
        "bad_time": dates.is_valid_time("request_time"),
        "bad_request": F.col("route") != "",
        "bad_status": http.is_valid_status("c6"),
        "bad_bytes": full_match("c7", r"-|\d+"),
    }
    rejection_reasons = [
        F.when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    ]
    return (
        with_raw_fields(lines)
        .transform(parsing.with_verb_and_route, "c5")
        .transform(parsing.with_logged_date, "c3")
        .transform(parsing.with_time, "c3")
        # The explode blocks predicate pushdown on `reason`, which would repeat the parsing steps.
        .withColumn("reason", F.explode(F.array(F.coalesce(*rejection_reasons))))
        .transform(parsing.name_fields)
        .transform(parsing.with_weekday)
        .select(*lines.columns, *STAGED_COLUMNS, "reason")
    )
