"""Filters for staged requests with non-null fields and valid dates or timestamps."""

from pyspark.sql import DataFrame

from hitmill.functions import dates


def known(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. NaN is not treated as null."""
    for name in columns:
        rows = rows.filter(rows[name].isNotNull())
    return rows


def filter_valid_dates(requests: DataFrame, *required_cols: str) -> DataFrame:
    """Return the requests with a valid date and no nulls in `required_cols`."""
    return known(requests, *required_cols).filter(dates.is_known_date("request_date"))


def filter_valid_timestamps(requests: DataFrame, *required_cols: str) -> DataFrame:
    """Apply `filter_valid_dates`, require a valid time, and add the event time as `moment`."""
    return (
        filter_valid_dates(requests, *required_cols)
        .filter(dates.is_valid_time("request_time"))
        .withColumn("moment", dates.moment("request_date", "request_time"))
    )
