"""Enforce the data retention policy by dropping expired requests and masking client IPs."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.errors import TableConflictError, require_columns
from hitmill.functions import dates, network
from hitmill.sources.published import PublishedTable
from hitmill.sources.versioned import NULL_PARTITION

log = logging.getLogger(__name__)

DATE_COLUMN = "request_date"


def apply_retention_policy(
    requests_df: DataFrame, expire_before: dt.date, mask_before: dt.date
) -> DataFrame:
    """Drop requests dated before `expire_before` and mask client IPs before `mask_before`.

    Undated requests never expire and are always masked. This operation is idempotent.
    """
    return requests_df.filter(~_is_expired(expire_before)).withColumn(
        "client_ip", _mask_client_ip(mask_before)
    )


def enforce_retention(
    table: PublishedTable, expire_before: dt.date, mask_before: dt.date
) -> str | None:
    """Run `apply_retention_policy` on a date-partitioned table, rewriting only affected partitions.

    Afterwards, the table's files contain no expired requests or IPs that still need masking, but
    the replaced files do. Their directory, outside the table, is logged and returned so the data
    owner can delete it. Returns None if no partition needed rewriting.
    """
    table.recover()
    entries = table.entries()
    if not all(name.startswith(f"{DATE_COLUMN}=") for name in entries):
        raise TableConflictError(f"{table.path} is not divided by {DATE_COLUMN}")
    if not entries and table.exists:
        return None
    requests_df = require_columns(table.read(), ["client_ip"], "retention")

    partition_value = F.coalesce(
        F.col(DATE_COLUMN).cast("string"), F.lit(NULL_PARTITION)
    )
    needs_rewrite = _is_expired(expire_before) | ~_mask_client_ip(
        mask_before
    ).eqNullSafe(F.col("client_ip"))
    affected_dates = [
        name
        for (name,) in requests_df.filter(needs_rewrite)
        .select(partition_value)
        .distinct()
        .collect()
    ]
    if not affected_dates:
        return None
    retained_df = apply_retention_policy(
        requests_df.filter(partition_value.isin(affected_dates)),
        expire_before,
        mask_before,
    )
    retained_df = retained_df.withColumn(DATE_COLUMN, F.col(DATE_COLUMN).cast("date"))
    replaced_dir = table.replace_partitions(
        retained_df, DATE_COLUMN, [f"{DATE_COLUMN}={name}" for name in affected_dates]
    )
    log.warning(
        "%s holds the requests that were expired or masked; erase it", replaced_dir
    )
    return replaced_dir


def _is_expired(expire_before: dt.date) -> Column:
    is_before_cutoff = dates.is_known_date(DATE_COLUMN) & (
        F.col(DATE_COLUMN) < dates.date_literal(expire_before)
    )
    return is_before_cutoff.eqNullSafe(True)


def _mask_client_ip(mask_before: dt.date) -> Column:
    is_recent = dates.is_known_date(DATE_COLUMN) & (
        F.col(DATE_COLUMN) >= dates.date_literal(mask_before)
    )
    return F.when(is_recent, F.col("client_ip")).otherwise(network.mask_ip("client_ip"))
