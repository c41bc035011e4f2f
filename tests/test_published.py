"""Tests for publishing and retention of tables that external tools read by path. All rows are synthetic."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest

from hitmill.errors import MissingInputError, TableConflictError
from hitmill.functions.dates import DAY, UNKNOWN_DATE
from hitmill.jobs.retention import enforce_retention, apply_retention_policy
from hitmill.jobs.staging import stage_log
from hitmill.sources import files
from hitmill.sources.published import PublishedTable
from tests.support import (
    Stop,
    assert_rows_equal,
    at,
    make_request,
    log_line,
    staged,
    write_log_file,
)

RETENTION_CUTOFFS = at(DAY).date(), at(2 * DAY).date()
REQUEST_ROWS = [make_request(day * DAY, f"10.0.0.{day + 1}") for day in range(3)]
REQUEST_ROWS += [
    make_request(client="10.0.0.9", request_date=date) for date in (None, UNKNOWN_DATE)
]
EXPECTED_RETAINED_ROWS = [
    ("10.0.0.0", date) for date in (RETENTION_CUTOFFS[0], None, UNKNOWN_DATE)
] + [("10.0.0.3", RETENTION_CUTOFFS[1])]


@contextmanager
def stopping_after_moves(allowed):
    original_move, move_counter = files.move, count()

    def move_or_fail(spark, names, source, target):
        for name in names:
            if next(move_counter) == allowed:
                raise Stop
            original_move(spark, [name], source, target)

    with patch.object(files, "move", move_or_fail), pytest.raises(Stop):
        yield


@pytest.fixture
def table(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/staged")
    table.replace(staged(spark, REQUEST_ROWS), "request_date")
    return table


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_external_readers_see_only_latest_staging_run(spark, tmp_path, table_format):
    log_dir = write_log_file(tmp_path / "logs" / "a.log", map(log_line, range(60)))
    path = f"{tmp_path}/t"
    previous_df = stage_log(
        spark, log_dir, path, table_format=table_format, partition_by="http_status"
    )
    latest_df = stage_log(spark, log_dir, path, table_format=table_format)
    assert (
        previous_df.dtypes
        == latest_df.dtypes
        == spark.read.load(path, table_format).dtypes
    )
    assert latest_df.count() == spark.read.load(path, table_format).count() == 60
    records = ds.dataset(path, format=table_format).to_table().to_pylist()
    assert_rows_equal(latest_df, [record.values() for record in records])
    assert PublishedTable(spark, path).notes["screen"]["row_count"] == 60


@pytest.mark.parametrize("moves", [0, 2, 5])
def test_rerun_after_interrupted_replace_leaves_only_new_rows(spark, table, moves):
    with stopping_after_moves(moves):
        table.replace(spark.range(9))
    table.replace(spark.range(2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_failed_write_preserves_existing_table(spark, table):
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(9).filter("assert_true(id < 5, 'on purpose') IS NULL")
        )
    assert table.read().count() == len(REQUEST_ROWS)


def test_rejects_non_table_directory(spark, tmp_path):
    log_dir = write_log_file(tmp_path / "logs" / "a.log", ["keep me"])
    with pytest.raises(TableConflictError, match="a.log"):
        PublishedTable(spark, log_dir).replace(spark.range(1))
    with pytest.raises(TableConflictError, match="not divided"):
        enforce_retention(PublishedTable(spark, log_dir), *RETENTION_CUTOFFS)
    with pytest.raises(MissingInputError):
        enforce_retention(
            PublishedTable(spark, f"{tmp_path}/absent"), *RETENTION_CUTOFFS
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["logs", "a.log"]


def test_client_ips_are_masked_by_address_family(spark):
    masked_by_ip = {
        "010.1.2.255": "010.1.2.0",
        "2001:DB8:1:a::5": "2001:DB8:1::",
        "10.1.2.256": None,
    }
    masked_by_ip |= dict.fromkeys(
        ["2001:db8::1", "host.example", " 10.0.0.1", "10.0.0.1\n", None]
    )
    masked_df = apply_retention_policy(
        staged(spark, [make_request(DAY, client) for client in masked_by_ip]),
        *RETENTION_CUTOFFS,
    )
    assert_rows_equal(masked_df.select("client_ip"), zip(masked_by_ip.values()))
    assert_rows_equal(apply_retention_policy(masked_df, *RETENTION_CUTOFFS), masked_df)


@pytest.mark.parametrize("moves", [None, 1, 5])
def test_retention_skips_recent_partitions_and_recovers_from_interruption(
    spark, table, tmp_path, moves
):
    recent_files = {
        file for file in table.read().inputFiles() if str(RETENTION_CUTOFFS[1]) in file
    }
    if moves is not None:
        with stopping_after_moves(moves):
            enforce_retention(table, *RETENTION_CUTOFFS)
    enforce_retention(table, *RETENTION_CUTOFFS)
    assert_rows_equal(
        table.read().select("client_ip", "request_date"), EXPECTED_RETAINED_ROWS
    )
    assert recent_files < set(table.read().inputFiles())
    stored = ds.dataset(
        list(map(str, (tmp_path / "staged").rglob("*.parquet")))
    ).to_table()
    assert set(stored["client_ip"].to_pylist()) == {"10.0.0.0", "10.0.0.3"}
    assert enforce_retention(table, *RETENTION_CUTOFFS) is None
