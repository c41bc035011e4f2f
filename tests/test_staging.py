"""Tests for the jobs that overwrite the staged table. All log lines are synthetic."""

import datetime as dt
import zipfile

import pytest
from pyspark.errors import SparkRuntimeException

from hitmill.errors import ArchiveError, MissingInputError, RequiredFieldError
from hitmill.functions.dates import parse_iso_date
from hitmill.jobs import loading, report, staging
from hitmill.operators.parsing import DateFormat
from hitmill.sources.versioned import VersionedTable
from hitmill.streaming.sinks import run_available_now
from hitmill.streaming.staging import stage_arriving_files
from tests.support import assert_rows_equal, delivery, make_df, log_line, write_log_file

LINES = [log_line(number) for number in range(30)]


def test_missing_input_writes_nothing(spark, tmp_path):
    with pytest.raises(MissingInputError):
        staging.stage_log(spark, f"{tmp_path}/logs", f"{tmp_path}/staged")
    assert not list(tmp_path.iterdir())


def test_required_field_validation_failure_writes_nothing(spark, tmp_path):
    lines = [log_line(number, status="200") for number in range(30)]
    log_dir = write_log_file(
        tmp_path / "logs" / "a.log", [*lines, log_line(0, status="200", size="")]
    )
    with pytest.raises(
        RequiredFieldError, match=r"c6 \(too_few_values\), c7 \(too_many_nulls\)"
    ):
        staging.stage_log(spark, log_dir, f"{tmp_path}/staged")
    assert not (tmp_path / "staged").exists()


def test_screening_results_are_stored_in_table_metadata(spark, tmp_path):
    staging.stage_log(
        spark, write_log_file(tmp_path / "logs" / "a.log", LINES), f"{tmp_path}/staged"
    )
    metadata = VersionedTable(spark, f"{tmp_path}/staged").version.notes["screen"]
    assert (metadata["too_many_nulls"], metadata["too_few_values"]) == (
        [],
        ["c1", "c2", "c4"],
    )
    assert list(metadata["profile"]) == ["c0", "c3", "c5", "c6", "c7"]
    expected = {
        "null_count": 0,
        "null_pct": 0.0,
        "distinct_count": 9,
        "distinct_pct": 30.0,
    }
    assert metadata["profile"]["c0"] == expected


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    log_dir = write_log_file(tmp_path / "logs" / "a.log", LINES)
    path = f"{tmp_path}/staged"
    previous_rows = staging.stage_log(spark, log_dir, path, strict=True).collect()
    write_log_file(
        tmp_path / "logs" / "b.log", [log_line(1, stamp="[31/Apr/2024:10:00:00 +0100]")]
    )
    with pytest.raises(SparkRuntimeException, match="malformed log date"):
        staging.stage_log(spark, log_dir, path, strict=True)
    assert_rows_equal(VersionedTable(spark, path).read(), previous_rows)
    assert staging.stage_log(spark, log_dir, path).count() == len(LINES) + 1


def test_every_line_is_either_staged_or_quarantined(spark, tmp_path):
    rows = [
        delivery(1),
        delivery(1),
        delivery(2, line="cut"),
        delivery(2),
        delivery(3, line=""),
    ]
    accepted, rejected = staging.stage_with_quarantine(
        make_df(spark, rows, "access_lines"),
        f"{tmp_path}/staged",
        f"{tmp_path}/quarantine",
    )
    assert_rows_equal(
        accepted.select("line_id", "route"), [(1, "/page/1")] * 2 + [(2, "/page/2")]
    )
    assert_rows_equal(
        rejected, [(2, "a.log", "cut", "missing_field"), (3, "a.log", "", "blank")]
    )


def test_restaging_replaces_rows_and_schema(spark, tmp_path):
    log_dir = write_log_file(tmp_path / "logs" / "a.log", LINES)
    path = f"{tmp_path}/staged"
    staging.stage_log(spark, log_dir, path, partition_by="weekday")
    staging.restage_exact(make_df(spark, [delivery(3)], "access_lines"), path)
    staged_df = VersionedTable(spark, path).read()
    assert "weekday" not in staged_df.columns
    assert_rows_equal(
        staged_df.select("line_id", "status_code", "response_bytes"), [(3, 400, 103)]
    )


def test_staging_parses_dates_from_iso_timestamps(spark, tmp_path):
    lines = [
        log_line(n, stamp=f"at|[2024-04-02]|10:00:{n:02d} +0100") for n in range(30)
    ]
    log_dir = write_log_file(tmp_path / "logs" / "a.log", lines)
    date_format = DateFormat("|", 1, parse_iso_date)
    staged_df = staging.stage_log(
        spark, log_dir, f"{tmp_path}/staged", strict=True, date_form=date_format
    )
    assert_rows_equal(
        staged_df.select("request_date", "weekday"), [(dt.date(2024, 4, 2), "Ter")] * 30
    )


def test_archives_are_never_staged(spark, tmp_path):
    log_dir = write_log_file(tmp_path / "logs" / "a.log", LINES)
    path = f"{tmp_path}/staged"
    with zipfile.ZipFile(tmp_path / "logs" / "b.ZIP", "w") as archive:
        archive.writestr("b.log", LINES[0])
    for job in (staging.stage_log, loading.load_unseen_files):
        with pytest.raises(ArchiveError, match="b.ZIP"):
            job(spark, log_dir, path)
    assert not (tmp_path / "staged").exists()
    run_available_now(stage_arriving_files(spark, log_dir, path))
    assert VersionedTable(spark, path).read().count() == len(LINES)
