"""Tests for the CLI, using the shared test Spark session."""

import json

import pytest

from hitmill.cli import main
from hitmill.plans.catalog import discover_queries
from hitmill.sources.versioned import VersionedTable
from tests.support import (
    delivery,
    make_df,
    make_request,
    log_line,
    staged,
    write_log_file,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def logs(tmp_path):
    timestamp_template = "[0{}/Mar/2024:10:00:{:02d} +0100]"
    lines = [
        log_line(i, stamp=timestamp_template.format(i % 2 + 1, i)) for i in range(30)
    ]
    return write_log_file(tmp_path / "logs" / "a.log", lines)


def test_run_prints_saved_report_and_logs_json(run, logs, tmp_path):
    log_path = tmp_path / "run.log"
    report_path = tmp_path / "report.json"
    stdout = run("--log-file", log_path, "run", logs, tmp_path / "staged", report_path)
    assert stdout == report_path.read_text()
    assert json.loads(stdout)["distinct_clients"] == 9
    records = [json.loads(line) for line in log_path.read_text().splitlines()]
    assert records[0]["details"]["too_few_values"] == ["c1", "c2", "c4"]


def test_screen_uses_thresholds_from_cli_options(run, logs):
    record = json.loads(run("screen", logs, "--variety-limit", 6))
    assert record["too_few_values"] == ["c1", "c2", "c4", "c6"]


@pytest.mark.parametrize("command", ["load", "follow"])
def test_incremental_ingestion_continues_after_compaction(
    spark, run, logs, tmp_path, command
):
    table_path = tmp_path / "staged"
    run(command, logs, table_path)
    run("compact", table_path)
    assert len(run("superseded", table_path).splitlines()) == 1
    write_log_file(tmp_path / "logs" / "b.log", [log_line(1)])
    run(command, logs, table_path)
    run("compact", table_path, "--date", "2024-03-02")
    assert VersionedTable(spark, str(table_path)).read().count() == 31


def test_access_lines_are_validated_merged_and_restaged(spark, run, tmp_path):
    lines_path, table_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("lines", "staged", "rejected")
    )
    make_df(
        spark, [delivery(1), delivery(2, line="cut")], "access_lines"
    ).write.parquet(lines_path)
    run("validate", lines_path, table_path, quarantine_path)
    assert [
        VersionedTable(spark, path).read().count()
        for path in (table_path, quarantine_path)
    ] == [1, 1]
    run("merge", lines_path, table_path)
    assert VersionedTable(spark, table_path).read().count() == 2
    run("restage", lines_path, table_path)
    assert "requested_at_utc" in VersionedTable(spark, table_path).read().columns


def test_report_reads_externally_written_table(spark, run, tmp_path):
    staged(spark, [make_request()]).write.orc(f"{tmp_path}/table")
    stdout = run(
        "report", tmp_path / "table", tmp_path / "report.json", "--format", "orc"
    )
    assert json.loads(stdout)["bytes_sum"] == 10


def test_named_queries_are_listed_and_run(spark, run, sample_dir, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        discover_queries()
    )
    run("query", "top_6_endpoints", sample_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 6


def test_missing_input_exits_with_error_and_writes_no_output(spark, tmp_path, capsys):
    assert (
        main(["run", *(f"{tmp_path}/{name}" for name in ("logs", "staged", "report"))])
        == 1
    )
    assert "the input does not exist" in json.loads(capsys.readouterr().err)["message"]
    assert not list(tmp_path.iterdir())


def test_stages_unversioned_table_by_date_and_applies_retention(
    spark, run, logs, tmp_path
):
    table_path = tmp_path / "staged"
    run(
        "stage",
        logs,
        table_path,
        "--format",
        "orc",
        "--partition-by",
        "request_date",
        "--iso-dates",
    )
    backup_path = run(
        "retain", table_path, "2024-03-02", "2024-03-03", "--format", "orc"
    ).strip()
    assert spark.read.orc(backup_path).count() == 30
    assert spark.read.orc(str(table_path)).groupBy("client_ip").count().collect() == [
        ("10.0.0.0", 15)
    ]


def test_stages_combined_format_log(spark, run, tmp_path):
    line = f'{log_line(1)} "http://site.test/a" "Browser"'
    make_df(spark, [(1, line)], "combined_lines").write.parquet(f"{tmp_path}/lines")
    run("stage-combined", tmp_path / "lines", tmp_path / "staged", "site.test")
    assert (
        VersionedTable(spark, f"{tmp_path}/staged").read().first().referrer_route
        == "/a"
    )
