"""Tests for streaming jobs with late data, failures and restarts."""

import json
import random
import re
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hitmill.functions.dates import DAY, HOUR
from hitmill.jobs.report import read_report
from hitmill.operators.metrics import build_traffic_report
from hitmill.operators.sessions import sessionize
from hitmill.schemas import TABLE_SCHEMAS
from hitmill.sources.versioned import VersionedTable
from hitmill.streaming import monitors, report, sessions, staging, totals
from hitmill.streaming.sinks import run_available_now
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    delivery,
    make_request,
    log_line,
    staged,
    stopping_at_commit,
    write_log_file,
)


def expect_stop_exception():
    return pytest.raises(StreamingQueryException, match="Stop")


class FileStreamHarness:
    """Write batches to an input directory and restart a streaming job to process each one."""

    def __init__(self, spark, base_dir, table, job):
        self.spark = spark
        self.schema = TABLE_SCHEMAS[table]
        self.job = job
        self.inbox = base_dir / "inbox"
        self.table_path = f"{base_dir}/table"
        self.inbox.mkdir()
        self.numbers = count()

    def send(self, rows):
        pq.write_table(
            make_arrow_table(rows, self.schema), self.inbox / f"{next(self.numbers)}"
        )
        self.restart()

    def send_with_stop(self, rows, commit=1, after=True):
        with stopping_at_commit(commit, after), expect_stop_exception():
            self.send(rows)
        self.restart()

    def restart(self):
        stream_df = self.spark.readStream.schema(self.schema).parquet(str(self.inbox))
        run_available_now(self.job(stream_df, self.table_path))

    def result(self):
        return totals.read_current(self.spark, self.table_path)

    def rows_written(self):
        files = Path(self.table_path).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize("after", [False, True])
def test_stages_file_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, after
):
    def run_staging():
        run_available_now(
            staging.stage_arriving_files(spark, input_dir, f"{tmp_path}/staged")
        )

    input_dir = write_log_file(
        tmp_path / "inbox" / "a.log", [log_line(1), log_line(1), ""]
    )
    with stopping_at_commit(1, after), expect_stop_exception():
        run_staging()
    write_log_file(tmp_path / "inbox" / "b.log", [log_line(2)])
    run_staging()
    routes_df = VersionedTable(spark, f"{tmp_path}/staged").read().select("route")
    assert_rows_equal(routes_df, [("/page/1",), ("/page/1",), ("/page/2",)])


def test_upsert_keeps_latest_delivery(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "access_lines", staging.upsert_lines)
    harness.send(
        [delivery(1, second=9), delivery(2, second=0, line="cut"), delivery(3)]
    )
    harness.send_with_stop(
        [delivery(1, second=0, line="old"), delivery(2, second=5), delivery(4)]
    )
    expected = [(1, at(9)), (2, at(5)), (3, at(0)), (4, at(0))]
    actual_df = harness.result().select("line_id", "received_at", "route")
    assert_rows_equal(
        actual_df,
        [
            (line_id, received_at, f"/page/{line_id}")
            for line_id, received_at in expected
        ],
    )


@pytest.mark.parametrize("after", [False, True])
def test_report_updates_after_each_batch(spark, tmp_path, after):
    report_path = tmp_path / "report.json"

    def job(stream_df, table_path):
        return report.maintain_report(stream_df, table_path, str(report_path))

    harness = FileStreamHarness(spark, tmp_path, "staged_requests", job)
    first_batch = [
        make_request(client=f"c{n:02d}", route=f"/{n}", response_bytes=float(n))
        for n in range(12)
    ]
    harness.send(first_batch)
    assert json.loads(report_path.read_text())["distinct_clients"] == 12
    # The last client was outside the top ten, and its earlier request must still count.
    second_batch = [
        make_request(client="c11", http_status="400"),
        make_request(client=None, route=None),
    ]
    harness.send_with_stop(second_batch, after=after)
    assert_rows_equal(
        read_report(spark, str(report_path)),
        build_traffic_report(staged(spark, first_batch + second_batch)),
    )


def test_counts_client_once_across_batches_with_same_timestamp(spark, tmp_path):
    report_path = tmp_path / "report.json"

    def job(stream_df, table_path):
        return report.maintain_report(stream_df, table_path, str(report_path))

    harness = FileStreamHarness(spark, tmp_path, "staged_requests", job)
    harness.send([make_request(client="a")])
    with stopping_at_commit(1), expect_stop_exception():
        harness.send([make_request(client="a"), make_request(client="b")])
    # Overwrite the second batch's checkpoint timestamp to simulate the clock being set back.
    offsets_dir = Path(harness.table_path, "stream", "offsets")
    timestamp_pattern = r'"batchTimestampMs":\d+'
    (first_timestamp,) = re.findall(timestamp_pattern, (offsets_dir / "0").read_text())
    (offsets_dir / "1").write_text(
        re.sub(timestamp_pattern, first_timestamp, (offsets_dir / "1").read_text())
    )
    (offsets_dir / ".1.crc").unlink()
    harness.restart()
    assert json.loads(report_path.read_text())["distinct_clients"] == 2


def test_late_request_counts_in_both_sliding_windows(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, "staged_requests", monitors.status_windows
    )
    harness.send(
        [
            make_request(299),
            make_request(90 * DAY, http_status=None, response_bytes=None),
        ]
    )
    harness.send_with_stop([make_request(300)])
    expected = [
        (at(-300), "2xx", 1, 10.0),
        (at(0), "2xx", 2, 20.0),
        (at(300), "2xx", 1, 10.0),
    ]
    expected += [(at(90 * DAY - offset), "other", 1, None) for offset in (0, 300)]
    assert_rows_equal(harness.result(), expected)


def test_late_requests_extend_and_merge_sessions_across_partitions(spark, tmp_path):
    def job(stream_df, table_path):
        return sessions.maintain_sessions(stream_df, table_path, period_hours=1)

    harness = FileStreamHarness(spark, tmp_path, "staged_requests", job)
    long_session = [make_request(second, "b") for second in range(0, 9 * HOUR, 1_800)]
    first_batch = [
        make_request(0),
        make_request(3_600),
        make_request(5_401),
        make_request(DAY),
        *long_session,
    ]
    late_batch = [
        make_request(1_800),
        make_request(60, "b"),
        make_request(-1_800, "b"),
        make_request(client=None),
    ]
    harness.send(first_batch)
    harness.send_with_stop(late_batch)
    expected_df = sessionize(staged(spark, first_batch + late_batch)).drop(
        "distinct_routes", "bytes_sum"
    )
    assert expected_df.count() == 4
    assert_rows_equal(harness.result(), expected_df)


@pytest.mark.parametrize("commit", [1, 2])
def test_late_requests_trigger_rate_alert_with_final_count(spark, tmp_path, commit):
    def job(stream_df, table_path):
        return monitors.rate_alerts(stream_df, table_path, limit=3)

    harness = FileStreamHarness(spark, tmp_path, "staged_requests", job)
    harness.send(
        [
            make_request(0),
            make_request(59),
            make_request(60),
            make_request(0, "b"),
            *[make_request(90 * DAY)] * 3,
        ]
    )
    harness.send_with_stop(
        [make_request(1), make_request(1), make_request(1, "b")], commit
    )
    assert_rows_equal(harness.result(), [("a", at(0), 4), ("a", at(90 * DAY), 3)])


def test_later_batch_clears_null_rate_warning(spark, tmp_path):
    def job(stream_df, table_path):
        return monitors.field_quality(stream_df, table_path, max_null_pct=50)

    harness = FileStreamHarness(spark, tmp_path, "access_lines", job)
    harness.send([delivery(1, line="cut"), delivery(2, line="")])
    assert_rows_equal(
        harness.result().filter("column_name = 'c7'"), [(at(0), "c7", 1, 1, True)]
    )
    harness.send_with_stop([delivery(3, second=HOUR - 1)])
    assert_rows_equal(
        harness.result().filter("column_name = 'c7'"), [(at(0), "c7", 2, 1, False)]
    )


def test_new_client_is_listed_once_with_earliest_arrival_time(spark, tmp_path):
    def job(stream_df, table_path):
        history_df = staged(
            spark, [make_request(client="10.0.0.1"), make_request(client=None)]
        )
        return monitors.new_clients(stream_df, history_df, table_path)

    harness = FileStreamHarness(spark, tmp_path, "access_lines", job)
    harness.send([delivery(1), delivery(2, second=9)])
    harness.send_with_stop([delivery(2, second=4), delivery(3, line=" no client")])
    assert_rows_equal(harness.result(), [("10.0.0.2", at(4), 2)])


def test_stream_fails_when_table_is_replaced_externally(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, "staged_requests", monitors.status_windows
    )
    harness.send([make_request(0)])
    VersionedTable(spark, harness.table_path).replace(harness.result())
    with pytest.raises(StreamingQueryException, match="TableConflictError"):
        harness.send([make_request(1)])


@pytest.mark.parametrize("job", [monitors.rate_alerts, sessions.maintain_sessions])
def test_single_late_request_writes_at_most_two_rows(spark, tmp_path, job):
    harness = FileStreamHarness(spark, tmp_path, "staged_requests", job)
    history = [make_request(i * 61, f"c{i % 100}") for i in range(5_000)]
    harness.send(history + [make_request(0, "c0")] * 30)
    initial_row_count = harness.rows_written()
    harness.send([make_request(1, "c0")])
    assert initial_row_count >= 5_000
    assert harness.rows_written() == initial_row_count + 2
    assert harness.result().filter("requests = 32").count() == 1


def test_repeat_request_from_new_client_writes_one_row(spark, tmp_path):
    def job(stream_df, table_path):
        history_df = staged(
            spark, [make_request(client=f"old{i}") for i in range(2_000)]
        )
        return monitors.new_clients(stream_df, history_df, table_path)

    harness = FileStreamHarness(spark, tmp_path, "access_lines", job)
    harness.send([delivery(i, line=f"new{i}") for i in range(2_000)])
    initial_row_count = harness.rows_written()
    harness.send([delivery(1, line="new1"), delivery(2, line="old1")])
    assert harness.rows_written() == initial_row_count + 1
    assert harness.result().count() == 2_000


def test_compaction_limits_folder_count_and_preserves_sessions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "FOLD_AT", 2)
    harness = FileStreamHarness(
        spark, tmp_path, "staged_requests", sessions.maintain_sessions
    )
    rng = random.Random(1)
    batches = [
        [make_request(rng.randrange(9 * HOUR), rng.choice("ab")) for _ in range(6)]
        for _ in range(7)
    ]
    for batch_index, batch in enumerate(batches):
        send = harness.send_with_stop if batch_index == 2 else harness.send
        send(batch)
    expected_df = sessionize(staged(spark, sum(batches, []))).drop(
        "distinct_routes", "bytes_sum"
    )
    assert_rows_equal(harness.result(), expected_df)
    assert len(VersionedTable(spark, harness.table_path).version.folders) <= 4
