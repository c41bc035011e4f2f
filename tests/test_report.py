"""Tests for the traffic report and the job that builds it from log files."""

import json
import math

import pytest

from hitmill.jobs.report import publish_report, run_access_log_job
from hitmill.operators import metrics
from tests.support import (
    assert_rows_equal,
    make_request,
    log_line,
    staged,
    write_log_file,
)

REQUEST_ROWS = [
    make_request(
        client="b", route="/x", http_status="400", weekday="Ter", response_bytes=1.0
    ),
    make_request(
        client="a", route="/x", http_status="400", weekday="Qua", response_bytes=None
    ),
    make_request(
        client=None, route="", http_status="404", weekday="Ter", response_bytes=8.0
    ),
    make_request(
        client=None, route=None, http_status="400", weekday=None, response_bytes=0.0
    ),
]


def test_report_is_single_indented_json_document_with_sorted_keys(spark, tmp_path):
    path = tmp_path / "report.json"
    path.write_text("an earlier report")
    publish_report(staged(spark, REQUEST_ROWS), str(path))
    expected = {
        "bytes_avg": 3.0,
        "bytes_max": 8.0,
        "bytes_min": 0.0,
        "bytes_sum": 9.0,
        "distinct_clients": 3,
        "top_10_clients": [
            {"client_ip": "a", "requests": 1},
            {"client_ip": "b", "requests": 1},
            {"client_ip": None, "requests": 0},
        ],
        "top_6_endpoints": [
            {"requests": 2, "route": "/x"},
            {"requests": 1, "route": ""},
            {"requests": 0, "route": None},
        ],
        "worst_weekday_400": [{"requests": 1, "weekday": "Qua"}],
    }
    assert path.read_text() == json.dumps(expected, indent=4) + "\n"


def test_report_round_trips_through_json(spark, tmp_path):
    edge_case_rows = [
        make_request(client='"🌱\n', response_bytes=math.nan),
        make_request(response_bytes=-math.inf),
    ]
    requests = staged(spark, REQUEST_ROWS + edge_case_rows)
    published_df = publish_report(requests, f"{tmp_path}/[a] b/report.json")
    assert_rows_equal(published_df, metrics.build_traffic_report(requests))


def test_report_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        publish_report(staged(spark, REQUEST_ROWS), str(tmp_path))


def test_job_is_idempotent_across_line_order_and_file_splits(spark, tmp_path):
    lines = [log_line(number) for number in range(60)]
    output_paths = (f"{tmp_path}/staged", f"{tmp_path}/report.json")
    single_file_dir = write_log_file(tmp_path / "whole" / "all.log", lines)
    first_report = run_access_log_job(spark, single_file_dir, *output_paths).collect()
    write_log_file(tmp_path / "split" / "a.log", lines[:20:-1])
    multi_file_dir = write_log_file(tmp_path / "split" / "b.log", lines[:21])
    assert_rows_equal(
        run_access_log_job(spark, multi_file_dir, *output_paths), first_report
    )
    assert ("bytes_sum", 1, None, sum(range(100, 160))) in first_report
