"""Tests for named queries on ties, nulls and boundary values, with hand-computed expected results.

All requests and log lines, including the malformed ones, are synthetic.
"""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from hitmill.functions.dates import DAY, HOUR, UNKNOWN_DATE, WEEK
from hitmill.plans.catalog import discover_queries
from hitmill.schemas import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    delivery,
    make_request,
    log_line,
)


def day(offset_days):
    """Return the date `offset_days` days after the first Monday."""
    return at(offset_days * DAY).date()


def make_combined_log_row(
    second, route, referrer="-", client="a", size=10, status="200"
):
    timestamp = f"[{at(second):%d/%b/%Y:%H:%M:%S} +0100]"
    line = f'{client} - - {timestamp} "GET {route} HTTP/1.1" {status} {size}'
    return second, f'{line} "{referrer}" "Browser \\"X\\""'


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, rows, table="staged_requests", schema_ddl=None):
        schema = StructType.fromDDL(schema_ddl) if schema_ddl else TABLE_SCHEMAS[table]
        pq.write_table(make_arrow_table(rows, schema), tmp_path / f"{table}.parquet")
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_status_filter(run):
    statuses = [
        "400",
        " +0400 ",
        "400\0",
        "\x7f400",
        "\n400",
        "4000",
        "-400",
        "400.0",
        None,
    ]
    actual_df = run(
        "status_filter", [make_request(http_status=status) for status in statuses]
    )
    assert_rows_equal(actual_df.select("http_status"), [("400",), (" +0400 ",)])


def test_daily_traffic(run):
    rows = [
        make_request(0, http_status="+400"),
        make_request(1, None, response_bytes=30.0),
    ]
    rows += [
        make_request(2, None, response_bytes=None),
        make_request(request_date=None, response_bytes=None),
    ]
    expected = [
        (day(0), 3, 2, 40.0, 30.0, 10.0, 20.0, 1),
        (None, 1, 1, None, None, None, None, 0),
    ]
    assert_rows_equal(run("daily_traffic", rows), expected)


def test_daily_top_pages(run):
    routes = [
        "/z",
        "/z",
        "/b",
        "/B",
        "/a.php",
        "/v1.0/",
        "/é",
        "/c",
        "/x.css",
        "y",
        None,
    ]
    actual_df = run(
        "daily_top_pages",
        [
            *(make_request(route=r) for r in routes),
            make_request(request_date=UNKNOWN_DATE),
        ],
    )
    ties = [
        (rank, r, 1, 0.125)
        for rank, r in enumerate(["/B", "/a.php", "/b", "/c", "/v1.0/"], 2)
    ]
    assert_rows_equal(
        actual_df, [(day(0), *row) for row in [(1, "/z", 2, 0.25), *ties]]
    )


def test_weekday_hour_errors(run):
    rows = [
        make_request(HOUR - 1, http_status="404"),
        make_request(0, http_status="4040"),
    ]
    rows += [make_request(HOUR, http_status=None)]
    rows += [make_request(request_time="24:00:00"), make_request(weekday=None)]
    assert_rows_equal(
        run("weekday_hour_errors", rows), [("Seg", 0, 2, 1, 0.5), ("Seg", 1, 1, 0, 0.0)]
    )


def test_traffic_cube(run):
    actual_df = run(
        "traffic_cube",
        [make_request(verb=None), make_request(client=None, response_bytes=None)],
    )
    verb_groups = [(0, None, 1, 1, 10.0), (0, "GET", 1, 0, None), (2, None, 2, 1, 10.0)]
    date_status_groups = [
        (0, day(0), "2xx"),
        (1, day(0), None),
        (4, None, "2xx"),
        (5, None, None),
    ]
    expected = [
        (verb_bit + date_status_bits, date, verb, status, *metrics)
        for verb_bit, verb, *metrics in verb_groups
        for date_status_bits, date, status in date_status_groups
    ]
    assert_rows_equal(actual_df, expected)


def test_weekly_route_movers(run):
    rows = [make_request(WEEK - 1, route=r) for r in ("/gone", "/gone", "/same", "/up")]
    rows += [
        make_request(WEEK, route=r)
        for r in ("/New", "/New", "/same", "/up", "/up", None)
    ]
    expected = [(1, "/New", 2, 0, 2), (2, "/gone", 0, 2, -2), (3, "/up", 2, 1, 1)]
    actual_df = run("weekly_route_movers", [*rows, make_request(3 * WEEK)])
    assert_rows_equal(actual_df, [(day(7), *row) for row in expected])


def test_traffic_spike_hours(run):
    rows = [
        make_request(week * WEEK + hour * HOUR) for week in (0, 1) for hour in (0, 1)
    ]
    rows += [make_request(2 * WEEK, client) for client in ("b", "B", None, None)]
    rows += [make_request(2 * WEEK + HOUR)] * 3
    assert_rows_equal(run("traffic_spike_hours", rows), [(at(2 * WEEK), 4, 1.0, "B")])


def test_route_health(run):
    rows = [make_request(http_status=status) for status in ("404", "503", "40x", None)]
    rows += [
        make_request(client=None, route="", response_bytes=None),
        make_request(route=None),
    ]
    expected = [("/", 4, 1, 1, 1, 0.5, 40.0), ("", 1, 0, 0, 0, 0.0, None)]
    assert_rows_equal(run("route_health", rows), expected)


def test_route_template_traffic(run):
    routes = [
        "/u/7/",
        "/u/7/",
        "/u/" + "1" * 16 + "/",
        "/" + "aF" * 8,
        "/" + "a" * 15,
        "/٣",
        None,
    ]
    expected = [
        ("/u/{id}/", 3, 2, 1),
        *((t, 1, 1, 1) for t in ("/{token}", "/" + "a" * 15, "/٣")),
    ]
    assert_rows_equal(
        run("route_template_traffic", [make_request(route=route) for route in routes]),
        expected,
    )


def test_endpoint_latency(run):
    rows = [
        ("/a/1", 53.6),
        ("/a/2", 0.1),
        ("/a/2", 53.600000001),
        ("/a/3", None),
        (None, 1.0),
    ]
    actual_df = run(
        "endpoint_latency", rows, "proxy_records", "route string, duration_ms double"
    )
    mean = pytest.approx(107.300000001 / 3)
    assert actual_df.collect() == [
        ("/a/{id}", 3, mean, 53.6, 53.600000001, 53.600000001)
    ]


def test_bytes_by_file_type(run):
    rows = [
        make_request(route="/a.b.JS" if n % 2 else ".js", response_bytes=float(n))
        for n in range(1, 21)
    ]
    rows += [
        make_request(route="/a.sixsix"),
        make_request(route="/a.js", response_bytes=None),
        make_request(route=None),
    ]
    expected = [
        ("js", 20, 210.0, 10.0, 19.0, 20.0),
        ("(none)", 1, 10.0, 10.0, 10.0, 10.0),
    ]
    assert_rows_equal(run("bytes_by_file_type", rows), expected)


def test_query_parameter_usage(run):
    requests = [
        "GET /q?a=1&a=2&b x",
        "GET /q?=x&&b=&a=1=2?",
        "GET /q x?a=9",
        "GET  /q?a=9",
        None,
    ]
    actual_df = run(
        "query_parameter_usage",
        [{"c5": request} for request in requests],
        "access_fields",
    )
    assert_rows_equal(actual_df, [("/q", "a", 2, 3), ("/q", "b", 2, 1)])


def test_client_activity(run):
    rows = [
        make_request(0),
        make_request(1, route=None),
        make_request(2 * DAY, route="/b"),
        make_request(request_date=UNKNOWN_DATE),
    ]
    rows += [
        make_request(0, "A", None, request_date=None, response_bytes=None),
        make_request(client=None),
    ]
    expected = [("a", 4, 2, 40.0, day(0), day(2), 2), ("A", 1, 0, None, None, None, 0)]
    assert_rows_equal(run("client_activity", rows), expected)


def test_scanner_clients(run):
    def make_scan_requests(client, missing_route_count, success_count):
        not_found_requests = [
            make_request(0, client, f"/{n % missing_route_count}", http_status="404")
            for n in range(10)
        ]
        return not_found_requests + [make_request(0, client)] * success_count

    rows = (
        make_scan_requests("half", 10, 10)
        + make_scan_requests("under", 10, 11)
        + make_scan_requests("nine", 9, 0)
    )
    assert_rows_equal(
        run("scanner_clients", rows + make_scan_requests(None, 10, 0)),
        [("half", day(0), 20, 10, 10)],
    )


def test_rolling_active_clients(run):
    rows = [
        make_request(0),
        make_request(0, None),
        *(make_request(offset_days * DAY, "b") for offset_days in (6, 7, 27, 28)),
    ]
    expected = [(0, 1, 1, 1, 1), (6, 1, 2, 2, 1), (7, 1, 1, 2, 0)]
    expected += [(27, 1, 1, 2, 0), (28, 1, 1, 1, 0)]
    assert_rows_equal(
        run("rolling_active_clients", rows),
        [(day(n), *metrics) for n, *metrics in expected],
    )


def test_weekly_client_retention(run):
    rows = [
        make_request(0),
        make_request(2 * WEEK),
        make_request(2 * WEEK),
        make_request(WEEK - 1, "b"),
        make_request(WEEK, "c"),
        make_request(0, None),
    ]
    expected = [(day(0), 0, 2, 1.0), (day(0), 2, 1, 0.5), (day(7), 0, 1, 1.0)]
    assert_rows_equal(run("weekly_client_retention", rows), expected)


def test_page_transitions(run):
    rows = [
        make_request(0, route="/a"),
        make_request(0, route="/a"),
        make_request(1, route="/x.css"),
        make_request(1_800, route="/b"),
    ]
    rows += [
        make_request(3_601, route="/c", line_id=9),
        make_request(3_601, route="/a", line_id=8),
    ]
    rows += [
        make_request(3_602, route="/d", http_status="404"),
        make_request(0, "b", "/b"),
        make_request(0, "b", "/a"),
    ]
    assert_rows_equal(
        run("page_transitions", rows), [("/a", "/b", 2, 2 / 3), ("/a", "/c", 1, 1 / 3)]
    )


def test_entry_exit_pages(run):
    rows = [
        make_request(0),
        make_request(1, route="/b"),
        make_request(1_801),
        make_request(3_602, route="/b"),
        make_request(3_602, route="/b"),
    ]
    assert_rows_equal(
        run("entry_exit_pages", rows), [("/", 2, 1, 1, 0), ("/b", 3, 1, 1, 1)]
    )


def test_related_pages(run):
    pages_by_client = {"one": "apqb", "two": "ba", "three": "ac", "four": "axxxc"}
    rows = [
        make_request(n, client, f"/{page}")
        for client in pages_by_client
        for n, page in enumerate(pages_by_client[client])
    ]
    assert_rows_equal(
        run("related_pages", rows), [("/a", 1, "/b", 2), ("/b", 1, "/a", 2)]
    )


def test_profile_by_date(run):
    rows = (
        [make_request(route=None)] * 19
        + [make_request(route="")]
        + [make_request()] * 1_980
    )
    rows += [make_request(route=None, request_date=None)] + [
        make_request(request_date=None)
    ] * 104
    actual_df = (
        run("profile_by_date", rows).filter("column_name = 'route'").drop("column_name")
    )
    assert_rows_equal(
        actual_df, [(day(0), 2_000, 19, 2, False), (None, 105, 1, 1, True)]
    )


def test_profile_frequent_values(run):
    values = ["z", "z", "", "-", *"abcdefgh", None, None, None, None]
    actual_df = run(
        "profile_frequent_values", [{"c2": value} for value in values], "access_fields"
    )
    ties = [
        ("c2", rank, value, 1, 0.0625)
        for rank, value in enumerate(["", "-", *"abcdefg"], 2)
    ]
    assert_rows_equal(actual_df, [("c2", 1, "z", 2, 0.125), *ties])


def test_profile_value_shapes(run):
    values = ["[5/mar/24", "[05/Mar/2024", "9é9", None]
    actual_df = run(
        "profile_value_shapes", [{"c3": value} for value in values], "access_fields"
    )
    expected = [
        ("c3", "[9/a/9", 2, "[05/Mar/2024"),
        ("c3", "9é9", 1, "9é9"),
        ("c3", None, 1, None),
    ]
    assert_rows_equal(
        actual_df,
        expected + [(name, None, 4, None) for name in ("c0", "c4", "c6", "c7")],
    )


def test_profile_drift(run):
    rows = [make_request(0, route=route) for route in ("/", "/lost")] + [
        make_request(3 * WEEK)
    ]
    rows += [make_request(WEEK, route=route) for route in ("/", "/new", None, None)]
    no_drift_rows = [
        (name, day(7), 0.0, 0, 0) for name in ("client_ip", "http_status", "verb")
    ]
    assert_rows_equal(
        run("profile_drift", rows), [("route", day(7), 0.75, 2, 1), *no_drift_rows]
    )


def test_audit_log_files(run):
    rows = [delivery(1, 5), delivery(1, 0, "cut"), delivery(2, 4), delivery(4, 3)]
    rows += [delivery(6, 3)] * 2
    assert_rows_equal(
        run("audit_log_files", rows, "access_lines"), [("a.log", 6, 4, 2, 1, 1)]
    )


def test_shipping_delays(run):
    line = log_line(0, stamp="[04/Mar/2024:01:00:10 +0100]")
    rows = [delivery(1, second, line) for second in (7, 15, 15, 110)] + [
        delivery(2, line="cut")
    ]
    assert_rows_equal(
        run("shipping_delays", rows, "access_lines"), [(day(0), 4, 5, 100, 100, 100)]
    )


def test_dedupe_reshipped_lines(run):
    rows = [delivery(1, 5, "ab"), delivery(1, 5, "a"), *[delivery(1, 0, "z")] * 2]
    rows += [delivery(2, 0, "ab"), delivery(2, 1, "")]
    expected = [(1, "ab", at(5), 4, 3), (2, "", at(1), 2, 2)]
    assert_rows_equal(run("dedupe_reshipped_lines", rows, "access_lines"), expected)


def test_stage_with_date_converter(run):
    timestamps = [
        "[2024-04-02T10:11:12",
        "[2024-02-30T10:11:12",
        "[2024-04-02t10",
        "2024-04-02T10",
    ]
    lines = [
        log_line(0, client=timestamp, stamp=f"{timestamp} +0100]")
        for timestamp in timestamps
    ]
    rows = [*map(delivery, range(30)), *(delivery(0, line=line) for line in lines)]
    actual_df = run("stage_with_date_converter", rows, "access_lines").filter(
        "request_time IS NULL"
    )
    dates = [
        (dt.date(2024, 4, 2), "Ter"),
        (None, None),
        (None, None),
        (UNKNOWN_DATE, "Qui"),
    ]
    expected = [(timestamp, *date) for timestamp, date in zip(timestamps, dates)]
    assert_rows_equal(
        actual_df.select("client_ip", "request_date", "weekday"), expected
    )


def test_stage_combined_log(run):
    parts_by_referrer = {
        "HTTPS://WWW.Kovlum.example:8080/A%20/?x=/y": ("kovlum.example", "/A%20/"),
        "http://kovlum.example#/b": ("kovlum.example", "/"),
        "http://www.www.kovlum.example/": ("www.kovlum.example", None),
        "http://É.test": ("É.test", None),
        "http://www./a": (None, None),
        "ftp://kovlum.example/": (None, None),
        "/relative": (None, None),
    }
    rows = [
        make_combined_log_row(0, "/", referrer)
        for referrer in [*parts_by_referrer, "-"]
    ]
    rows += [(1, log_line(1)), (2, " ")]
    actual_df = run("stage_combined_log", rows, "combined_lines")
    expected = [
        (referrer, 'Browser "X"', *parts)
        for referrer, parts in parts_by_referrer.items()
    ]
    expected += [(None, 'Browser "X"', None, None), (None, None, None, None)]
    assert_rows_equal(actual_df.select(*actual_df.columns[-4:]), expected)


def test_traffic_sources(run):
    conversion_route, rows = "/checkout/done", []
    for client, delay_seconds in (("in_time", WEEK), ("too_late", WEEK + 1)):
        rows += [make_combined_log_row(0, "/", "http://ads.test", client)]
        rows += [make_combined_log_row(1, "/a", "http://other.test", client)]
        rows += [
            make_combined_log_row(
                delay_seconds, conversion_route, "http://kovlum.example/", client
            )
        ] * 2
    rows += [
        make_combined_log_row(0, "/", "http://ads.test"),
        make_combined_log_row(DAY, conversion_route, "http://mail.test"),
    ]
    expected = [("ads.test", 3, 3, 0, 1), ("mail.test", 1, 1, 1, 1), (None, 2, 2, 2, 1)]
    assert_rows_equal(run("traffic_sources", rows, "combined_lines"), expected)


def test_broken_referrals(run):
    referrers = [
        "http://kovlum.example/a?x",
        "http://www.kovlum.example/a",
        "http://b.test/c",
        "-",
    ]
    rows = [
        make_combined_log_row(0, "/gone", referrer, status="404")
        for referrer in referrers
    ]
    rows += [make_combined_log_row(0, "/there", referrers[0])]
    expected = [
        ("kovlum.example", "/a", "/gone", 2, 1),
        ("b.test", None, "/gone", 1, 1),
    ]
    assert_rows_equal(run("broken_referrals", rows, "combined_lines"), expected)


def test_page_weight(run):
    def make_asset_row(second, size, **kwargs):
        return make_combined_log_row(
            second, "/x.css", "http://kovlum.example/p", size=size, **kwargs
        )

    page_views = [
        make_combined_log_row(HOUR - 9, "/p"),
        *[make_combined_log_row(HOUR - 5, "/p")] * 2,
        make_combined_log_row(0, "/", size="-"),
    ]
    matched_assets = [
        make_asset_row(HOUR - 9, 1),
        make_asset_row(HOUR - 5, "-"),
        make_asset_row(HOUR + 5, 100),
    ]
    unmatched_assets = [make_asset_row(HOUR + 6, 7), make_asset_row(HOUR - 10, 7)]
    unmatched_assets += [
        make_asset_row(HOUR, 7, client="b"),
        make_asset_row(HOUR, 7, status="404"),
    ]
    expected = [("/p", 3, 3, 131 / 3, 11.0, 110.0), ("/", 1, 0, 0.0, 0.0, 0.0)]
    assert_rows_equal(
        run(
            "page_weight",
            page_views + matched_assets + unmatched_assets,
            "combined_lines",
        ),
        expected,
    )
