"""Boundary tests for the analytics operators, with inputs small enough to verify by hand."""

from hitmill.functions.dates import DAY
from hitmill.operators import clients, incidents, navigation, routes, sessions
from tests.support import assert_rows_equal, at, make_df, make_request, staged


def test_gap_equal_to_timeout_continues_session_across_midnight(spark):
    requests_df = staged(
        spark, [make_request(DAY - 60), make_request(DAY), make_request(DAY + 61)]
    )
    result_df = sessions.sessionize(requests_df, max_pause=60).select(
        "session_start", "requests"
    )
    assert_rows_equal(result_df, [(at(DAY - 60), 2), (at(DAY + 61), 1)])


def test_peak_concurrency_includes_open_sessions_from_previous_day(spark):
    requests_df = staged(
        spark,
        [
            make_request(DAY - 5),
            make_request(DAY + 5),
            make_request(DAY + 5, "b"),
            make_request(DAY + 6, "c"),
        ],
    )
    result_df = sessions.daily_peak_concurrency(sessions.sessionize(requests_df)).drop(
        "request_date"
    )
    assert_rows_equal(result_df, [(1, 1, at(DAY - 5)), (2, 2, at(DAY + 5))])


def test_peak_rate_window_spans_midnight_and_is_limited_to_60_seconds(spark):
    requests_df = staged(
        spark,
        [
            make_request(DAY - 31),
            make_request(DAY - 30),
            make_request(DAY + 29),
            make_request(DAY + 29),
        ],
    )
    assert_rows_equal(clients.peak_rates(requests_df), [("a", 3, at(DAY + 29))])


def test_funnel_counts_ordered_steps_within_one_session(spark):
    in_order = [
        make_request(0, "a", "/1"),
        make_request(1, "a", "/other"),
        make_request(2, "a", "/2"),
    ]
    out_of_order = [make_request(0, "b", "/2"), make_request(1, "b", "/1")]
    timed_out = [make_request(0, "c", "/1"), make_request(1_801, "c", "/2")]
    result_df = navigation.compute_funnel(
        staged(spark, in_order + out_of_order + timed_out), ["/1", "/2", "/3"]
    )
    assert_rows_equal(result_df, [(1, "/1", 3, 3), (2, "/2", 1, 1), (3, "/3", 0, 0)])


def test_only_first_404_after_page_view_counts_as_dead_link(spark):
    not_found_requests = [
        make_request(second, route=f"/gone/{second}", http_status="404")
        for second in (1, 2)
    ]
    assert_rows_equal(
        navigation.dead_links(staged(spark, [make_request(0), *not_found_requests])),
        [("/", "/gone/1", 1, 1)],
    )


def test_not_modified_savings_use_latest_full_response_size_regardless_of_age(spark):
    not_modified = [
        make_request(second, http_status="304") for second in (0, 5, 9 * DAY)
    ]
    full_responses = [
        make_request(5, response_bytes=size) for size in (7.0, 100.0, None)
    ]
    assert_rows_equal(
        routes.not_modified_savings(staged(spark, not_modified + full_responses)),
        [("/", 3, 2, 200.0)],
    )


def test_empty_time_bucket_ends_error_episode(spark):
    requests_df = staged(
        spark, [make_request(second, http_status="503") for second in (0, 300, 900)]
    )
    result_df = incidents.detect_error_episodes(requests_df, min_errors=1)
    assert_rows_equal(
        result_df, [(at(0), at(600), 2, 2, 1), (at(900), at(1_200), 1, 1, 1)]
    )


def test_client_is_counted_only_in_most_specific_cidr_block(spark):
    blocks = [
        (1, "0.0.0.0/0", "All"),
        (2, "10.0.0.0/8", "Ten"),
        (3, "10.0.0.9/24", "Office"),
    ]
    requests_df = staged(
        spark, [make_request(client=ip) for ip in ("10.0.0.1", "11.0.0.1", "::1", None)]
    )
    result_df = clients.traffic_per_ip_block(
        requests_df, make_df(spark, blocks, "network_blocks")
    )
    expected = [
        (1, "All", 1, 1, 10.0),
        (3, "Office", 1, 1, 10.0),
        (None, None, 2, 1, 20.0),
    ]
    assert_rows_equal(result_df, expected)
