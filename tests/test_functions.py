"""Edge-case tests for column expressions. All malformed input is synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitmill.functions import dates, http, network, ratios, text
from tests.support import make_df, settings

CASES = {
    "first piece": (
        lambda value: text.split_part(value, "T", 0),
        {"2024-10-01T12:34:56": "2024-10-01", "t": "t", "T": "", "": ""},
    ),
    "later piece": (
        lambda value: text.split_part(value, ".", 2),
        {"a.b.c.d": "c", "a.b.": "", "a.b": None, "axbxc": None},
    ),
    "bracketed": (
        text.bracketed,
        {
            "field[2024-10-01]": "2024-10-01",
            "[a[b]": "a",
            "[open": "open",
            "[": "",
            "a]": None,
        },
    ),
    "blank": (
        text.is_blank,
        {"": True, " \t\x0b\x0c": True, "\xa0": False, " x": False},
    ),
    "verb": (
        http.verb,
        {"GET /a HTTP/1.1": "GET", "-": "-", " /a": "", "GET\t/a": "GET\t/a"},
    ),
    "route": (
        http.route,
        {
            "GET /route/path?param=value": "/route/path",
            "GET  /a": "",
            "GET ?a": "",
            "-": None,
        },
    ),
    "page": (
        http.is_page,
        {
            "/": True,
            "/v1.2/a": True,
            "/a.php": True,
            "/a.HTML": False,
            "/a.js": False,
            "a": False,
        },
    ),
    "template": (
        http.route_template,
        {
            "/1/22/x3": "/{id}/{id}/x3",
            "7": "{id}",
            f"/{'aB' * 8}/": "/{token}/",
            "/7\n": "/7\n",
        },
    ),
    "status 400": (
        lambda value: http.has_status(value, 400),
        {
            "400": True,
            " +0400 ": True,
            "4000": False,
            "404": False,
            "400.0": False,
            "400x": False,
        },
    ),
    "float bytes": (
        http.float_bytes,
        {
            "16777217": 16777216.0,
            " -1e3 ": -1000.0,
            "-": None,
            "12k": None,
            "1,024": None,
        },
    ),
    "exact bytes": (
        http.exact_bytes,
        {
            "16777217": 16777217,
            "9" * 18: int("9" * 18),
            "9" * 19: None,
            "-1": None,
            "1\n": None,
        },
    ),
    "log date": (
        dates.parse_log_date,
        {
            "01/Jan/2024": dt.date(2024, 1, 1),
            "29/FEB/2024": dt.date(2024, 2, 29),
            "5/mar/2024": dt.date(2024, 3, 5),
            **dict.fromkeys(
                ["29/Feb/2023", "00/Jan/2024", "05/Mar/24", "05/Mrz/2024", ""]
            ),
        },
    ),
    "iso date": (
        dates.parse_iso_date,
        {"2024-10-01": dt.date(2024, 10, 1), "2024-2-3": None, "2024-02-30": None},
    ),
    "time": (
        dates.time_text,
        {
            "01/Oct/2024:12:34:56": "12:34:56",
            "[:25:61:07:9": "25:61:07",
            ":::": "::",
            "::": None,
        },
    ),
    "valid time": (
        dates.is_valid_time,
        {"00:00:00": True, "23:59:59": True, "24:00:00": False, "10:11:12\n": False},
    ),
    "offset": (
        dates.utc_offset_seconds,
        {"+0530]": 19_800, "-0030]": -1_800, "+1500]": None, "+0100": None},
    ),
    "address": (
        network.ipv4_number,
        {
            "0.0.1.2": 258,
            "255.255.255.255": 2**32 - 1,
            "001.0.0.0": 2**24,
            "1.1.1.256": None,
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values_with_and_without_ansi_mode(
    spark, name, ansi
):
    column_func, cases = CASES[name]
    cases = cases | {None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(spark, zip(cases), "value string")
        assert dict(input_df.select("value", column_func("value")).collect()) == cases


def test_percent_rounds_half_up_to_six_significant_digits(spark):
    cases = {(7, 4_477_842): 0.000156325, (1, 512): 0.195313, (0, 9): 0.0, (0, 0): None}
    counts_df = make_df(spark, cases, "part long, whole long")
    actual = counts_df.select(
        F.struct("part", "whole"), ratios.percent("part", "whole")
    ).collect()
    assert dict(actual) == cases


def test_exceeds_percent_is_true_only_above_threshold(spark):
    counts_df = make_df(spark, [(95,), (96,)], "part long")
    actual = counts_df.select(
        "part", ratios.exceeds_percent("part", F.lit(10_000), 0.95)
    ).collect()
    assert dict(actual) == {95: False, 96: True}


def test_weekday_labels_start_on_sunday_and_are_configurable(spark):
    week_df = make_df(
        spark, [(dt.date(2024, 10, day),) for day in range(6, 13)], "day date"
    )
    labels_df = week_df.select(
        dates.weekday_label("day"), dates.weekday_label("day", "SMTWTFS")
    )
    assert labels_df.collect() == list(
        zip("Dom Seg Ter Qua Qui Sex Sab".split(), "SMTWTFS")
    )
    with pytest.raises(ValueError, match="7 labels"):
        dates.weekday_label("day", ["Sun"])


def test_timestamp_in_dst_gap_round_trips(spark):
    input_df = make_df(
        spark, [(dt.date(2024, 3, 10), "02:30:00")], "day date, time string"
    )
    epoch_seconds = dates.moment("day", "time")
    timestamp = dates.wall_clock(epoch_seconds)
    actual = input_df.select(
        timestamp, dates.to_epoch_seconds(timestamp) == epoch_seconds
    ).first()
    assert actual == (dt.datetime(2024, 3, 10, 2, 30), True)
