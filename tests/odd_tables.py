"""Small edge-case tables with nulls, duplicates, ties, boundary values and malformed data.

All data is synthetic, including the corrupted log lines.
"""

import datetime as dt
import math
import random
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hitmill.schemas import RAW_FIELDS, TABLE_SCHEMAS

# The last two sort differently by code point and by UTF-16 code unit.
TEXTS = ["", " ", "-", "é", "é", "￮", "🌱"]
CLIENTS = ["10.0.0.1"] * 9 + [
    "10.0.0.2",
    "10.0.1.7",
    "10.1.0.9",
    "10.1.2.3",
    "192.168.0.1",
]
EDGE_CASE_CLIENTS = [
    *(
        "010.000.000.001",
        "10.0.0.256",
        "10.0.0",
        "10.0.0.1\n",
        "255.255.255.255",
        "0.0.0.0",
    ),
    *("2001:db8::1", "Host.example", "host.example"),
]
ROUTES = "/ / /basket /checkout /checkout/done /a.html /b.php /v1.2/ /c.css".split()
EDGE_CASE_ROUTES = [
    *(
        "/A.HTML",
        "/x.Css",
        "/x.tar.gz",
        "/x.sixsix",
        "/x.",
        "/x.js\n",
        "js",
        ".js",
        "a.html",
    ),
    *(
        "/1/22/x3",
        "12",
        "//7//",
        "/0123456789abcdef",
        "/0123456789012345",
        "/0123456789abcde",
    ),
    *("/٣", "/7\n", "/{id}/22/x3", "/" + "z" * 40_000),
]
STATUSES = ["200"] * 6 + ["304", "304", "302", "400", "404", "500", "503"]
EDGE_CASE_STATUSES = [
    " 400 ",
    "+400",
    "0400",
    "400.0",
    "4000",
    "-400",
    "40x",
    "404\n",
    "2",
    "000",
    "600",
]
SIZES = [1.0, 100.0, 100.0, 101.0, 2048.0, 16_777_216.0]
EDGE_CASE_SIZES = [None, None, 0.0, -0.0, -5.0, 0.5, 1e-40]
EDGE_CASE_DATES = [
    None,
    dt.date(1970, 1, 1),
    dt.date(1969, 12, 31),
    dt.date(2031, 6, 1),
]
EDGE_CASE_TIMES = [
    "24:00:00",
    "25:61:07",
    "1:02:03",
    "10:11:",
    "10:11:12\n",
    "10:11:60",
    "１0:11:12",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "[5/mar/2024:02:30:00",
        "[29/FEB/2023:01:02:03",
        "[29/Feb/2024:24:00:00",
        "[:1:2:3",
        "[",
    ),
    *(
        "05/Mar/2024:10:00:07",
        "[05/Mar/24:10:00:07",
        "[05/Mär/2024:1:2",
        "[005/Mar/2024:::",
    ),
    *("x[05/Mar/2024]y:10:00:07:9", "[[05/Mar/2024:10:00:07", "[05/Ebm/2024:10:00:07"),
    *(
        "[2024-03-05T10:00:07",
        "[2024-02-30T10:00:07",
        "[2024-3-5T10:00:07",
        "[2024-03-05t10",
    ),
    *("[2024-03-05", "[10/Mar/2024:02:30:00", "[31/Dec/1969:23:59:59"),
]
EDGE_CASE_OFFSETS = [
    "-0330]",
    "+1459]",
    "+1500]",
    "+0160]",
    "+0100",
    "-0000]",
    "local]",
]
EDGE_CASE_REQUESTS = [
    *(
        "-",
        "GET  /two HTTP/1.1",
        "GET",
        "GET ",
        " /lead",
        "GET /t\tab HTTP/1.1",
        "GET ?a=1",
    ),
    *(
        "GET /q?",
        "GET /q?a=1&a=2&a=1&b",
        "GET /q?=x&&b=&c=d=e?f",
        "GET /q x?y=1",
        "GET /q?A=%20",
    ),
]
EDGE_CASE_BYTES = [
    "-",
    "0",
    "-1",
    "+7",
    "1e3",
    ".5",
    "12k",
    "1,024",
    "16777217",
    "9" * 18,
    "9" * 19,
]
EDGE_CASE_LINES = [
    *("", "   ", "\t \x0c", "#comment", " 10.0.0.7 - -", "\x01", "10.0.0.8  - x"),
    '10.0.0.9 - "" [18/Jul/2009:01:02:03 -0700] "GET /esc\\"q\\x16 HTTP/1.1" 404 5 "more" 9',
    '10.0.0.9 - - [19/Jul/2009:01:02:03 -0700] "GET /cut ',
    '10.0.0.9 - two words [19/Jul/2009:01:02:03 -0700] "GET / HTTP/1.1" 200 5',
]
REFERRERS = [
    *(
        "-",
        "",
        "/a.html",
        "http://",
        "http://www.",
        "ftp://kovlum.example/",
        "http://É.example/",
    ),
    *(
        "HTTP://WWW.KOVLUM.EXAMPLE:80",
        "http://kovlum.example?/a.html",
        "http://kovlum.example./",
    ),
    *("https://www.search.example/?q=kovlum.example", "http://mail.example#x"),
]
LOG_FILES = ["a.log"] * 6 + ["A.log", "b c/[d]*%20.log", "_e", "", "🌱", "￮"]
CIDRS = [
    *(
        "10.0.0.0/8",
        "10.0.0.0/16",
        "10.0.0.77/24",
        "10.0.0.0/24",
        "10.0.0.2/32",
        "10.1.0.0/08",
    ),
    *(
        "128.0.0.0/1",
        "10.1.2.0/33",
        "10.1/16",
        "10.1.2.0/024",
        "10.1.2.0/24/1",
        "10.1.2.0",
    ),
    *("2001:db8::/32", "", None),
]
# Gaps near the boundaries of the rate window and the session timeout.
REQUEST_GAPS_SECONDS = [0, 0, 0, 1, 1, 2, 5, 59, 60, 61, 300, 1799, 1800, 1801]


def write(output_dir: Path, with_rows: bool = True) -> str:
    """Write all tables to a directory as Parquet and return its path."""
    rng = random.Random(7)
    builders = {
        "access_lines": _generate_log_lines,
        "access_fields": _generate_field_rows,
        "staged_requests": _generate_requests,
        "client_labels": _generate_bot_labels,
        "network_blocks": _generate_network_blocks,
        "combined_lines": _generate_combined_lines,
    }
    tables = {
        name: pa.Table.from_pylist(build(rng), to_arrow_schema(TABLE_SCHEMAS[name]))
        for name, build in builders.items()
    }
    for name, table in (tables | {"proxy_records": _generate_proxy_records()}).items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _sample_value(
    rng: random.Random,
    typical_values: list[Any],
    edge_cases: list[Any],
    edge_case_rate: float = 0.12,
) -> Any:
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_requests(rng: random.Random) -> list[dict]:
    invalid_values = [None, None, *TEXTS]
    rows = []
    # Cover midnight boundaries, the skipped and repeated DST hours, and a week with no data.
    for start in (
        "02-25 23:00",
        "03-03 22:00",
        "03-10 01:00",
        "03-31 20:00",
        "11-03 00:30",
    ):
        timestamp = dt.datetime.fromisoformat(f"2024-{start}")
        for i in range(700):
            is_burst = i % 350 < 120
            timestamp += dt.timedelta(
                seconds=rng.choice([0, 1] if is_burst else REQUEST_GAPS_SECONDS)
            )
            row = {
                "line_id": rng.choice([-(2**62), 0, 10**10]) + rng.randrange(900),
                "client_ip": _sample_value(
                    rng, CLIENTS, EDGE_CASE_CLIENTS + invalid_values
                ),
                "http_status": _sample_value(
                    rng, STATUSES, EDGE_CASE_STATUSES + invalid_values
                ),
                "response_bytes": _sample_value(rng, SIZES, EDGE_CASE_SIZES, 0.3),
                "verb": _sample_value(rng, ["GET", "POST"], ["get", *invalid_values]),
                "route": _sample_value(rng, ROUTES, EDGE_CASE_ROUTES + invalid_values),
                "request_date": _sample_value(
                    rng, [timestamp.date()], EDGE_CASE_DATES, 0.05
                ),
                "request_time": _sample_value(
                    rng,
                    [f"{timestamp:%H:%M:%S}"],
                    EDGE_CASE_TIMES + invalid_values,
                    0.05,
                ),
                "weekday": _sample_value(rng, ["Dom", "Seg"], ["seg", *invalid_values]),
            }
            if i % 25 == 0 or i < 12:
                row |= {
                    "client_ip": "10.9.9.9",
                    "http_status": "404",
                    "route": f"/no/{i}",
                }
            rows.append(row)
    for row, size in zip(rows[20:], [math.nan, math.nan, math.inf, -math.inf]):
        row |= {"route": "/odd.bin", "response_bytes": size}
    return _shuffle_with_duplicates(rng, rows)


def _generate_raw_fields(rng: random.Random) -> list[str]:
    raw_timestamp = f"[{rng.randint(1, 28):02d}/Apr/2024:{rng.randrange(24):02d}:15:07"
    return [
        _sample_value(rng, CLIENTS, [f"172.16.0.{host}" for host in range(150)], 0.3),
        "-",
        _sample_value(rng, ["-"], [f"user{i}" for i in range(400)], 0.25),
        _sample_value(rng, [raw_timestamp], EDGE_CASE_TIMESTAMPS),
        _sample_value(rng, ["+0100]"], EDGE_CASE_OFFSETS),
        _sample_value(
            rng,
            [f"GET {rng.choice(ROUTES)}?p={rng.randrange(4)} HTTP/1.1"],
            EDGE_CASE_REQUESTS,
        ),
        _sample_value(rng, STATUSES, ["+400", "40x", "000", "600", "-"]),
        _sample_value(rng, [str(rng.randrange(5000))], EDGE_CASE_BYTES),
    ]


def _generate_field_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(2000):
        fields = [
            _sample_value(rng, [field], [None, *TEXTS], 0.02)
            for field in _generate_raw_fields(rng)
        ]
        rows.append({"entry_id": i // 2, **dict(zip(RAW_FIELDS, fields))})
    return _shuffle_with_duplicates(rng, rows)


def _generate_log_lines(rng: random.Random) -> list[dict]:
    lines = [
        '{} {} {} {} {} "{}" {} {}'.format(*_generate_raw_fields(rng))
        for _ in range(2000)
    ]
    rows = [
        {
            "line_id": rng.choice([-(2**62), 10**10, 2 * 10**10]) + rng.randrange(600),
            "log_file": rng.choice(LOG_FILES),
            "line_no": rng.choice([0, 16_300]) + rng.randint(-2, 200),
            "received_at": dt.datetime(
                2024, 3, 10, rng.randrange(5), 59, 59, rng.randrange(2)
            ),
            "line": line,
        }
        for line in lines + EDGE_CASE_LINES
    ]
    return _shuffle_with_duplicates(rng, rows) + [
        rows[0] | {"line_id": 5, "log_file": "blank", "line": ""}
    ]


def _generate_combined_lines(rng: random.Random) -> list[dict]:
    timestamp, lines = dt.datetime(2024, 3, 9, 22), []
    for i in range(2000):
        timestamp += dt.timedelta(
            seconds=rng.choice([0, 1, 5, 10, 11] if i % 9 else REQUEST_GAPS_SECONDS)
        )
        timestamp += dt.timedelta(days=7 * (i % 500 == 0))
        fields = _generate_raw_fields(rng)
        fields[3] = _sample_value(
            rng, [f"[{timestamp:%d/%b/%Y:%H:%M:%S}"], EDGE_CASE_TIMESTAMPS, 0.05
        )
        referrer = _sample_value(
            rng, [f"https://kovlum.example{route}" for route in ROUTES], REFERRERS
        )
        lines.append(
            '{} {} {} {} {} "{}" {} {} "{}" "A \\"b\\""'.format(*fields, referrer)
        )
    return _shuffle_with_duplicates(
        rng,
        [
            {"line_id": i, "line": line}
            for i, line in enumerate(lines + EDGE_CASE_LINES)
        ],
    )


def _generate_bot_labels(rng: random.Random) -> list[dict]:
    return [
        {
            "client_ip": rng.choice(
                [*CLIENTS[8:], *EDGE_CASE_CLIENTS, *TEXTS, "never seen"]
            ),
            "is_bot": rng.choice([True, False, None]),
            "labelled_on": dt.date(2024, 4, rng.randint(11, 15)),
        }
        for _ in range(50)
    ]


def _generate_network_blocks(rng: random.Random) -> list[dict]:
    return [
        {
            "block_id": 100 - i,
            "cidr": cidr,
            "network_name": rng.choice(["One", "Two", None]),
        }
        for i, cidr in enumerate(CIDRS)
    ]


def _generate_proxy_records() -> pa.Table:
    def cycle(values: list[Any], data_type: pa.DataType) -> pa.Array:
        return pa.array([values[i % len(values)] for i in range(128)], data_type)

    return pa.table(
        {
            "record_id": cycle([2**62 + i for i in range(128)], pa.int64()),
            "logged_at": cycle(
                [dt.datetime(2024, 3, 10, hour) for hour in range(6)],
                pa.timestamp("us"),
            ),
            "route": cycle(["/a/1", "/a/22", "/", None, "", "12", "/a/1"], pa.string()),
            "duration_ms": cycle(
                [i**1.5 for i in range(60)] + [None, -1.0], pa.float64()
            ),
            "half null": cycle([None, 127], pa.int8()),
            "over.half`null": cycle([None] * 65 + [1] * 63, pa.int16()),
            "all_null": cycle([None], pa.int32()),
            "five": cycle(TEXTS[:5], pa.string()),
            "five_and_null": cycle([*TEXTS[:5], None], pa.string()),
            "zeros": cycle([0.0, -0.0, 1.5, None], pa.float64()),
            "some_nan": cycle([math.nan, 0.1, 0.2, 0.3, None], pa.float32()),
            "mostly_nan": cycle([math.nan, math.nan, 1.0], pa.float64()),
            "infinite": cycle([math.inf, math.inf, math.nan, 1.0], pa.float64()),
            "cost": cycle(
                [Decimal("0.000001"), Decimal("999999.999999")], pa.decimal128(12, 6)
            ),
            "flag": cycle([True, False, None], pa.bool_()),
            "day": cycle(EDGE_CASE_DATES, pa.date32()),
            "occurrences": cycle([None] + list(range(127)), pa.int32()),
        }
    )
