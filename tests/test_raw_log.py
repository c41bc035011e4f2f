"""Tests for reading raw log files. All lines, including the malformed ones, are synthetic."""

import bz2
import gzip
import random

import pytest

from hitmill.errors import MissingInputError
from hitmill.schemas import RAW_SCHEMA
from hitmill.sources.raw_log import read_raw_log, split_lines
from tests.support import assert_rows_equal, make_df, log_line, write_log_file

LONG_REQUEST = "GET /" + "a b " * 30_000
FIELDS_BY_LINE = {
    "short - -": ["short", "-", "-"],
    'a - u [t +0100] "GET /q HTTP/1.1" 400 7 extra "x y"': [
        *("a", "-", "u", "[t", "+0100]", "GET /q HTTP/1.1", "400", "7")
    ],
    'a  "" b': ["a", None, None, "b"],
    ' a "GET /unclosed ': [None, "a", "GET /unclosed "],
    r'a "say \"hi\" \x16" b': ["a", r'say "hi" \x16', "b"],
    "#comment\twith tab é🌱": ["#comment\twith", "tab", "é🌱"],
    "a bo\uffffb c": ["a", "bo\uffffb", "c"],
    'a "GET /x\ry" b\rc d': ["a", "GET /x\ry", "b\rc", "d"],
    'a "' + r"\"" * 30_000 + '" b': ["a", '"' * 30_000, "b"],
    f'a "{LONG_REQUEST}" b': ["a", LONG_REQUEST, "b"],
    'a "b \\" c"' + " d" * 30_000: ["a", 'b " c', *"dddddd"],
}
EXPECTED_FIELDS = [
    fields + [None] * (8 - len(fields)) for fields in FIELDS_BY_LINE.values()
]
BLANK_LINES = ["", "   ", "\t"]


def test_reads_eight_fields_regardless_of_first_line(spark, tmp_path):
    raw_df = read_raw_log(
        spark, write_log_file(tmp_path / "a.log", [*FIELDS_BY_LINE, *BLANK_LINES])
    )
    assert raw_df.schema == RAW_SCHEMA
    assert_rows_equal(raw_df, EXPECTED_FIELDS)


def test_split_lines_matches_file_parsing(spark):
    lines = make_df(
        spark, zip([*FIELDS_BY_LINE, *BLANK_LINES]), "line string"
    ).coalesce(1)
    assert_rows_equal(split_lines(lines), EXPECTED_FIELDS)


def test_malformed_quoting_parses_consistently_across_line_lengths(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices('ab ""\\', k=12)) + ' x" y' * 8 for _ in range(300)]
    short_lines_df, long_lines_df = (
        split_lines(
            make_df(spark, [(line + padding,) for line in lines], "line string")
        )
        for padding in ("", " " + "z" * 30_000)
    )
    assert_rows_equal(long_lines_df, short_lines_df)


def test_random_fields_round_trip_through_log_file(spark, tmp_path):
    rng = random.Random(5)

    def generate_field():
        text = "".join(rng.choices([*"a-#,'[ \"\t\0é🌱", r"\n"], k=rng.randrange(5)))
        needs_quotes = " " in text or text.startswith('"') or rng.random() < 0.3
        return text or None, (
            '"' + text.replace('"', r"\"") + '"' if needs_quotes else text
        )

    rows = [[("x", "x"), *(generate_field() for _ in range(8))] for _ in range(3_000)]
    lines = [" ".join(serialized for _, serialized in row) for row in rows]
    raw_df = read_raw_log(spark, write_log_file(tmp_path / "a.log", lines))
    assert_rows_equal(raw_df, [[field for field, _ in row[:8]] for row in rows])


def test_handles_subdirectories_compression_and_line_endings(spark, tmp_path):
    write_log_file(tmp_path / "server" / "day" / "plain.log", [log_line(1)])
    (tmp_path / "a.log.gz").write_bytes(gzip.compress(f"{log_line(1)}\r\n".encode()))
    (tmp_path / "b.log.bz2").write_bytes(bz2.compress(log_line(1).encode()))
    rows = read_raw_log(spark, str(tmp_path)).collect()
    assert rows == [rows[0]] * 3
    assert rows[0].c7 == "101"


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_raw_log(spark, f"{tmp_path}/nowhere")
