"""Tests for upserting access log lines. The truncated line is synthetic."""

from unittest.mock import patch

import pytest

from hitmill.jobs import merging
from hitmill.jobs.merging import BY_LINE_ID, merge_lines
from hitmill.sources.lookup import rows_near
from hitmill.sources.versioned import VersionedTable
from tests.support import (
    Stop,
    assert_rows_equal,
    delivery,
    make_df,
    make_request,
    count_scanned_rows,
    staged,
    stopping_at_commit,
)

LARGE_LINE_ID = 10**9
TARGET_ROWS = [
    make_request(1, route="/cut"),
    make_request(1, route="/cut"),
    make_request(2),
    make_request(2),
    make_request(line_id=LARGE_LINE_ID),
]
SOURCE_ROWS = [
    delivery(1, second=9),
    delivery(1, second=9, line="10.0.0.1 - -"),
    delivery(1, second=0, line="older"),
    delivery(2, line=" "),
    delivery(3),
]
EXPECTED_MERGED_ROWS = [
    (1, "/page/1"),
    (2, "/"),
    (2, "/"),
    (3, "/page/3"),
    (LARGE_LINE_ID, "/"),
]


def create_target_table(spark, table_path, layout=BY_LINE_ID):
    table = VersionedTable(spark, str(table_path))
    table.replace(staged(spark, TARGET_ROWS), layout)
    return table


def merge(table, source_rows):
    return merge_lines(make_df(table.spark, source_rows, "access_lines"), table.path)


@pytest.mark.parametrize(
    "layout", [BY_LINE_ID, "shiftright(line_id, 40)", "request_date", None]
)
def test_latest_source_record_replaces_all_rows_with_same_id(spark, tmp_path, layout):
    merged_df = merge(create_target_table(spark, tmp_path, layout), SOURCE_ROWS)
    assert_rows_equal(merged_df.select("line_id", "route"), EXPECTED_MERGED_ROWS)


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = create_target_table(spark, tmp_path)
    with stopping_at_commit(1), pytest.raises(Stop):
        merge(table, SOURCE_ROWS)
    assert_rows_equal(
        VersionedTable(spark, table.path).read(), staged(spark, TARGET_ROWS)
    )
    for _ in range(2):
        assert_rows_equal(
            merge(table, SOURCE_ROWS).select("line_id", "route"), EXPECTED_MERGED_ROWS
        )


def test_rewrites_only_partitions_with_matched_ids(spark, tmp_path):
    table = create_target_table(spark, tmp_path)
    original_files = set(table.read().inputFiles())
    assert len(original_files) == 2
    assert original_files < set(merge(table, [delivery(3)]).inputFiles())
    assert len(original_files & set(merge(table, [delivery(1)]).inputFiles())) == 1


def test_rewrites_only_matched_range_partition_when_ids_are_sparse(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        staged(spark, [make_request(line_id=n * 2**32 + 1) for n in range(-2, 3)]),
        BY_LINE_ID,
    )
    original_files = set(table.read().inputFiles())
    assert len(original_files) == 5
    assert len(original_files - set(merge(table, [delivery(1)]).inputFiles())) == 1


def test_insert_only_merge_scans_no_existing_rows(spark, tmp_path):
    table = create_target_table(spark, tmp_path)
    scanned_row_counts = []

    def rows_near_spy(*args):
        candidates_df = rows_near(*args)
        scanned_row_counts.append(count_scanned_rows(candidates_df))
        return candidates_df

    with patch.object(merging, "rows_near", rows_near_spy):
        merge(
            table,
            [delivery(3), delivery(LARGE_LINE_ID + 1), delivery(2 * LARGE_LINE_ID)],
        )
        merge(table, [delivery(LARGE_LINE_ID)])
    assert scanned_row_counts == [0, 1]
