"""Tests for versioned tables with atomic commits."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from hitmill.errors import MissingInputError, TableConflictError
from hitmill.sources import files
from hitmill.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, make_df

SCHEMA = "part string, n int"
ROWS = [("a", 1), ("a/b=c %20*", 2), (None, 3), ("007", 4)]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/[table] one")


def test_read_raises_for_unwritten_table(table):
    with pytest.raises(MissingInputError):
        table.read()


@pytest.mark.parametrize("partition_by", [None, "part", "n % 2"])
def test_rows_round_trip_regardless_of_partitioning(spark, table, partition_by):
    df = make_df(spark, [*ROWS, ("", 5)], SCHEMA)
    table.replace(df, partition_by)
    reopened = VersionedTable(spark, table.path)
    assert_rows_equal(reopened.read(), df)
    assert reopened.partitions == reopened.partitions_of(df)


def test_appended_files_use_table_sort_order(spark, table):
    df = spark.range(300).selectExpr("hash(id) AS n")
    table.replace(df, "pmod(n, 3)", sort_by="n")
    table.append(df)
    columns = [
        pq.ParquetFile(file).read()["n"] for file in Path(table.path).rglob("*.parquet")
    ]
    assert [column.equals(column.sort()) for column in columns] == [True] * 6


def test_reader_keeps_snapshot_after_replace(spark, table):
    table.replace(make_df(spark, ROWS, SCHEMA))
    snapshot_df = table.read()
    table.replace(spark.range(2))
    assert_rows_equal(snapshot_df, ROWS)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_append_from_stale_writer_raises_conflict(spark, table):
    stale_writer = VersionedTable(spark, table.path)
    table.append(spark.range(1))
    with pytest.raises(TableConflictError, match="another writer"):
        stale_writer.append(spark.range(5))
    assert VersionedTable(spark, table.path).read().count() == 1


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(1))
    with pytest.raises(TableConflictError, match="does not fit"):
        table.append(make_df(spark, ROWS, SCHEMA))


def test_deleting_superseded_folders_preserves_current_data(spark, table):
    table.replace(spark.range(3))
    table.replace(make_df(spark, ROWS, SCHEMA), "part")
    table.replace_partitions(make_df(spark, [("a", 9)], SCHEMA), {"a"})
    superseded = table.superseded_folders()
    assert len(superseded) == 2
    for folder in superseded:
        shutil.rmtree(folder)
    assert_rows_equal(table.read(), [("a", 9), *ROWS[1:]])
    assert table.superseded_folders() == []


def test_finds_latest_version_without_linear_scan(spark, table):
    for i in range(1, 40):
        table.annotate(note=i)
        assert VersionedTable(spark, table.path).version == table.version
    with patch.object(files, "exists", wraps=files.exists) as exists_spy:
        VersionedTable(spark, table.path)
    assert exists_spy.call_count <= 12
