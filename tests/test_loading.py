"""Tests for exactly-once incremental loading of log files."""

import pytest

from hitmill.errors import MissingInputError, TableConflictError
from hitmill.jobs.loading import describe_loads, load_unseen_files
from hitmill.sources.versioned import VersionedTable
from tests.support import (
    Stop,
    assert_rows_equal,
    log_line,
    stopping_at_commit,
    write_log_file,
)

LOG_FILE_NAMES = ["a.log", "A.log", "b c/[d]*%20+.log", "day=1/e.log"]


@pytest.fixture
def paths(tmp_path):
    for i, name in enumerate(LOG_FILE_NAMES):
        write_log_file(tmp_path / "inbox" / name, [log_line(i)] * 2)
    return f"{tmp_path}/inbox", f"{tmp_path}/staged"


def assert_loaded_once(spark, staging_path, file_count):
    sizes_df = VersionedTable(spark, staging_path).read().select("response_bytes")
    assert_rows_equal(sizes_df, [(100.0 + i,) for i in range(file_count)] * 2)


def test_each_run_loads_only_new_files(spark, paths, tmp_path):
    assert load_unseen_files(spark, *paths) == 4
    write_log_file(tmp_path / "inbox" / "late.log", [log_line(4)] * 2)
    write_log_file(tmp_path / "inbox" / "blank.log", [""])
    assert load_unseen_files(spark, *paths) == 2
    assert load_unseen_files(spark, *paths) == 0
    assert_loaded_once(spark, paths[1], 5)
    second_run_df = describe_loads(spark, paths[1]).filter("loaded_in = 2")
    assert_rows_equal(
        second_run_df.select("staged_rows", "bytes_sum"), [(2, 208.0), (0, None)]
    )


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_interrupted_load_resumes_on_next_run(spark, paths, commit):
    with stopping_at_commit(commit), pytest.raises(Stop):
        load_unseen_files(spark, *paths, files_per_commit=1)
    load_unseen_files(spark, *paths)
    assert_loaded_once(spark, paths[1], 4)


@pytest.mark.parametrize("notes", [{}, {"file_batch": 3}])
def test_rejects_existing_table_without_load_history(spark, paths, notes):
    VersionedTable(spark, paths[1]).replace(spark.range(1), **notes)
    with pytest.raises(TableConflictError, match="no record of the files"):
        load_unseen_files(spark, *paths)


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load_unseen_files(spark, f"{tmp_path}/inbox", f"{tmp_path}/staged")
