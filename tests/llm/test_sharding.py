"""Tests for shard assignment against a pure-Python cumulative sum reference."""

import random
import re
import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitmill.llm.queries import balanced_shards
from hitmill.llm.ranges import Ranges, sort_key
from hitmill.llm.sharding import (
    assign_shards,
    assign_stored_shards,
    stored_order,
    write_shards,
)
from hitmill.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, make_df


def assert_balanced(rows, n_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / n_shards) <= max_row_size
        for shard in range(n_shards)
    )
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize("shards", [1, 7, 600])
def test_assigns_rows_to_shards_by_midpoint_offset(spark, shards):
    rng = random.Random(shards)
    texts = ["é" * int(rng.paretovariate(1) * 5) for _ in range(500)]
    sizes = [len(text.encode()) + 1 for text in texts]
    expected, row_counts = [], Counter()
    for i, size in enumerate(sizes):
        shard = (2 * sum(sizes[:i]) + size) * shards // (2 * sum(sizes))
        expected.append((i, texts[i], size, shard, row_counts[shard]))
        row_counts[shard] += 1
    sharded_df = assign_shards(
        materialize(documents(spark, texts).repartition(3)), shards
    )
    assert collect_sorted_by_id(sharded_df) == expected
    assert re.findall(r"Exchange (\w+)", get_executed_plan(sharded_df)) == [
        "hashpartitioning"
    ]


def test_colocates_small_groups_and_splits_skewed_group(spark):
    texts = ["hot"] * 2_000 + [f"copy {i % 300}" for i in range(1_500)] + ["x" * 60]
    rows = assign_shards(
        documents(spark, texts), 16, group=F.xxhash64("text")
    ).collect()
    assert_balanced(rows, 16)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == ["hot"]
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert len(list(groupby(row.text for row in sorted_rows))) == len(set(texts))


def test_skewed_key_is_split_across_ranges(spark):
    skewed_df = spark.range(30_000).withColumn("value", F.expr("if(id % 3 = 0, 7, id)"))
    offsets = Ranges.measure(skewed_df, sort_key("value", "id"), F.lit(1)).rows_before
    assert max(end - start for start, end in zip(offsets, offsets[1:])) < 3_000


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, "a"), (1, None), (2, ""), (3, "bb"), (3, "bb"), (4, "x" * 1_000_000)]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    result_df = assign_shards(docs_df, 4).select(
        "doc_id", "size", "shard", "slot", "key"
    )
    expected = [(None, 2, 0, 0), (1, 1, 0, 1), (2, 1, 0, 2), (3, 3, 0, 3), (3, 3, 0, 4)]
    assert_rows_equal(
        result_df, [(*row, "own") for row in [*expected, (4, 1_000_001, 2, 0)]]
    )
    assert assign_shards(docs_df.limit(0), 4, group=F.col("text")).count() == 0


def test_written_shards_preserve_storage_order(spark, tmp_path):
    docs_df = documents(spark, ["text"] * 200)
    assert str(stored_order(docs_df)) == str([F.col("doc_id")])
    docs_df.orderBy(F.desc("doc_id")).write.option("maxRecordsPerFile", 30).parquet(
        f"{tmp_path}/in"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/in")
    write_shards(
        assign_shards(stored_df, 3, stored_order(stored_df)), f"{tmp_path}/out", 40
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert ids == list(range(200))[::-1]


def test_stored_table_is_sharded_without_shuffle(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, i, 7]), rng.choice([None, "", "é" * i])) for i in range(200)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA)
    ).withColumn("file", F.lit(1))
    docs_df.coalesce(1).write.option("maxRecordsPerFile", 30).parquet(f"{tmp_path}/in")
    stored_df = spark.read.parquet(f"{tmp_path}/in")
    sharded_df = assign_stored_shards(stored_df, 5)
    assert "partitioning" not in get_executed_plan(sharded_df)
    assert [row[:2] for row in sharded_df.orderBy("shard", "slot").collect()] == rows
    assert_rows_equal(sharded_df, assign_shards(stored_df, 5, stored_order(stored_df)))


def test_slots_are_contiguous_for_filtered_exploded_and_in_memory_input(spark):
    docs_df = documents(spark, ["x" * (i % 9) for i in range(100)])
    stored_df = materialize(docs_df.coalesce(2))
    exploded_df = stored_df.withColumn("copy", F.explode(F.lit([1, 2])))
    for input_df in (stored_df.filter("doc_id % 3 > 0"), exploded_df, docs_df):
        sharded_rows = assign_stored_shards(input_df, 4).collect()
        assert len(sharded_rows) == input_df.count()
        assert_balanced(sharded_rows, 4)


def test_query_balances_shards_and_checksums_full_text(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(balanced_shards(spark, sample_dir))
    assert_balanced(rows, 16)
    expected = [
        (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes") for text in texts
    ]
    assert [row[1:4] for row in rows] == expected
