"""Contiguous shards of nearly equal byte size, computed from global prefix sums of row sizes."""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.ranges import Ranges, array_literal, search_sorted, sort_key
from hitmill.sources.scratch import lookup_table, materialize


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[str | Column] = ("doc_id",),
    group: Column | None = None,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and zero-based `slot` within that shard.

    The size is the text's UTF-8 bytes plus one for a separator, so 1 for a null or empty text.
    Rows are sorted by `order_by`, nulls first, and split into equal byte ranges. Each row is
    assigned by its midpoint, so no shard differs from the mean size by more than the largest row.
    Shards can be empty if there are few rows or a row is larger than a shard.

    Rows with the same `group` are adjacent. They also share a shard, unless their total size
    exceeds the largest row: such a group may be split, because balance takes priority.

    Tied and duplicate rows get distinct slots. Existing columns with the new names are replaced.
    The texts are shuffled once, and only a few values per partition and shard reach the driver.
    """
    key = sort_key(*([] if group is None else [group]), *order_by, _row_bytes())
    sizes_df, ranges = _compute_range_sizes(docs, key, num_shards)
    start_ranks = _find_shard_boundaries(
        sizes_df, ranges, num_shards, is_grouped=group is not None
    )
    return _ranks_to_shards(_rank_by_sorting(docs, key, ranges), start_ranks)


def assign_stored_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Shard like `assign_shards` in `stored_order`, without shuffling a Parquet table's texts.

    A row's rank is its index in its file plus the row count of all earlier files, so only one
    offset per file is joined to the texts. DataFrames that are not file-backed, or whose source
    rows were filtered or duplicated, fall back to sorting for the same result.
    """
    order_by = stored_order(docs)
    key = sort_key(*order_by, _row_bytes())
    sizes_df, ranges = _compute_range_sizes(docs, key, num_shards)
    start_ranks = _find_shard_boundaries(sizes_df, ranges, num_shards, is_grouped=False)
    is_file_backed = len(order_by) > 1
    if (
        is_file_backed
        and (offsets_df := _compute_file_offsets(sizes_df, ranges))
        .filter("base IS NULL")
        .isEmpty()
    ):
        return _ranks_to_shards(
            _rank_by_file_offset(docs, *order_by, offsets_df), start_ranks
        )
    return _ranks_to_shards(_rank_by_sorting(docs, key, ranges), start_ranks)


def write_shards(sharded_df: DataFrame, path: str, max_rows_per_file: int = 0) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    A large shard is written by multiple tasks. Reading its files in name order yields its rows
    in slot order.
    """
    writer = sharded_df.orderBy("shard", "slot").write.option(
        "maxRecordsPerFile", max_rows_per_file
    )
    writer.partitionBy("shard").parquet(path)


def stored_order(docs: DataFrame) -> list[Column]:
    """Return sort columns for the physical Parquet row order, or `doc_id` if not file-backed."""
    try:
        metadata = docs.metadataColumn("_metadata")
        order_by = [metadata["file_path"], metadata["row_index"]]
        docs.select(*order_by)
    except AnalysisException:
        return [F.col("doc_id")]
    return order_by


def _row_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _compute_range_sizes(
    docs: DataFrame, key: Column, num_shards: int
) -> tuple[DataFrame, Ranges]:
    """Return the `key` and `size` of every row, and the per-range totals."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sizes_df = materialize(docs.select(key.alias("key"), _row_bytes().alias("size")))
    return sizes_df, Ranges.measure(sizes_df, F.col("key"), F.col("size"))


def _rank_by_sorting(docs: DataFrame, key: Column, ranges: Ranges) -> DataFrame:
    """Add `size` and store each row's global rank in `slot`, by sorting within ranges."""
    # Stage the range id and key in the output columns, since other names could collide.
    keyed_df = docs.withColumns(
        {"size": _row_bytes(), "shard": ranges.range_of(key), "slot": key}
    )
    return keyed_df.withColumn("slot", ranges.rank(F.col("shard"), F.col("slot")))


def _compute_file_offsets(sizes_df: DataFrame, ranges: Ranges) -> DataFrame:
    """Return each hashed `file` with its `base` offset from row index to rank, null if it varies."""
    key = F.col("key")
    row_offset = ranges.rank(F.col("range"), key) - key["k1"]
    row_offsets_df = sizes_df.withColumn("range", ranges.range_of(key)).select(
        F.xxhash64(key["k0"]).alias("file"), row_offset.alias("shift")
    )
    file_offset = F.when(F.min("shift") == F.max("shift"), F.min("shift"))
    return lookup_table(row_offsets_df.groupBy("file").agg(file_offset.alias("base")))


def _rank_by_file_offset(
    docs: DataFrame, file_path: Column, row_index: Column, offsets_df: DataFrame
) -> DataFrame:
    """Add `size` and store each row's global rank in `slot`, as file offset plus row index."""
    temp_name = f"base_{uuid.uuid4().hex}"
    offset_struct = F.col(temp_name)
    return (
        docs.withColumns(
            {"size": _row_bytes(), "shard": F.xxhash64(file_path), "slot": row_index}
        )
        .join(
            offsets_df.select(F.struct("*").alias(temp_name)),
            F.col("shard") == offset_struct["file"],
            "left",
        )
        .withColumn("slot", F.col("slot") + offset_struct["base"])
        .drop(temp_name)
    )


def _ranks_to_shards(ranked_df: DataFrame, start_ranks: list[int]) -> DataFrame:
    """Convert the global rank in `slot` to a shard and a slot within that shard."""
    rank = F.col("slot")
    sharded_df = ranked_df.withColumn(
        "shard", search_sorted(array_literal(start_ranks), len(start_ranks), rank) - 1
    )
    return sharded_df.withColumn(
        "slot", rank - array_literal(start_ranks)[F.col("shard")]
    )


def _find_shard_boundaries(
    sizes_df: DataFrame, ranges: Ranges, num_shards: int, is_grouped: bool
) -> list[int]:
    """Return the rank of each shard's first row; an empty shard starts where the next one does."""

    def compute_shard_id(offset: Column, size: Column) -> Column:
        return F.floor((offset + size / 2) * num_shards / max(ranges.total_size, 1))

    key = F.col("key")
    size = F.col("size")
    range_id = F.col("range")
    sharded_df = (
        sizes_df.withColumn("range", ranges.range_of(key))
        .withColumns(
            {
                "rank": ranges.rank(range_id, key),
                "offset": ranges.offset(range_id, key, size),
            }
        )
        .withColumn("shard", compute_shard_id(F.col("offset"), size))
    )
    if is_grouped:
        max_row_size = sizes_df.agg(F.max("size")).first()[0]
        group_shards_df = sharded_df.groupBy(key["k0"].alias("group"), "shard").agg(
            F.min("rank").alias("rank"),
            F.min("offset").alias("offset"),
            F.sum(size).alias("size"),
        )
        group_window = Window.partitionBy("group")
        group_offset = F.min("offset").over(group_window)
        group_size = F.sum(size).over(group_window)
        colocated_shard = F.when(
            group_size <= F.lit(max_row_size),
            compute_shard_id(group_offset, group_size),
        )
        sharded_df = group_shards_df.withColumn(
            "shard", colocated_shard.otherwise(F.col("shard"))
        )

    min_rank_by_shard = dict(sharded_df.groupBy("shard").agg(F.min("rank")).collect())
    start_ranks = [ranges.rows_before[-1]]
    for shard in reversed(range(num_shards)):
        start_ranks.append(min_rank_by_shard.get(shard, start_ranks[-1]))
    return start_ranks[:0:-1]
