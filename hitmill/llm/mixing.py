"""Interleave sources at target weights using proportionate fairness (Pfair; Baruah et al., 1996).

Block j of a source with share w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Earliest-deadline-first scheduling of the released blocks meets every deadline,
so in every prefix of the mixture each source is less than one block from its target share.

With integer weights the schedule is periodic, and the period is their sum. One cycle is computed
in parallel from the weights alone, and a row's slot is derived from its offset within its source.
Sources of equal weight share the slots of their combined weight round-robin, which respects each
one's release times and deadlines. Only the distinct weights are therefore collected to the driver,
and there are fewer than sqrt(2 * sum) of them.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.llm.batches import map_batches, get_shuffle_partitions
from hitmill.llm.pfair import (
    compute_backlogs,
    deadline,
    schedule_slots,
    count_scheduled_blocks,
)
from hitmill.llm.ranges import Ranges, array_literal, integer_divide, sort_key
from hitmill.sources.scratch import lookup_table, materialize

# Number of quantization steps for fractional weights. Integer weights are never rounded.
RESOLUTION = 10_000
# Number of slots a task schedules per chunk. Affects parallelism only, never the result.
_STRETCH = 2**15

Weights = Mapping[str | None, float]


def schedule_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return every row once per epoch, with its original columns and its position in the mixture.

    `weights` are keyed by the `source` column and need not be normalized. The key None covers all
    rows whose source is null or unlisted. Integer weights are exact, regardless of their sum.
    Fractional weights are rounded to steps of 1 / `RESOLUTION` of the sum, with a minimum of one
    step if positive. To scale to any number of sources, pass a (source, weight) DataFrame of
    integer weights instead. In that case null matches only the null source, and the weights of
    duplicate sources are summed.
    Each source is shuffled using `seed` and split into blocks of `block_size`.

    Weights and blocks are measured in rows, or in `size` units (e.g. tokens or bytes) if given. A
    size that is null or below 1 counts as 1. Rows are never split: a row belongs to the block in
    which it starts, so its source can exceed its share by the remainder of that row.

    These columns are added, overwriting any of the same name: `epoch`, `share` (the rounded
    weight), `block`, `release`, `deadline`, `slot`, `position` (the sort order) and `selected`. The
    mixture ends at the first slot whose source is exhausted, and only earlier rows are selected.
    Unweighted rows have no slot and are not selected. Text content is ignored, and duplicate rows
    and rows with a null id each get their own position.
    """
    scheduled = _assign_positions(
        docs, weights, block_size, epochs, seed, _row_size(size), surplus=True
    )
    temp_col = f"place_{uuid.uuid4().hex}"
    fields = scheduled.schema["place"].dataType.names
    rows = scheduled.select("row.*", F.col("place").alias(temp_col))
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, in order, with only their original columns."""
    scheduled = _assign_positions(
        docs, weights, block_size, epochs, seed, _row_size(size), surplus=False
    )
    return scheduled.filter("place.selected").orderBy("place.position").select("row.*")


def build_tempered_weights_table(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Return (source, weight), keeping small sources in full and downweighting those above the mean.

    A source with k times the mean row count gets k ** exponent times the mean as its weight. Every
    source, including null, gets its own positive weight, regardless of the number of sources.
    If `size` is given, row sizes are summed instead of counting rows.
    """
    source = F.col("source").cast("string").alias("source")
    count = F.col("count")
    counts = materialize(
        docs.groupBy(source).agg(F.sum(_row_size(size)).alias("count"))
    )
    mean = counts.agg(F.avg(count)).first()[0] or 1
    # Round down so a quota never exceeds the source's size, which would end the mixture early.
    quota = F.least(count, F.floor(count / (count / mean) ** (1 - exponent)))
    return counts.select("source", F.greatest(quota, F.lit(1)).alias("weight"))


def collect_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> Weights:
    """Collect `build_tempered_weights_table` into a dict, to inspect or adjust a few sources."""
    return dict(build_tempered_weights_table(docs, exponent, size).collect())


def pfair_cycle(weights: Sequence[int]) -> list[list[int]]:
    """Return each positive weight's slots in one cycle. Deadline ties go to the lower index."""
    slots: list[list[int]] = [[] for _ in weights]
    for slot, (source, _) in enumerate(
        schedule_slots(weights, [0] * len(weights), range(sum(weights)))
    ):
        slots[source].append(slot)
    return slots


def _row_size(size: Column | None) -> Column:
    min_size = F.lit(1).cast("long")
    return min_size if size is None else F.greatest(size.cast("long"), min_size)


def _assign_positions(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int,
    epochs: int,
    seed: int,
    size: Column,
    surplus: bool,
) -> DataFrame:
    """Return (row, place) structs. If `surplus` is false, unselected rows may have no slot."""
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    stream, stream_weights = _build_streams(docs.sparkSession, weights)
    rows = docs.select(
        F.struct("*").alias("row"), stream.alias("stream"), size.alias("size")
    )
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    shuffle_hash = F.xxhash64(F.lit(seed), "epoch", "row.doc_id")
    rows = rows.withColumn(
        "key", sort_key("stream", "epoch", shuffle_hash, "row.doc_id", "size")
    )

    range_id, key = F.col("range"), F.col("key")
    sizes = materialize(rows.drop("row"))
    ranges = Ranges.measure(sizes, key, F.col("size"))
    range_window = Window.partitionBy("range")
    running_window = range_window.orderBy("key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_offsets = sizes.withColumn("range", ranges.range_of(key)).withColumns(
        {
            "nth": F.row_number().over(running_window),
            "offset": ranges.offset(range_id, key, F.col("size")),
        }
    )
    positions = _places(
        materialize(row_offsets.drop("key")), stream_weights, block_size, surplus
    )

    # Union the positions into the shuffle that ranks the rows. A join would shuffle the text again.
    ranged = rows.select("row", "key", ranges.range_of(key).alias("range"))
    combined = ranged.unionByName(positions, allowMissingColumns=True)
    combined = combined.withColumn("is_row", F.col("nth").isNull())
    combined = combined.withColumn(
        "nth", F.coalesce("nth", F.count_if("is_row").over(running_window))
    )
    combined = combined.withColumn(
        "place", F.lag("place").over(range_window.orderBy("nth", "is_row"))
    )
    return combined.filter("is_row").select("row", "place")


def _build_streams(
    spark: SparkSession, weights: Weights | DataFrame
) -> tuple[Column, DataFrame]:
    """Return each row's weight lookup key and a (stream, weight) table of the positive weights."""
    source = F.col("source").cast("string")
    if isinstance(weights, DataFrame):
        if not weights.filter("weight < 0 OR weight % 1 != 0").isEmpty():
            raise ValueError("a table's weights must be whole numbers and not negative")
        weight = F.sum(F.col("weight").cast("long")).alias("weight")
        return source, weights.groupBy(source.alias("stream")).agg(weight).filter(
            "weight > 0"
        )
    source_names = array_literal(
        [name for name in weights if name is not None], "string"
    )
    records = [
        {"stream": name, "weight": weight}
        for name, weight in _to_integer_weights(weights).items()
    ]
    weight_rows = F.inline(
        array_literal(records, "struct<stream: string, weight: long>")
    )
    return F.when(F.array_contains(source_names, source), source), spark.range(
        0, 1, 1, 1
    ).select(weight_rows)


def _to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights to integers and divide them by their GCD."""
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    all_integers = all(weight == int(weight) for weight in weights.values())
    scale = 1 if all_integers else RESOLUTION / sum(weights.values())
    rounded = {
        name: max(1, round(weight * scale))
        for name, weight in weights.items()
        if weight
    }
    divisor = math.gcd(*rounded.values())
    return {name: weight // divisor for name, weight in rounded.items()}


def _places(
    row_offsets: DataFrame, stream_weights: DataFrame, block_size: int, surplus: bool
) -> DataFrame:
    """Compute (range, nth, place) from each row's global `offset` across all streams."""
    streams = _number_streams(row_offsets, stream_weights, block_size)
    aggregates = F.count("*").alias("streams"), F.min("blocks"), F.max("blocks")
    weight_groups = sorted(streams.groupBy("weight").agg(*aggregates).collect())
    period = sum(weight * count for weight, count, _, _ in weight_groups)
    num_slots = min(
        (
            deadline(min_blocks, weight, period)
            for weight, _, min_blocks, _ in weight_groups
        ),
        default=0,
    )
    if surplus:
        num_slots = max(
            [
                num_slots,
                *(
                    deadline(max_blocks - 1, weight, period)
                    for weight, *_, max_blocks in weight_groups
                ),
            ]
        )
    cycle = _schedule_cycle(
        row_offsets,
        {row.weight: row.streams for row in weight_groups},
        min(num_slots, period),
    )

    def with_slots(blocks: DataFrame) -> DataFrame:
        turns = blocks.withColumn("turn", F.col("block") % F.col("weight"))
        cycle_start = integer_divide(F.col("block"), F.col("weight")) * period
        absolute_times = {
            name: cycle_start + F.col(name) for name in ("release", "deadline", "slot")
        }
        # Unweighted rows bypass the join to avoid skew: they would all land in one task.
        scheduled = turns.join(cycle, ["number", "turn"]).withColumns(absolute_times)
        return scheduled.unionByName(
            turns.filter("weight IS NULL"), allowMissingColumns=True
        )

    end_slot = (
        with_slots(streams.withColumnRenamed("blocks", "block"))
        .agg(F.min("slot"))
        .first()[0]
    )
    offset = F.col("offset") - F.col("start")
    slot = F.col("slot")
    blocks = row_offsets.join(
        streams, F.col("stream").eqNullSafe(F.col("name")), "left"
    )
    placement = F.struct(
        "epoch",
        F.try_divide("weight", F.lit(period)).alias("share"),
        *("block", "release", "deadline", "slot"),
        (slot * block_size + offset % block_size).alias("position"),
        F.coalesce(slot < (end_slot or 0), F.lit(False)).alias("selected"),
    )
    scheduled_rows = with_slots(
        blocks.withColumn("block", integer_divide(offset, block_size))
    )
    return materialize(scheduled_rows.select("range", "nth", placement.alias("place")))


def _number_streams(
    row_offsets: DataFrame, stream_weights: DataFrame, block_size: int
) -> DataFrame:
    """Return (name, weight, start, blocks, number), numbered by weight and then name, nulls last."""
    stream_stats = row_offsets.groupBy("stream").agg(
        F.min("offset").alias("start"),
        integer_divide(F.sum("size") + block_size - 1, block_size).alias("blocks"),
    )
    weights_by_name = stream_weights.withColumnRenamed("stream", "name")
    name = F.col("name")
    joined = weights_by_name.join(
        stream_stats, name.eqNullSafe(F.col("stream")), "left"
    ).drop("stream")
    streams = materialize(joined.fillna(0, ["blocks"]))
    key = sort_key("weight", name.isNull(), name)
    ranges = Ranges.measure(streams, key, F.lit(1))
    ranged = streams.withColumn("range", ranges.range_of(key))
    return lookup_table(
        ranged.withColumn("number", ranges.rank(F.col("range"), key)).drop("range")
    )


def _schedule_cycle(
    rows: DataFrame, stream_counts: Mapping[int, int], num_slots: int
) -> DataFrame:
    """Return (number, turn, release, deadline, slot) for the first `num_slots` slots of a cycle.

    `stream_counts` maps each weight to its number of streams, ordered by stream number.
    """
    weights = list(stream_counts)
    counts = list(stream_counts.values())
    chunk_size = _STRETCH
    group_weights = [weight * count for weight, count in stream_counts.items()]
    group_starts = [0, *accumulate(counts)]
    period = sum(group_weights)
    num_chunks = -(-num_slots // chunk_size)
    chunks = rows.sparkSession.range(
        0, num_chunks, 1, max(min(num_chunks, get_shuffle_partitions(rows)), 1)
    )

    def find_min_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield batch["id"], [
                min(compute_backlogs(group_weights, i, chunk_size))
                for i in batch["id"].to_pylist()
            ]

    backlog_rows = (
        map_batches(chunks, find_min_backlogs, "id long, low long").collect()
        if num_chunks > 1
        else []
    )
    min_backlogs = [backlog for _, backlog in sorted(backlog_rows)]

    def schedule_chunk(chunk_id: int) -> Iterator[tuple]:
        chunk_slots = range(
            chunk_id * chunk_size, min((chunk_id + 1) * chunk_size, num_slots)
        )
        scheduled_counts = count_scheduled_blocks(
            group_weights, min_backlogs[:chunk_id], chunk_size
        )
        for slot, (group, block) in zip(
            chunk_slots, schedule_slots(group_weights, scheduled_counts, chunk_slots)
        ):
            turn, index_in_group = divmod(block, counts[group])
            window = turn * period // weights[group], deadline(
                turn, weights[group], period
            )
            yield group_starts[group] + index_in_group, turn, *window, slot

    def schedule_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk_id in batch["id"].to_pylist():
                yield tuple(map(list, zip(*schedule_chunk(chunk_id))))

    schema = "number long, turn long, release long, deadline long, slot long"
    return materialize(map_batches(chunks, schedule_batches, schema))
