"""Weighted PageRank with a guaranteed error bound.

Dangling nodes distribute their rank uniformly, which only scales the solution. Each iteration
therefore computes `value = 1 + damping * inflow`, and the values are normalized at the end.

If an iteration changes each value by at most e, every value is within a factor 1 ± e of its limit.
The same holds for changes of at most e * value / horizon, where the *horizon* is the number of
iterations after which damping makes any total negligible. Combining the two criteria doubles the
error bound, and normalizing doubles it again.

The *state* has one row per node with its current `value`, its `previous` value, and its value at
the `start` of the current batch of iterations. It is checkpointed after each batch, so losing an
executor costs at most one batch.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hitmill.operators.skew import HOT_KEY_ROWS, with_group_totals
from hitmill.sources.scratch import cached, checkpoint, materialize
from hitmill.sources.tables import count_input_splits

# A multiple of 2 and 3, so closed cycles of either length are in phase at every checkpoint.
_ITERATIONS_PER_CHECKPOINT = 6
# Upper bound on the sum of the values in any graph.
_MAX_TOTAL = 1e15
_LINK_JOIN_KEYS = ["source", "shard"]


class _IterationResult(NamedTuple):
    """A checkpointed state, the maximum change in its last iteration, and the scale factor that
    would balance the rank mass lost and gained per iteration."""

    state: DataFrame
    change: float
    scale: float


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute (node, rank) from edges (source, target, weight), within a relative `tolerance`."""
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must lie between 0 and 1, and the tolerance above 0"
        )
    links = materialize(_build_sharded_links(materialize(edges), damping, busy_rows))
    # Cache the links partitioned and sorted by join key to avoid reshuffling them every iteration.
    links = links.repartition(max(count_input_splits(links), 1), *_LINK_JOIN_KEYS)
    with cached(links.sortWithinPartitions(*_LINK_JOIN_KEYS)) as links:
        state = _iterate_until_converged(
            links, damping, tolerance / (4 + 3 * tolerance)
        )
    total = state.agg(F.sum("value")).scalar()
    return state.select("node", (F.col("value") / total).alias("rank"))


def _iterate_until_converged(
    links: DataFrame, damping: float, convergence_threshold: float
) -> DataFrame:
    """Run batches of iterations until the last change is at most `convergence_threshold`.

    In closed cycles, the error decays only by a factor of `damping` per iteration. When convergence
    slows to that rate, power extrapolation cancels the error (Haveliwala, Kamvar et al., 2003).
    """
    # Initialize from each node's observed incoming traffic, which already approximates its rank.
    initial_value = (1 + F.sum("weight")).cast("double").alias("value")
    result = _checkpoint_state(
        _aggregate_incoming_links(links, initial_value, F.lit(0.0).alias("previous")),
        damping,
    )
    worst_case_decay = damping**_ITERATIONS_PER_CHECKPOINT
    # Extrapolation amplifies the error in longer cycles. This many batches more than offset that.
    extrapolation_interval = max(
        2, math.log((1 - worst_case_decay) / 4, worst_case_decay)
    )
    changes: list[float] = []
    while result.change > convergence_threshold:
        start_value = F.col("value") * result.scale
        if (
            len(changes) >= extrapolation_interval
            and changes[-1] > 0.6 * worst_case_decay * changes[-2]
        ):
            start_value = (start_value - worst_case_decay * F.col("start")) / (
                1 - worst_case_decay
            )
            changes.clear()
        state = result.state.withColumns({"value": start_value, "start": start_value})
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            state = _run_iteration(state, links)
        result = _checkpoint_state(state, damping)
        changes.append(result.change)
    return result.state


def _run_iteration(state: DataFrame, links: DataFrame) -> DataFrame:
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    sharded_state = state.select(F.col("node").alias("source"), shard, "value", "start")
    return _aggregate_incoming_links(
        sharded_state.join(links, _LINK_JOIN_KEYS),
        (1 + F.sum(F.col("share") * F.col("value"))).alias("value"),
        _self_loop_value("value").alias("previous"),
        _self_loop_value("start").alias("start"),
    )


def _aggregate_incoming_links(links: DataFrame, *aggregations: Column) -> DataFrame:
    """Build a state DataFrame by aggregating each node's incoming links."""
    node_attributes = [
        _self_loop_value(name).alias(name) for name in ("shards", "kept")
    ]
    return links.groupBy(F.col("target").alias("node")).agg(
        *aggregations, *node_attributes
    )


def _self_loop_value(column: str) -> Column:
    """Return an aggregate expression for the value of `column` on a node's self-loop."""
    return F.max(F.when(F.col("is_own"), F.col(column)))


def _checkpoint_state(state: DataFrame, damping: float) -> _IterationResult:
    value = F.col("value")
    previous = F.col("previous")
    horizon = (1 + math.log(_MAX_TOTAL)) / (1 - damping)
    max_change = F.coalesce(
        F.max(F.abs(value - previous) / (1 + F.abs(value) / horizon)), F.lit(0.0)
    )
    scale = F.try_divide(F.count("*"), F.sum(value * (1 - F.col("kept"))))
    observation = Observation()
    checkpointed = checkpoint(
        state.observe(observation, max_change.alias("change"), scale.alias("scale"))
    )
    return _IterationResult(checkpointed, **observation.get)


def _build_sharded_links(edges: DataFrame, damping: float, busy_rows: int) -> DataFrame:
    """Return the edges with the `share` of the source's value that each one propagates.

    To limit skew, a high-degree node's edges are hashed into `shards` of about `busy_rows` rows.
    Each node also gets a zero-share self-loop, which keeps it in the result and carries its
    attributes: its number of `shards` and the fraction of its value `kept` in the graph per
    iteration.
    """
    aggregations = {"leaving": (F.sum, "weight"), "degree": (F.sum, F.lit(1))}
    num_shards = F.greatest(F.ceil(F.col("degree") / busy_rows), F.lit(1)).cast("int")
    links = with_group_totals(edges, ["source"], "target", aggregations).select(
        "source",
        "target",
        "weight",
        F.pmod(F.hash("target"), num_shards).alias("shard"),
        (damping * F.col("weight") / F.col("leaving")).alias("share"),
        F.lit(False).alias("is_own"),
    )
    endpoints = F.stack(F.lit(2), "source", F.lit(1), "target", F.lit(0)).alias(
        "source", "degree"
    )
    nodes = (
        edges.select(endpoints).groupBy("source").agg(F.sum("degree").alias("degree"))
    )
    self_loops = nodes.select(
        "source",
        F.col("source").alias("target"),
        F.lit(0).alias("weight"),
        F.lit(0).alias("shard"),
        F.lit(0.0).alias("share"),
        F.lit(True).alias("is_own"),
        num_shards.alias("shards"),
        F.when(F.col("degree") > 0, damping).otherwise(0.0).alias("kept"),
    )
    return links.unionByName(self_loops, allowMissingColumns=True)
