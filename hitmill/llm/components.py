"""Connected components in a few shuffles, for graphs with many small clusters and a few huge ones."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.batches import map_batches
from hitmill.sources.scratch import materialize_counted

LINKS_PER_TASK = 500_000
_STARS = "node long, root long, is_adopted boolean"


def find_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, root) for edges (node, other), where root is the component's smallest node.

    Root nodes have no output row. Node IDs should be hashes: with random ordering, even a long
    chain converges in a logarithmic number of iterations.

    Edges are partitioned by their larger endpoint, and each task contracts its edges into stars.
    This connects the parents of any node that has several, and repeats until each node has one.
    A high-degree node soon stops being a child, so its edges spread across tasks, avoiding skew.
    Each iteration is materialised to shared storage, and only a count is returned to the driver.
    """
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    forest = map_batches(edges.select("node", "other"), _contract_each_batch, _STARS)
    n_linked = 1
    while n_linked:
        by_node = forest.select("node", "root").repartition(num_partitions, "node")
        forest, n_linked = materialize_counted(
            map_batches(by_node, _contract_to_stars, _STARS), "is_adopted"
        )

    n_updated = 1
    while n_updated:
        parents = forest.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        compressed = forest.join(parents, "root", "left").selectExpr(
            "node", "coalesce(above, root) AS root", "above IS NOT NULL AS has_moved"
        )
        forest, n_updated = materialize_counted(compressed, "has_moved")
    return forest.select("node", "root")


def _contract_each_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        yield from _contract_to_stars(iter([batch]))


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Link each node to its smallest reachable node, flagging those with no parent in these batches."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while not np.array_equal(*(root_pairs := roots[endpoints])):
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    had_no_parent = np.ones(len(nodes), bool)
    had_no_parent[endpoints[0]] = False
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    yield nodes[children], nodes[roots[children]], had_no_parent[children]
