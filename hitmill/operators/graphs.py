"""Shortest paths and connected components over an edge list (source, target).

Each iteration is materialized to shared storage. This truncates the lineage, and losing an executor
costs at most one iteration. Only a count is collected to the driver, to check for convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.sources.scratch import materialize, materialize_counted

_ENDS = ("source", "target")
_FIRST_COMBINATION = 16


def hops_from(edges: DataFrame, start: str) -> DataFrame:
    """Return (node, hops): the shortest distance from `start` to every reachable node.

    Paging through an archive, in one or both directions, produces a chain of thousands of nodes.
    Edges in such chains are first replaced by weighted shortcuts from the head of the chain, so
    the search does not need one iteration per edge.
    """
    is_candidate_edge = (F.col("target") != start) & (
        F.col("source") != F.col("target")
    )
    edges = materialize(edges.filter(is_candidate_edge).select(*_ENDS).distinct())
    weighted_edges = edges.join(_find_chains(edges), list(_ENDS), "left").selectExpr(
        "coalesce(head, source) AS node", "target", "coalesce(length, 1) AS length"
    )
    distances = _shortest_paths(materialize(weighted_edges), start)
    return distances.withColumn("hops", F.col("hops").cast("int"))


def _find_chains(edges: DataFrame) -> DataFrame:
    """Return each edge with a unique predecessor, its chain's `head` and the `length` from there.

    A shortest path never backtracks, so an edge has a unique predecessor if its source has exactly
    one incoming edge from a node other than its target. `via` is the source of that incoming edge
    at the current head. Each iteration advances to that edge's head (pointer jumping), doubling
    the length. Edges in an isolated cycle never converge, but they are unreachable, so iteration
    stops once they are the only active edges.
    """
    incoming = edges.groupBy(F.col("target").alias("node")).agg(
        F.min("source").alias("one"),
        F.max("source").alias("other"),
        F.count("*").alias("ways"),
    )
    low_in_degree_nodes = incoming.filter("ways <= 2").withColumnRenamed(
        "node", "source"
    )
    chain_edges = (
        edges.join(low_in_degree_nodes, "source")
        .withColumn("origins", F.expr("array_except(array(one, other), array(target))"))
        .filter("size(origins) = 1")
        .selectExpr(*_ENDS, "source AS head", "1L AS length", "origins[0] AS via")
    )
    chains, active_count = materialize_counted(chain_edges)
    previous_active_count = None
    while active_count not in (0, previous_active_count):
        predecessors = chains.select(*_ENDS, "head", "length", "via")
        predecessors = predecessors.toDF(
            "via", "head", "next_head", "further", "next_via"
        )
        extended_chains = chains.join(predecessors, ["via", "head"], "left").selectExpr(
            *_ENDS,
            "coalesce(next_head, via, head) AS head",
            "length + coalesce(further, int(via IS NOT NULL)) AS length",
            "next_via AS via",
            "next_via IS NOT NULL AS is_moving",
        )
        previous_active_count = active_count
        chains, active_count = materialize_counted(extended_chains, "is_moving")
    return chains.select(*_ENDS, "head", "length")


def _shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Compute (node, hops) over edges (node, target, length) using Bellman-Ford relaxation.

    Each iteration writes only its frontier: the nodes whose distance improved. The frontiers are
    compacted whenever their number doubles, which keeps the query plan small.
    """

    def get_min_distances(paths: DataFrame) -> DataFrame:
        return paths.groupBy("node").agg(F.min("hops").alias("hops"))

    start_row = edges.sparkSession.range(1, numPartitions=1)
    distances = frontier = start_row.select(
        F.lit(start).alias("node"), F.col("id").alias("hops")
    )
    iterations = 0
    next_compaction = _FIRST_COMBINATION
    while True:
        candidates = edges.join(frontier, "node").selectExpr(
            "target AS node", "hops + length AS hops"
        )
        is_not_shorter = F.expr("node = known AND hops >= known_hops")
        known_distances = distances.toDF("known", "known_hops")
        improved = get_min_distances(candidates).join(
            known_distances, is_not_shorter, "left_anti"
        )
        frontier, frontier_size = materialize_counted(improved)
        if not frontier_size:
            return get_min_distances(distances)
        distances = distances.union(frontier)
        iterations = iterations + 1
        if iterations == next_compaction:
            distances = materialize(get_min_distances(distances))
            next_compaction = 2 * iterations


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component), where nodes share a label if and only if they are connected.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash. The graph shrinks by a constant factor per iteration, so even a
    long chain takes O(log n) iterations. Nodes without an edge to another node are excluded.
    """
    mappings: list[DataFrame] = []
    edges, edge_count = materialize_counted(_to_undirected(edges))
    while edge_count or not mappings:
        mapping = materialize(_min_hash_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "source", mapping), "target", mapping)
        edges, edge_count = materialize_counted(_to_undirected(contracted))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return materialize(labels)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
        for endpoint in _ENDS
    ]
    return (
        edges.select(
            F.explode(F.array(*_ENDS)).alias("node"),
            F.least(*hashed_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least(*_ENDS).alias("source"), F.greatest(*_ENDS).alias("target")
    )
    return ordered.filter(F.col("source") != F.col("target")).distinct()


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    joined = rows.join(labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(*rows.columns)
