"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. A query probes
leaves in best-bin-first order. The probe count is calibrated against exact results for a bounded
sample of the queries, so the search is only as wide as the data requires.

For the search, adjacent leaves are packed into cells of bounded size, and oversized leaves are
split across cells. Each task compares one cell with one block of the queries that probe it, so a
cell is shuffled once per such block. Neither the vectors nor the queries are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.batches import BroadcastModel, block_size, map_batches
from hitmill.llm.kmeans_tree import KMeansTree, squared_distances
from hitmill.llm.ranges import array_literal
from hitmill.llm.words import positions_within_groups
from hitmill.sources.scratch import lookup_table, materialize, materialize_counted
from hitmill.sources.tables import ensure_parallelism

BLOCK_ROWS = 8_192
_QUERIES_AT_ONCE = 256
_FOUND = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, its indexed rows (vec_id, embedding, leaf) and the row count per leaf."""

    tree: BroadcastModel[KMeansTree]
    rows: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int


def build_index(
    vectors: DataFrame,
    max_sample: int = 20_000,
    branching: int = 32,
    leaf_size: int = 16,
) -> VectorIndex:
    """Index all valid (vec_id, embedding) rows using a tree fitted on up to `max_sample` of them.

    `leaf_size` is measured in sampled vectors. Rows are excluded if the id or vector is null, or if
    the vector is zero, has a null or non-finite component, or differs from the most common length.
    """
    if branching < 2 or min(max_sample, leaf_size) < 1:
        raise ValueError(
            "branching must be at least 2, and the sample and leaves not empty"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, total = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimensions)
    sample = (
        _to_matrix(_collect_sample(valid_vectors, total, max_sample))
        if total
        else np.zeros((1, 1))
    )
    fitted_tree = KMeansTree.fit(sample, branching, leaf_size)
    broadcast_tree = BroadcastModel(vectors.sparkSession, fitted_tree)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tree = broadcast_tree.load()
        for batch in batches:
            yield *batch.columns, tree.leaves_of(_to_matrix(batch))

    rows = materialize(
        map_batches(
            valid_vectors, assign_leaves, f"{_vector_schema(valid_vectors)}, leaf int"
        )
    )
    leaf_sizes = np.zeros(fitted_tree.leaves, np.int64)
    for leaf, count in rows.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = count
    return VectorIndex(broadcast_tree, rows, leaf_sizes, dimensions)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    max_calibration_queries: int = 200,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each (vec_id, embedding) query.

    Returns (query_id, rank, vec_id, score), where the score is the exact distance in double
    precision. Ranks start at 1, ties go to the smaller id, and self-matches are excluded by id.
    A query returns fewer than `k` rows only if no more exist. Queries that `build_index` would
    exclude return no rows, and duplicate rows count once.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1 and the recall in (0, 1]")
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimensions
    )
    queries, total = materialize_counted(valid_queries.distinct())
    num_probes = calibrate_leaf_probes(
        index, _collect_sample(queries, total, max_calibration_queries), k, recall
    )
    cell_rows = block_size(queries, int(index.leaf_sizes.sum()), block_rows)
    first_cells, cell_counts = _pack_leaves_into_cells(index.leaf_sizes, cell_rows)

    leaf = F.col("leaf")
    cell = array_literal(first_cells.tolist())[leaf] + _hash_bucket(
        array_literal(cell_counts.tolist())[leaf]
    )
    # Queries are small but tree traversal is expensive, so file splits give too little parallelism.
    repartitioned = ensure_parallelism(queries, at_least=math.ceil(total / block_rows))
    routed = materialize(
        _route_queries(index, repartitioned, num_probes, k, first_cells, cell_counts)
    )
    query_blocks, index_blocks = _with_blocks(
        routed, index.rows.withColumn("cell", cell), block_rows
    )

    def search(query_block: pa.Table, rows: pa.Table) -> pa.Table:
        return pa.table(
            _find_k_nearest(query_block, rows, k),
            ["query_id", "vec_id", "score", "leaf"],
        )

    tiles = query_blocks.groupBy("cell", "block").cogroup(
        index_blocks.groupBy("cell", "block")
    )
    candidates = tiles.applyInArrow(search, _FOUND)
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def calibrate_leaf_probes(
    index: VectorIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Return the number of leaves to probe to reach the target `recall` on a small query sample.

    Ground truth comes from a full scan. The probe count increases until the mean recall minus one
    standard error reaches the target.
    """
    broadcast_queries = BroadcastModel(index.rows.sparkSession, queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sample = broadcast_queries.load()
        for batch in batches:
            yield _find_k_nearest(sample, pa.table(batch), k)

    ground_truth = _rank_top_k(map_batches(index.rows, search_batches, _FOUND), k)
    neighbour_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    tree = index.tree.load()
    if not neighbour_leaves:
        return tree.leaves
    recall_curves = []
    for query_id, query in zip(queries["vec_id"].to_pylist(), _to_matrix(queries)):
        if query_id in neighbour_leaves:
            hits_per_leaf = np.bincount(
                neighbour_leaves[query_id], minlength=tree.leaves
            )
            hits_per_probe = hits_per_leaf[list(tree.best_bins(query))]
            recall_curves.append(np.cumsum(hits_per_probe) / hits_per_probe.sum())
    lower_bound = np.mean(recall_curves, axis=0) - np.std(
        recall_curves, axis=0
    ) / math.sqrt(len(recall_curves))
    return int(np.argmax(lower_bound >= recall)) + 1


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _vector_schema(vectors: DataFrame) -> str:
    return f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}"


def _collect_sample(vectors: DataFrame, total: int, size: int) -> pa.Table:
    """Sample at most `size` rows by id hash, prefiltering before collecting to the driver."""
    id_hash = F.xxhash64("vec_id", F.lit(1))
    prefiltered = vectors.filter(
        id_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(total, 1)
    )
    source = vectors if prefiltered.isEmpty() else prefiltered
    return source.orderBy(id_hash).limit(size).toArrow()


def _to_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(vectors)["embedding"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _pack_leaves_into_cells(
    leaf_sizes: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first cell and its cell count, which is 1 unless the leaf is oversized."""
    row_offsets = np.cumsum(leaf_sizes) - leaf_sizes
    return row_offsets // block_rows, np.maximum(leaf_sizes // block_rows, 1)


def _route_queries(
    index: VectorIndex,
    queries: DataFrame,
    num_probes: int,
    k: int,
    first_cells: np.ndarray,
    cell_counts: np.ndarray,
) -> DataFrame:
    """Return one row per query and probed `cell`, with the `leaves` to probe in that cell."""
    broadcast_tree = index.tree
    leaf_sizes = index.leaf_sizes

    def select_leaves(tree: KMeansTree, query: np.ndarray) -> np.ndarray:
        bins = tree.best_bins(query)
        leaves = [*islice(bins, num_probes), *tree.leaves_of(query[None])]
        # Count non-empty leaves rather than rows to guarantee k neighbours despite duplicate rows.
        while np.count_nonzero(leaf_sizes[np.unique(leaves)]) <= k and (
            next_leaves := [*islice(bins, 1)]
        ):
            leaves += next_leaves
        return np.unique(leaves).astype(np.int32)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tree = broadcast_tree.load()
        for batch in batches:
            for row_index, query in enumerate(_to_matrix(batch)):
                leaves = select_leaves(tree, query)
                repeated_leaves = np.repeat(leaves, cell_counts[leaves])
                cells = first_cells[repeated_leaves] + positions_within_groups(
                    cell_counts[leaves]
                )
                cells, starts = np.unique(cells, return_index=True)
                yield *batch.take([row_index] * len(cells)).columns, cells, np.split(
                    repeated_leaves, starts[1:]
                )

    return map_batches(
        queries,
        route_batches,
        f"{_vector_schema(queries)}, cell long, leaves array<int>",
    )


def _with_blocks(
    visiting: DataFrame, stored: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each query with a `block`, and replicate each indexed row to all blocks of its cell."""
    num_blocks = F.col("blocks")
    required_blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
    block_counts = lookup_table(visiting.groupBy("cell").agg(required_blocks))
    block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    return (
        visiting.join(block_counts, "cell")
        .withColumn("block", _hash_bucket(num_blocks))
        .drop("blocks"),
        stored.join(block_counts, "cell").withColumn("block", block_ids).drop("blocks"),
    )


def _hash_bucket(choices: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), choices)


def _find_k_nearest(queries: pa.Table, rows: pa.Table, k: int) -> list[np.ndarray]:
    """Return the `_FOUND` columns for each query's k nearest rows, within its `leaves` if given."""
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int32),
        )
    ]
    if len(queries) and len(rows):
        _, unique_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        rows = rows.take(unique_indices).sort_by("leaf")
        ids = rows["vec_id"].to_numpy()
        leaves = rows["leaf"].to_numpy()
        vectors = _to_matrix(rows)
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = queries.slice(start, _QUERIES_AT_ONCE)
            approx_distances = _approximate_distances(batch, vectors, leaves)
            for query_id, query, distances in zip(
                batch["vec_id"].to_numpy(), _to_matrix(batch), approx_distances
            ):
                candidates = _select_candidates(
                    np.where(ids == query_id, np.inf, distances), query, k
                )
                exact_distances = np.sqrt(
                    np.square(vectors[candidates] - query).sum(axis=1)
                )
                top_k = np.lexsort((ids[candidates], exact_distances))[:k]
                neighbours = candidates[top_k]
                query_ids = np.full(len(top_k), query_id)
                results.append(
                    (
                        query_ids,
                        ids[neighbours],
                        exact_distances[top_k],
                        leaves[neighbours],
                    )
                )
    return [np.concatenate(column) for column in zip(*results)]


def _approximate_distances(
    queries: pa.Table, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute squared distances to vectors sorted by leaf, using infinity for unprobed leaves."""
    query_matrix = _to_matrix(queries)
    if "leaves" not in queries.column_names:
        return squared_distances(query_matrix, vectors)
    probes = queries["leaves"].combine_chunks()
    probed_leaves = probes.flatten().to_numpy()
    query_indices = probes.value_parent_indices().to_numpy()
    distances = np.full((len(query_matrix), len(vectors)), np.inf)
    for leaf, start, size in zip(
        *np.unique(leaves, return_index=True, return_counts=True)
    ):
        leaf_queries = query_indices[probed_leaves == leaf]
        leaf_rows = slice(start, start + size)
        distances[leaf_queries, leaf_rows] = squared_distances(
            query_matrix[leaf_queries], vectors[leaf_rows]
        )
    return distances


def _select_candidates(distances: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Return the indices that may be in the top k, allowing for rounding error in `distances`."""
    finite_indices = np.flatnonzero(distances < np.inf)
    if len(finite_indices) <= k:
        return finite_indices
    kth_distance = np.partition(distances[finite_indices], k - 1)[k - 1]
    return finite_indices[
        distances[finite_indices]
        <= kth_distance + 1e-10 * (abs(kth_distance) + query @ query)
    ]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank by distance. Spark limits each task's rows to the top k per query before the shuffle."""
    window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
