"""Cluster near-duplicate documents using circulant MinHash, LSH and exact Jaccard similarity.

1. Reduce each document to a fingerprint of its shingle set and one bucket per band.
   Documents with identical sets collapse into one node, so exact duplicates add no further work.
2. Compare the members of each bucket with a single pivot member. This takes linear time and
   connects nearly all of a cluster, regardless of its size.
3. Resolve buckets that still span several components exactly: compare members outside the bucket's
   largest component with all other members. Pairs within that component are skipped.

Comparisons run in bounded-size tiles. Each returns a spanning forest, not all of its matching pairs.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.batches import block_size, map_batches, slice_batches, select_texts
from hitmill.llm.components import find_component_roots
from hitmill.llm.minhash import (
    Banding,
    CirculantMinHash,
    IntersectionCounter,
    build_shingle_sets,
)
from hitmill.sources.scratch import lookup_table, materialize, materialize_counted

BLOCK_SHINGLES = 200_000
_LINKS_PER_BATCH = 10_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Two documents are connected if
    the Jaccard similarity of their shingle sets is at least `threshold`; banding misses such a pair
    with probability at most `miss_rate`. A component is identified by its smallest document id, and
    that document is marked `kept`. Each task compares two blocks of up to `block_shingles` shingles
    at a time.

    Texts with no words never match. Rows with a null id never match either: they are kept, with a
    null component. Duplicate rows each appear in the output, with the same result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = select_texts(docs)
    banding = Banding.for_threshold(threshold, miss_rate)
    sketches = materialize(_compute_sketches(texts, shingle_words, banding))
    nodes = materialize(_deduplicate_sketches(sketches))
    members = materialize(_find_candidate_buckets(nodes))
    candidate_texts = _get_node_texts(
        texts, lookup_table(members.select("node").distinct())
    )

    def verify_candidates(candidates: DataFrame) -> tuple[DataFrame, int]:
        tiles = _build_block_pairs(
            materialize(candidates), candidate_texts, block_shingles
        )
        return materialize_counted(_links(tiles, shingle_words, threshold))

    edges, _ = verify_candidates(_build_pivot_candidates(members))
    roots = find_component_roots(edges)
    new_edges, num_new_edges = verify_candidates(
        _build_cross_component_candidates(members, roots)
    )
    if num_new_edges:
        roots = find_component_roots(new_edges.union(roots))

    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return sketches.join(
        lookup_table(_assign_component_ids(nodes, roots)), "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by `near_duplicates`, with all columns and one row per non-null id."""
    results = near_duplicates(docs, shingle_words, threshold).filter(
        "doc_id IS NOT NULL"
    )
    by_id = results.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids, num_repeated_ids = materialize_counted(
        by_id.filter("NOT kept OR rows > 1"), "kept"
    )
    deduplicated = docs.join(
        lookup_table(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    if num_repeated_ids:
        repeated_rows = docs.join(
            lookup_table(duplicate_ids.filter("kept")), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["doc_id"]))
    return deduplicated.to(docs.schema)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        minhash = CirculantMinHash(banding)
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            fingerprints = [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ]
            yield batch["doc_id"], list(map(len, shingle_sets)), fingerprints, list(
                minhash.buckets(shingle_sets)
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_batches(texts, sketch_batches, schema)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one `node` per shingle set: the hash of its smallest id, unique but randomly ordered."""
    return (
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.xxhash64("doc_id"))
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's `size` and `pivot`."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", "n_shingles")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    return members.join(lookup_table(buckets.filter("size > 1")), "bucket")


def _get_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct (node, text) rows for `nodes`. Shuffles only if ids are duplicated."""
    node_texts = texts.filter("doc_id IS NOT NULL").select(
        F.xxhash64("doc_id").alias("node"), "text"
    )
    matched, num_rows = materialize_counted(node_texts.join(nodes, "node", "left_semi"))
    return matched if num_rows == nodes.count() else materialize(matched.distinct())


def _build_pivot_candidates(members: DataFrame) -> DataFrame:
    """Group each pivot, as the only probe (`is_guest`), with the members of all its buckets."""
    return members.selectExpr(
        "pivot AS meeting",
        "node",
        "n_shingles",
        "node AS root",
        "node = pivot AS is_guest",
    ).distinct()


def _build_cross_component_candidates(
    members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Group members by their bucket's largest component; those outside it are probes (`is_guest`)."""
    members_with_roots = materialize(
        members.filter("size > 2")
        .join(roots, "node", "left")
        .selectExpr("bucket", "node", "n_shingles", "coalesce(root, node) AS root")
    )
    unresolved_buckets = (
        members_with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("meeting"),
            F.count("*").alias("roots"),
        )
        .filter("roots > 1")
    )
    return (
        members_with_roots.join(lookup_table(unresolved_buckets), "bucket")
        .selectExpr(
            "meeting", "node", "n_shingles", "root", "root != meeting AS is_guest"
        )
        .distinct()
    )


def _build_block_pairs(
    candidates: DataFrame, texts: DataFrame, block_shingles: int
) -> DataFrame:
    """Split each group (`meeting`) into blocks and pair every probe block with every other block."""
    total_shingles = candidates.agg(F.sum("n_shingles")).first()[0] or 0
    # Documents are never split, so even an oversized one counts as at most one block.
    block_fraction = F.least(
        F.col("n_shingles") / block_size(candidates, total_shingles, block_shingles),
        F.lit(1.0),
    )
    block_counts = candidates.groupBy("meeting").agg(
        F.ceil(F.sum(F.when(F.col("is_guest"), block_fraction))).alias("guest_blocks"),
        F.ceil(F.sum(F.when(~F.col("is_guest"), block_fraction))).alias("host_blocks"),
    )
    block_expr = (
        "if(is_guest, pmod(node, guest_blocks), guest_blocks + pmod(node, host_blocks))"
    )
    paired_blocks_expr = "sequence(0, guest_blocks + if(is_guest, host_blocks, 0) - 1)"
    tile = F.xxhash64(
        "meeting", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        candidates.join(lookup_table(block_counts), "meeting")
        .join(texts, "node")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner",
            F.explode(F.array_remove(F.expr(paired_blocks_expr), F.col("block"))),
        )
        .select(tile.alias("tile"), "root", "is_guest", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("is_guest"))
    )


def _links(tiles: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def iter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            columns = [batch[name].to_pylist() for name in ("tile", "root", "is_guest")]
            yield from zip(*columns, build_shingle_sets(batch["text"], shingle_words))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        edges: list[tuple[int, int]] = []
        for _, tile in groupby(iter_candidates(batches), itemgetter(0)):
            _, roots, is_probe, shingle_sets = zip(*tile)
            edges += _find_spanning_edges(
                np.array(roots), shingle_sets, sum(is_probe), min_similarity
            )
            if len(edges) >= _LINKS_PER_BATCH:
                yield list(zip(*edges))
                edges = []
        yield list(zip(*edges))

    return map_batches(tiles, find_edges, "node long, other long")


def _find_spanning_edges(
    roots: np.ndarray,
    shingle_sets: tuple[np.ndarray, ...],
    num_probes: int,
    least: Fraction,
) -> Iterator[tuple[int, int]]:
    """Compare the first `num_probes` sets with all later sets; yield edges that merge components."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = IntersectionCounter(shingle_sets)
    for probe in np.flatnonzero(sizes[:num_probes]):
        remaining = slice(probe + 1, None)
        intersection = intersections.of(probe)[remaining]
        union = sizes[probe] + sizes[remaining] - intersection
        matched_roots = roots[remaining][
            intersection * least.denominator >= union * least.numerator
        ]
        root = int(roots[probe])
        other_roots = set(matched_roots.tolist()) - {root}
        if other_roots:
            roots[np.isin(roots, matched_roots)] = root
            yield from ((root, other) for other in other_roots)


def _assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (fingerprint, component_id) for shingle sets in components with multiple documents."""
    nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = nodes_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.sum("copies").alias("documents")
    )
    duplicate_clusters = lookup_table(components.filter("documents > 1"))
    return nodes_with_roots.join(duplicate_clusters, "root").select(
        "fingerprint", "component_id"
    )
