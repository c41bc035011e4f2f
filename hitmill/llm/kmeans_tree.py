"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """Stores the child centroids and child IDs of each internal node. Node 0 is the root.

    A negative child ID c encodes leaf -1 - c. Leaves are numbered from left to right, so leaves
    with nearby IDs are close in vector space.
    """

    centroids: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split a sample until each leaf has at most `leaf_size` vectors, or only identical ones."""
        rng = np.random.RandomState(0)
        centroids: list[np.ndarray] = [sample.mean(axis=0, keepdims=True)]
        children: list[list[int]] = [[]]
        stack, num_leaves = [(0, sample)], 0
        while stack:
            parent, vectors = stack.pop()
            num_clusters = min(branching, -(-len(vectors) // leaf_size))
            means, labels = _k_means(vectors, num_clusters, rng)
            if len(means) == 1:
                num_leaves += 1
                children[parent].append(-num_leaves)
                continue
            children[parent].append(len(centroids))
            stack += [
                (len(centroids), vectors[labels == i]) for i in range(len(means))
            ][::-1]
            centroids.append(means)
            children.append([])
        return cls(centroids, children, num_leaves)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at each node."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaf_ids[rows] = -1 - node
            elif len(rows):
                nearest = squared_distances(vectors[rows], self.centroids[node]).argmin(
                    axis=1
                )
                branches = enumerate(self.children[node])
                stack += [(child, rows[nearest == i]) for i, child in branches]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, always expanding the closest unexplored branch."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            distances = np.square(self.centroids[node] - query).sum(axis=1)
            for branch in zip(distances.tolist(), self.children[node]):
                heapq.heappush(queue, branch)


def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Rounding error grows with the norms."""
    squared_norms = [
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (rows, columns)
    ]
    return squared_norms[0][:, None] - 2 * rows @ columns.T + squared_norms[1]


def _k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.RandomState
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `num_clusters` centroids and per-vector labels, using k-means++ and Lloyd's algorithm."""
    seeds = [vectors[rng.randint(len(vectors))]]
    min_sq_distances = np.square(vectors - seeds[0]).sum(axis=1)
    while len(seeds) < num_clusters and min_sq_distances.any():
        seeds.append(
            vectors[
                rng.choice(len(vectors), p=min_sq_distances / min_sq_distances.sum())
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(vectors - seeds[-1]).sum(axis=1)
        )
    means = np.array(seeds)
    for _ in range(_LLOYD_STEPS if len(seeds) > 1 else 1):
        nearest = squared_distances(vectors, means).argmin(axis=1)
        nonempty_clusters, labels = np.unique(nearest, return_inverse=True)
        membership = np.arange(len(nonempty_clusters))[:, None] == labels
        means = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return means, labels
