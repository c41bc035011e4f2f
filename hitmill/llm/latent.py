"""Latent semantic analysis of passages using a distributed randomised SVD (Halko et al., 2011).

Texts are split into passages of `PASSAGE_WORDS` words, which form the rows of a TF-IDF matrix A
over hashed terms. A is never stored or shuffled. Each task computes its rows' contribution to
A^T A times a thin random matrix, and only that fixed-size product is summed across tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.batches import map_batches, slice_batches
from hitmill.llm.words import (
    TokenizedTexts,
    split_normalized_words,
    positions_within_groups,
    splitmix64,
)
from hitmill.sources.tables import count_input_splits

PASSAGE_WORDS = 16
# Words are hashed to term IDs starting at 1. Term 0 is padding and has zero weight.
TERMS = 2**15
_OVERSAMPLING = 8
_SLABS = 64
_FAN_IN = 256
_PASSAGES_AT_ONCE = 16_384
_ROWS_IN_CACHE = 512
_SHORT_POSTINGS = 32


@dataclass(frozen=True)
class Passages:
    """Consecutive passages, each with its distinct terms, source text index and first word index."""

    terms: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray

    @classmethod
    def cut(cls, words: TokenizedTexts, hashes: np.ndarray) -> "Passages":
        """Split texts into fixed-length passages. The last passage of a text may be shorter."""
        counts = -(-words.counts // PASSAGE_WORDS)
        shifts = (np.cumsum(counts) - counts) * PASSAGE_WORDS - words.offsets[:-1]
        terms = np.zeros((counts.sum(), PASSAGE_WORDS), np.int32)
        positions = np.arange(len(hashes)) + np.repeat(shifts, words.counts)
        terms.ravel()[positions] = (splitmix64(hashes) >> 32) * np.uint64(
            TERMS - 1
        ) // 2**32 + 1
        text_indices = np.repeat(np.arange(len(counts)), counts)
        first_words = (
            words.offsets[text_indices]
            + positions_within_groups(counts) * PASSAGE_WORDS
        )
        return cls(_deduplicate_terms(terms), text_indices, first_words)


class PassageWindows(NamedTuple):
    """Sliding windows of two adjacent passages, so phrases that cross a boundary are not missed.

    Each window has the index of its first passage, its distinct terms, its latent vector and the
    norm of its full TF-IDF vector. A text with only one passage uses that passage as its window.
    """

    firsts: np.ndarray
    terms: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """Holds each term's passage-level IDF and its IDF-weighted row of the singular vectors."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> PassageWindows:
        """Build sliding windows over the passages and project them into the latent space."""
        terms = np.vstack([passages.terms, np.zeros(PASSAGE_WORDS, np.int32)])
        has_next = np.diff(passages.owners, append=-1) == 0
        first_idx = np.flatnonzero(
            has_next | (np.diff(passages.owners, prepend=-1) != 0)
        )
        second_idx = np.where(has_next[first_idx], first_idx + 1, -1)
        vectors = sum_rows(self.term_vectors, terms)
        window_terms = _deduplicate_terms(
            np.hstack([terms[first_idx], terms[second_idx]])
        )
        norms = np.sqrt(np.square(self.idf).take(window_terms).sum(axis=1))
        return PassageWindows(
            first_idx, window_terms, vectors[first_idx] + vectors[second_idx], norms
        )

    def full_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact row-wise TF-IDF dot products from two arrays of distinct terms."""
        sorted_terms = np.sort(np.hstack([left, right]), axis=1)
        shared_terms = sorted_terms[:, 1:] * (
            sorted_terms[:, 1:] == sorted_terms[:, :-1]
        )
        return np.square(self.idf).take(shared_terms).sum(axis=1)


def fit_latent_space(
    corpus: DataFrame, targets: DataFrame, rank: int, passes: int = 1
) -> LatentSpace:
    """Fit a latent space from the top `rank` right singular vectors of both tables' passages.

    Rows are scaled to give both tables equal weight. Otherwise the most frequent corpus words would
    dominate the space, and the few `targets` being searched for would not be represented.

    One scan counts the terms, followed by `passes` scans of subspace iteration. The vectors are
    recovered from the last product using the Nystrom method (Tropp et al., 2017).
    """
    if rank < 1 or passes < 1:
        raise ValueError("the rank and the number of passes must be at least 1")
    tables = (corpus, targets)
    counts = np.zeros((len(tables), TERMS, 1))
    for texts, term_counts in zip(tables, counts):
        _tree_aggregate_into(term_counts, texts, _count_terms)
    frequencies = counts.sum(axis=0)
    idf = (np.log((frequencies[0] + 1) / (frequencies + 1)) + 0.1).astype(np.float32)
    idf[0] = 0

    basis = np.random.default_rng(0).standard_normal(
        (TERMS, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(passes):
        probe = _whiten(basis, basis)
        multiply = _gram_product(corpus, idf, probe)
        basis = np.zeros(probe.shape, np.float32)
        for texts, term_counts in zip(tables, counts):
            _tree_aggregate_into(
                basis, texts, multiply, weight=1 / max(term_counts.item(0), 1)
            )
        basis *= idf
        if not basis.any():
            return LatentSpace(idf.ravel(), np.zeros((TERMS, 1), np.float32))
    basis = _whiten(basis, probe)
    return LatentSpace(idf.ravel(), _whiten(basis, basis)[:, :rank] * idf)


def sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the matrix rows selected by each row of `indices` (a sparse-dense matrix product)."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _ROWS_IN_CACHE):
        first_column, *other_columns = indices[start : start + _ROWS_IN_CACHE].T
        total = matrix.take(first_column, axis=0)
        for column in other_columns:
            total += matrix.take(column, axis=0)
        sums[start : start + _ROWS_IN_CACHE] = total
    return sums


def add_to_rows(matrix: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add each row of `values` into the matrix rows given by `indices`, skipping row 0.

    This is the transpose of `sum_rows`. Frequently indexed rows are summed individually, while the
    many infrequent rows are summed in vectorised batches.
    """
    flat_indices = indices.ravel().astype(np.uint16)
    postings = np.argsort(flat_indices, kind="stable") // indices.shape[1]
    counts = np.bincount(flat_indices, minlength=1)
    starts = np.cumsum(counts) - counts
    counts[0] = 0
    for row in np.flatnonzero(counts > _SHORT_POSTINGS):
        matrix[row] += values.take(postings[starts[row] :][: counts[row]], axis=0).sum(
            axis=0
        )
    for count in range(1, _SHORT_POSTINGS + 1):
        rows = np.flatnonzero(counts == count)
        matrix[rows] += sum_rows(
            values, postings[starts[rows, None] + np.arange(count)]
        )


def _deduplicate_terms(terms: np.ndarray) -> np.ndarray:
    sorted_terms = np.sort(terms, axis=1)
    sorted_terms[:, 1:] *= sorted_terms[:, 1:] != sorted_terms[:, :-1]
    return sorted_terms


def _count_terms(chunks: Iterator[np.ndarray]) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""
    counts = np.zeros(TERMS)
    for terms in chunks:
        counts[1:] += np.bincount(terms.ravel(), minlength=TERMS)[1:]
        counts[0] += len(terms)
    return counts


def _gram_product(
    texts: DataFrame, idf: np.ndarray, probe: np.ndarray
) -> Callable[[Iterator[np.ndarray]], np.ndarray]:
    """Return a function that computes one partition's contribution to A^T A @ probe.

    Rows of A are normalised to unit length. The caller must apply the left IDF factor.
    """
    weighted_probe = texts.sparkSession.sparkContext.broadcast(probe * idf)
    squared_idf = np.square(idf.ravel())

    def multiply(chunks: Iterator[np.ndarray]) -> np.ndarray:
        product = np.zeros_like(weighted_probe.value)
        for terms in chunks:
            projections = sum_rows(weighted_probe.value, terms)
            projections /= squared_idf[terms].sum(axis=1, keepdims=True)
            add_to_rows(product, terms, projections)
        return product

    return multiply


def _iter_term_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = np.empty((0, PASSAGE_WORDS), np.int32)
    for batch in slice_batches(batches):
        words = split_normalized_words(batch["text"])
        buffer = np.vstack([buffer, Passages.cut(words, words.hashes()).terms])
        while len(buffer) >= _PASSAGES_AT_ONCE:
            yield buffer[:_PASSAGES_AT_ONCE]
            buffer = buffer[_PASSAGES_AT_ONCE:]
    if len(buffer):
        yield buffer


def _tree_aggregate_into(
    matrix: np.ndarray,
    texts: DataFrame,
    aggregate_fn: Callable[[Iterator[np.ndarray]], np.ndarray],
    weight: float = 1.0,
) -> None:
    """Apply `aggregate_fn` to each partition's passages and add the weighted sum to `matrix`.

    Like `matrix`, each partial result has one row per term. Partials are split into blocks and
    summed by tree aggregation. Blocks are accumulated as they stream in, so no task holds more
    than one matrix or reads more than a few, regardless of the number of tasks.
    """
    dtype = matrix.dtype

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block_id, block in enumerate(
            np.split(aggregate_fn(_iter_term_chunks(batches)), _SLABS)
        ):
            if block.any():
                yield [block_id], [block.tobytes()]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, block in zip(batch["slab"].to_pylist(), batch["cells"]):
                values = np.frombuffer(block.as_buffer(), dtype)
                totals[block_id] = np.add(
                    values, totals.get(block_id, 0), dtype=np.float64
                )
        yield list(totals), [total.astype(dtype).tobytes() for total in totals.values()]

    schema = "slab int, cells binary"
    partials = map_batches(texts.select("text"), aggregate_partition, schema)
    num_partials = count_input_splits(texts)
    while num_partials > _FAN_IN:
        num_partials = math.ceil(num_partials / _FAN_IN)
        bucket = F.spark_partition_id() % num_partials
        partials = map_batches(
            partials.repartition(num_partials * _SLABS, "slab", bucket), combine, schema
        )
    blocks = matrix.reshape(_SLABS, -1)
    for block_id, block_bytes in map_batches(
        partials.repartition("slab"), combine, schema
    ).collect():
        blocks[block_id] += weight * np.frombuffer(block_bytes, dtype)


def _whiten(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whiten `matrix` by (other^T matrix)^(-1/2), dropping directions with near-zero eigenvalues.

    Columns are ordered by descending eigenvalue. If `other` is `matrix`, they are its left singular
    vectors. The result overwrites `matrix` in place.
    """
    block_pairs = zip(np.split(other, _SLABS), np.split(matrix, _SLABS))
    gram = sum(left.T.astype(np.float64) @ right for left, right in block_pairs)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    retained = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1]
    transform = eigenvectors[:, retained] / np.sqrt(eigenvalues[retained])
    for block in np.split(matrix, _SLABS):
        block[:, : len(retained)] = block @ transform
    return matrix[:, : len(retained)]
