"""Word shingles and their circulant MinHash signatures (C-MinHash; Li and Li, 2022)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hitmill.llm.words import (
    NON_BLANK,
    combine_hashes,
    distinct,
    positions_within_groups,
    splitmix64,
    split_words,
)

# Shingles are hashed onto a ring of 2**RING_BITS slots. Collisions can only overestimate document
# similarity, which the exact comparison then corrects.
RING_BITS = 20
_SHINGLE_BATCH_SIZE = 256
_SET_COUNT_THRESHOLD = 8


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts, NON_BLANK)
    ngram_hashes = [words.hashes()]
    for offset in range(1, shingle_size):
        ngram_hashes.append(
            combine_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][offset:])
        )
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        last_offset = max(min(shingle_size, end - start) - 1, 0)
        sets.append(distinct(ngram_hashes[last_offset][start : end - last_offset]))
    return sets


class IntersectionCounter:
    """Computes exact pairwise intersection sizes for a collection of shingle sets.

    Near-duplicates share most of their shingles. Common shingles are compared using bitsets, and
    rare ones through an inverted index of the sets that contain them.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = list(map(len, sets))
        self._offsets = np.cumsum([0, *sizes])
        shingles = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles)
        is_first = np.diff(shingles[order], prepend=~shingles[order[:1]]) != 0
        self._codes = np.empty(len(shingles), np.int64)
        self._codes[order] = np.cumsum(is_first) - 1
        self._owners = set_ids[order]
        self._starts = np.flatnonzero(is_first)
        self._counts = np.diff(self._starts, append=len(shingles))

        is_common = self._counts > max(len(sets) // 64, _SET_COUNT_THRESHOLD)
        self._counts[is_common] = 0
        common_idx = np.flatnonzero(is_common[self._codes])
        word, bit = np.divmod((np.cumsum(is_common) - 1)[self._codes[common_idx]], 64)
        self._bits = np.zeros(
            (-(-np.count_nonzero(is_common) // 64), len(sets)), np.uint64
        )
        np.add.at(
            self._bits, (word, set_ids[common_idx]), np.uint64(1) << bit.view(np.uint64)
        )

    def of(self, set_id: int) -> np.ndarray:
        """Return the number of shingles each set shares with the set at index `set_id`."""
        codes = self._codes[self._offsets[set_id] : self._offsets[set_id + 1]]
        counts = self._counts[codes]
        postings = self._owners[
            np.repeat(self._starts[codes], counts) + positions_within_groups(counts)
        ]
        popcounts = np.bitwise_count(self._bits & self._bits[:, [set_id]]).sum(
            axis=0, dtype=np.int64
        )
        return popcounts + np.bincount(postings, minlength=len(popcounts))


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: two sets are candidates if they match on all `rows` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose a banding whose false negative rate at `threshold` is at most `miss_rate`.

        Uses the most rows per band that still give a pair at the threshold at least a 25% chance
        of matching on a given band.
        """
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the miss rate in (0, 1)"
            )
        similarity = min(threshold, 0.9)
        rows = max(1, math.floor(math.log(0.25, similarity)))
        return cls(math.ceil(math.log(miss_rate, 1 - similarity**rows)), rows)


class CirculantMinHash:
    """Computes MinHash signatures of any length from only two permutations.

    The first, `splitmix64`, hashes shingles to slots on a ring. The second ranks the slots, and
    signature element k is a set's minimum rank after a circular shift of the ranking by k. All of
    a shingle's ranks are therefore contiguous in one lookup table and are read as a single slice.
    """

    def __init__(self, banding: Banding, seed: int = 0):
        self._banding = banding
        self._seed = np.uint64(seed)
        length = banding.bands * banding.rows
        ranking = np.random.RandomState(seed).permutation(2**RING_BITS).astype(np.int32)
        self._shifts = sliding_window_view(
            np.concatenate([ranking, ranking[: length - 1]]), length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set."""
        slots = (splitmix64(shingles ^ self._seed) >> np.uint64(64 - RING_BITS)).view(
            np.int64
        )
        min_ranks = np.full(self._shifts.shape[1], 2**RING_BITS, np.int32)
        for start in range(0, len(slots), _SHINGLE_BATCH_SIZE):
            ranks = self._shifts[slots[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_ranks, ranks.min(axis=0), out=min_ranks)
        return min_ranks

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band: a 64-bit hash of the band index and values."""
        bands = self._banding.bands
        rows = self._banding.rows
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        bucket_keys = np.arange(bands, dtype=np.uint64)
        for row in range(rows):
            bucket_keys = combine_hashes(bucket_keys, signatures[:, row::rows])
        return bucket_keys.view(np.int64)
