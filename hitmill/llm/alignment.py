"""Bit-parallel longest common subsequence (LCS) between a short sequence and a span of text."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence


class LcsAligner:
    """Aligns tokens to a fixed sequence using the bit-parallel algorithm of Crochemore et al. (2001)."""

    def __init__(self, sequence: Sequence[Hashable]):
        self.length = len(sequence)
        self._forward = _build_match_masks(sequence)
        self._backward = _build_match_masks(sequence[::-1])

    def common(self, tokens: Sequence[Hashable]) -> tuple[int, int, int]:
        """Return the LCS length and the start and end of a minimal span of `tokens` containing an LCS."""
        length, end = self._longest(self._forward, tokens)
        _, span_length = self._longest(self._backward, tokens[:end][::-1])
        return length, end - span_length, end

    def upper_bound(self, tokens: Iterable[Hashable]) -> int:
        """Return an upper bound on the LCS length, ignoring token order."""
        return sum(map(self._forward.get, self._forward.keys() & tokens)).bit_count()

    def common_length(self, tokens: Sequence[Hashable]) -> int:
        """Return the LCS length."""
        return self._longest(self._forward, tokens)[0]

    def longest_run(self, tokens: Iterable[Hashable]) -> int:
        """Return the length of the longest contiguous match (longest common substring)."""
        max_length, runs = 0, []
        for token in tokens:
            # runs[n] is a bitmask of the sequence positions where a match of n + 1 tokens ends.
            mask = self._forward.get(token, 0)
            runs = list(filter(None, [mask, *(run << 1 & mask for run in runs)]))
            max_length = max(max_length, len(runs))
        return max_length

    def _longest(
        self, masks: dict[Hashable, int], tokens: Iterable[Hashable]
    ) -> tuple[int, int]:
        """Return the LCS length and the length of the shortest prefix of `tokens` that reaches it."""
        unmatched = full_mask = (1 << self.length) - 1
        length = prefix_length = 0
        for position, mask in enumerate(map(masks.get, tokens), 1):
            if mask:
                matches = unmatched & mask
                unmatched = (unmatched + matches) | (unmatched - matches)
                if unmatched > full_mask:
                    unmatched &= full_mask
                    length, prefix_length = length + 1, position
        return length, prefix_length


def _build_match_masks(sequence: Iterable[Hashable]) -> dict[Hashable, int]:
    masks: dict[Hashable, int] = defaultdict(int)
    for position, token in enumerate(sequence):
        masks[token] |= 1 << position
    return masks
