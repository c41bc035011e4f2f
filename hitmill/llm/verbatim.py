"""Single-pass exact matching of many phrases using n-gram hashes."""

import re
import unicodedata
from collections.abc import Iterator

import numpy as np

from hitmill.llm.words import TokenizedTexts, combine_hashes, splitmix64

_FILTER_BITS = 22
_SUFFIX_CHARS = 24
# Scripts treated as having no word delimiters: Thai to Burmese, Khmer, Chinese, Japanese, Korean.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[฀-႟ក-៿⺀-鿿가-힯豈-﫿ｦ-ﾟ" "\U00020000-\U0003ffff]"
)
_SEPARATOR_CODE_POINTS = [
    code for code in range(2**16) if unicodedata.category(chr(code))[0] in "PZ"
]


class NgramIndex:
    """An index of n-grams in a hash sequence, with IDs starting at 0.

    N-grams are deduplicated per owner, keeping the first occurrence.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        owner_ids: np.ndarray,
    ):
        self._lengths = set(lengths.tolist())
        keys = np.zeros(len(starts), np.uint64)
        for length, ngram_hashes in self._runs(hashes):
            keys[lengths == length] = ngram_hashes[starts[lengths == length]]
        key_owner_pairs = np.stack([keys, owner_ids.astype(np.uint64)], axis=1)
        _, self._numbers = np.unique(key_owner_pairs, return_index=True, axis=0)
        self._keys = keys[self._numbers]
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[keys >> (64 - _FILTER_BITS)] = True

    def find(
        self, hashes: np.ndarray, offsets: np.ndarray, batch_size: int = 2_048
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (starts, n-gram IDs) for matches that do not cross text `offsets`."""
        for length, ngram_hashes in self._runs(hashes):
            starts = np.flatnonzero(self._filter[ngram_hashes >> (64 - _FILTER_BITS)])
            starts = starts[
                starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            key_ends = np.searchsorted(self._keys, ngram_hashes[starts], "right")
            cumulative_counts = np.cumsum(
                key_ends - np.searchsorted(self._keys, ngram_hashes[starts])
            )
            for batch_start in range(0, cumulative_counts.max(initial=0), batch_size):
                match_indices = np.arange(
                    batch_start, min(batch_start + batch_size, cumulative_counts[-1])
                )
                hits = np.searchsorted(cumulative_counts, match_indices, "right")
                yield starts[hits], self._numbers[
                    key_ends[hits] - cumulative_counts[hits] + match_indices
                ]

    def _runs(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed n-gram length with the n-gram hashes at every start position."""
        ngram_hashes = hashes
        for length in range(1, max(self._lengths, default=0) + 1):
            if length > 1:
                ngram_hashes = combine_hashes(ngram_hashes[:-1], hashes[length - 1 :])
            if length in self._lengths:
                yield length, ngram_hashes


class NormalizedTexts:
    """A batch of tokenized texts, concatenated with spaces and punctuation removed.

    The characters of text i are `text[offsets[i] : offsets[i + 1]]`.
    """

    def __init__(self, words: TokenizedTexts):
        code_points = np.frombuffer(words.data.decode().encode("utf-32-le"), "<u4")
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )
        self._origins = words.text_starts - np.searchsorted(
            continuation_offsets, words.text_starts
        )
        self._places = np.flatnonzero(
            np.isin(code_points, _SEPARATOR_CODE_POINTS, invert=True)
        )
        self.offsets = np.searchsorted(self._places, self._origins)
        self.text = code_points[self._places].tobytes().decode("utf-32-le")
        self.hashes = splitmix64(code_points[self._places].astype(np.uint64))

    def of(self, text_index: int) -> str:
        """Return the normalized text at `text_index`."""
        return self.text[self.offsets[text_index] : self.offsets[text_index + 1]]

    def is_border(self, position: int) -> bool:
        """Return whether a word boundary can occur just before `position`."""
        if (
            position in (0, len(self.text))
            or self._places[position] > self._places[position - 1] + 1
        ):
            return True
        return count_unspaced_chars(self.text[position - 1 : position + 1]) > 0

    def span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Map a normalized span to start and end character offsets in its source text."""
        text_start = self._origins[text_index]
        return self._places[start] - text_start, self._places[end - 1] + 1 - text_start


class PhraseIndex:
    """An index for character-level matching of whole phrases, with candidates found by suffix."""

    def __init__(self, normalized: NormalizedTexts, text_indices: list[int]):
        self._phrases = [
            (text_index, normalized.of(text_index)) for text_index in text_indices
        ]
        self._lengths = np.minimum(
            np.diff(normalized.offsets)[text_indices], _SUFFIX_CHARS
        )
        suffix_starts = normalized.offsets[1:][text_indices] - self._lengths
        self._runs = NgramIndex(
            normalized.hashes, suffix_starts, self._lengths, np.array(text_indices)
        )

    def find(self, normalized: NormalizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, phrase ID, start, end) for each exact match on word boundaries."""
        for starts, ngram_ids in self._runs.find(normalized.hashes, normalized.offsets):
            text_indices = np.searchsorted(normalized.offsets, starts, "right") - 1
            ends = starts + self._lengths[ngram_ids]
            for text_index, ngram_id, end in zip(
                text_indices.tolist(), ngram_ids.tolist(), ends.tolist()
            ):
                phrase_id, phrase = self._phrases[ngram_id]
                start = end - len(phrase)
                is_match = normalized.text.endswith(
                    phrase, normalized.offsets[text_index], end
                )
                if (
                    is_match
                    and normalized.is_border(start)
                    and normalized.is_border(end)
                ):
                    yield text_index, phrase_id, start, end


def count_unspaced_chars(text: str) -> int:
    """Count the characters from scripts that do not separate words with spaces."""
    return len(_UNSPACED_SCRIPT_PATTERN.findall(text))
