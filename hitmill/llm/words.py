"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_UNICODE_PUNCTUATION = "[ -¿ -⁯　-〃]"


def _build_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# NON_BLANK splits on ASCII whitespace; ALPHANUMERIC splits on any non-alphanumeric ASCII character.
NON_BLANK = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text i has the word indices `offsets[i]:offsets[i + 1]`.

    `data` holds the concatenated texts; `starts`, `lengths` and `text_starts` are in bytes.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = splitmix64(
            blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        byte_offsets = 8 * (positions_within_groups(extra_block_counts) + 1)
        extra_blocks = blocks[
            self.starts[word_indices] + byte_offsets
        ] & _LOW_BYTE_MASKS.take(lengths[word_indices] - byte_offsets, mode="clip")
        np.add.at(
            hashes,
            word_indices,
            splitmix64(splitmix64(extra_blocks) + byte_offsets.view(np.uint64)),
        )
        return hashes + lengths.view(np.uint64) * _GOLDEN_RATIO

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map inclusive word ranges `first` to `last` to character offsets within their texts."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        text_starts = self.text_starts[
            np.searchsorted(self.offsets, first, "right") - 1
        ]
        byte_offsets = np.stack(
            [text_starts, self.starts[first], self.starts[last] + self.lengths[last]]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, ends - text_starts


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts using `NON_BLANK` or `ALPHANUMERIC`. The texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return TokenizedTexts(
        data, starts, lengths, np.searchsorted(starts, text_starts), text_starts
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts in any script, lowercasing them and treating punctuation as separators."""
    cleaned_texts = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    return split_words(pc.utf8_lower(cleaned_texts), ALPHANUMERIC)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudorandom permutation of uint64 values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each prefix hash with the hash of the next element in its sequence."""
    return splitmix64(prefix_hashes + _GOLDEN_RATIO) + next_hashes


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
