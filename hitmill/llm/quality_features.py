"""Text quality features that distinguish prose from noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from hitmill.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    combine_hashes,
    distinct,
    splitmix64,
    split_words,
)

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    "\t",
    ".",
    ",",
    "!",
    "?",
    ":;",
    "'\"`",
    "()[]{}<>",
    "-_=+~^",
    "/\\@",
    "|",
    "#$%&*",
)
_MAX_WORD_LENGTH = 24
# Tokenize by line: newlines become the delimiter, and spaces become underscores.
_LINE_TRANSLATION_TABLE = bytes.maketrans(b" \n", b"_ ")
_TEXT_INDEX_BITS = np.uint64(24)
# Each feature is expanded into hinge terms at these knots, so its effect can be piecewise linear.
_KNOTS = np.array([0, 0.15, 0.3, 0.5, 0.7])


def extract_quality_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of features in [0, 1] per text, and a mask of the texts that contain words."""
    words = split_words(texts, ALPHANUMERIC)
    lines = split_words(texts, _LINE_TRANSLATION_TABLE)
    hashes = words.hashes()
    bigram_hashes = combine_hashes(np.roll(hashes, 1), hashes)
    first_word_indices = words.offsets[:-1][words.counts > 0]
    bigram_hashes[first_word_indices] = hashes[first_word_indices]
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[first_word_indices] = False

    char_ratios = _character_class_ratios(texts)
    length_ratios = _word_category_ratios(
        words, np.minimum(words.lengths, _MAX_WORD_LENGTH), _MAX_WORD_LENGTH + 1
    )
    ratios = np.column_stack(
        [
            char_ratios,
            char_ratios[:, _CHARACTER_CLASSES.index("!") : -1].sum(axis=1),
            np.cumsum(length_ratios, axis=1)[:, [1, 2, 3, 4, 5, 8, 12]],
            length_ratios[:, _MAX_WORD_LENGTH],
            _word_category_ratios(words, repeats_previous, 2)[:, 1],
            _duplicate_ratio(words, hashes),
            _duplicate_ratio(words, bigram_hashes),
            _duplicate_ratio(lines, lines.hashes()),
        ]
    )
    base_features = np.sqrt(ratios)
    hinge_features = np.maximum(base_features[:, :, None] - _KNOTS, 0).reshape(
        len(texts), -1
    )
    # Ratios are noisy for short texts, so let the model weight them by text length.
    inv_sqrt_length = 1 / np.sqrt(np.maximum(words.counts, 1))[:, None]
    return (
        np.hstack([hinge_features, base_features * inv_sqrt_length, inv_sqrt_length]),
        words.counts > 0,
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes per character class, control characters last."""
    classes = [group.encode() for group in _CHARACTER_CLASSES]
    classes.append(
        bytes(byte for byte in range(32) if chr(byte) not in string.whitespace)
    )
    membership = np.zeros((256, len(classes)))
    for class_index, class_bytes in enumerate(classes):
        membership[list(class_bytes), class_index] = 1
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = np.array(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in encoded]
    )
    return counts @ membership / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _word_category_ratios(
    words: TokenizedTexts, categories: np.ndarray, num_categories: int
) -> np.ndarray:
    """Return the fraction of each text's words in each category."""
    counts = np.bincount(
        words.owners * num_categories + categories,
        minlength=len(words.counts) * num_categories,
    )
    return counts.reshape(-1, num_categories) / np.maximum(words.counts, 1)[:, None]


def _duplicate_ratio(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in that text."""
    hash_bits = np.uint64(64) - _TEXT_INDEX_BITS
    packed_keys = distinct(
        words.owners.view(np.uint64) << hash_bits
        | splitmix64(hashes) >> _TEXT_INDEX_BITS
    )
    distinct_counts = np.bincount(
        (packed_keys >> hash_bits).view(np.int64), minlength=len(words.counts)
    )
    return (words.counts - distinct_counts) / np.maximum(words.counts, 1)
