"""Tests for the vectorized word tokenizer, using regular expressions as a reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hitmill.llm.batches import slice_batches
from hitmill.llm.words import (
    ALPHANUMERIC,
    NON_BLANK,
    split_normalized_words,
    split_words,
)

TEXTS = st.lists(st.text("aAaab9 \n\x0b\x1c\0.é🌱", max_size=60), max_size=6)
PATTERNS = {
    NON_BLANK: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_word_counts_spans_and_hashes_match_regex_reference(texts, alphabet):
    words = split_words(pa.array(texts, pa.string()), alphabet)
    matches_per_text = [
        list(re.finditer(PATTERNS[alphabet], text.lower())) for text in texts
    ]
    assert words.counts.tolist() == list(map(len, matches_per_text))

    all_matches = [match for matches in matches_per_text for match in matches]
    word_indices = np.arange(len(all_matches))
    assert list(zip(*words.spans(word_indices, word_indices))) == [
        match.span() for match in all_matches
    ]
    tokens = [match[0] for match in all_matches]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    tokens = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(split_words(pa.array(tokens), NON_BLANK).hashes())) == 41


def test_normalization_ignores_case_and_typographic_punctuation():
    hashes = (
        split_normalized_words(pa.array(["“ÉTÉ” — Übel!", "été übel"]))
        .hashes()
        .tolist()
    )
    assert hashes[:2] == hashes[2:]


def test_slice_batches_keeps_all_rows_intact():
    texts = ["x" * 50, "", "y", "z" * 9, "", "w" * 30]
    batches = list(slice_batches([pa.record_batch({"text": texts})], size=10))
    assert len(batches) > 2
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
