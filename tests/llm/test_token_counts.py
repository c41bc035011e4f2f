"""Tests that incremental token counts after edits match re-encoding the full text."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hitmill.errors import MissingInputError
from hitmill.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    TokenTree,
    apply_edits,
    count_tokens,
    build_encoder,
    read_ranks,
    with_edits,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

EDIT_SCHEMA = "doc_id long, edit_no int, start long, length long, replacement string"
TEXT_FRAGMENTS = [*"ab1 ,.'s\n\t\x1c é語。🌱_", "  ", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def encode():
    ranks = read_ranks()
    encoding = tiktoken.Encoding(
        "t", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=500)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 90), st.integers(0, 30), TEXTS)),
    st.integers(1, 9),
)
def test_incremental_count_matches_full_reencoding(encode, text, edits, leaf_chars):
    tree = TokenTree(text, encode, leaf_chars)
    assert tree.n_tokens == len(encode(text))
    for start, length, replacement in edits:
        tree = TokenTree(text, encode, leaf_chars, tree.chars, tree.tokens)
        tree.edit(start, length, replacement)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.n_tokens) == (text, len(encode(text)))


def test_restored_tree_reencodes_only_edited_region(encode):
    text = generate_text(random.Random(1), 100_000)
    stored_tree = TokenTree(text, encode)
    encoded_chunks = []

    def encode_spy(chunk):
        encoded_chunks.append(chunk)
        return encode(chunk)

    tree = TokenTree(
        text, encode_spy, chars=stored_tree.chars, tokens=stored_tree.tokens
    )
    assert tree.edit(200_000, 5, "new words") == len("".join(encoded_chunks)) < 500
    assert tree.n_tokens == len(encode(tree.text))


def test_encoder_matches_reference_on_long_whitespace_runs(encode):
    safe_encode = build_encoder(read_ranks())
    rng = random.Random(3)
    for _ in range(300):
        whitespace_runs = [" " * 1_000, "\n" * 999, "\n " * 600]
        text = "".join(
            rng.choices([*whitespace_runs, *whitespace_runs, *TEXT_FRAGMENTS], k=12)
        )
        assert safe_encode(text) == encode(text)
    assert len(safe_encode(" " * 2_000_000 + "a")) == 2_000_000


def test_trees_round_trip_through_parquet_and_edits_apply_in_order(
    spark, tmp_path, encode
):
    texts = [generate_text(random.Random(2), 200_000), "one two", "untouched"]
    count_tokens(documents(spark, texts)).write.parquet(f"{tmp_path}/trees")
    edits = [
        (0, 0, 9, 0, " "),
        (1, 2, 0, 1, "O"),
        (1, 1, 0, 3, "only"),
        (9, 0, 0, 0, "lost"),
    ]
    trees_df = spark.read.parquet(f"{tmp_path}/trees")
    rows = collect_sorted_by_id(
        apply_edits(with_edits(trees_df, make_df(spark, edits, EDIT_SCHEMA)))
    )
    assert [row.text for row in rows] == [
        f"{texts[0][:9]} {texts[0][9:]}",
        "Only two",
        "untouched",
    ]
    assert [row.n_tokens for row in rows] == [len(encode(row.text)) for row in rows]
    assert [row.n_tokens_before for row in rows] == [
        len(encode(text)) for text in texts
    ]
    assert rows[0].reencoded_chars < 500


def test_handles_edge_case_rows_invalid_edits_and_empty_input(spark):
    rows = [(None, "a b"), (1, None), (2, ""), (3, "a b"), (3, "a b")]
    edits = [
        (1, 0, 99, 5, "a"),
        (2, 0, None, 1, "a"),
        (3, 0, -4, 5, None),
        (3, 1, 0, None, "c"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    edited_rows = collect_sorted_by_id(
        apply_edits(with_edits(docs_df, make_df(spark, edits, EDIT_SCHEMA)))
    )
    expected = [(None, "a b", 2), (1, "a", 1), (2, "", 0), (3, "c b", 2), (3, "c b", 2)]
    assert [row[:3] for row in edited_rows] == expected
    assert count_tokens(docs_df.limit(0)).count() == 0


def test_missing_vocabulary_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent"):
        count_tokens(documents(spark, []), f"{tmp_path}/absent")
