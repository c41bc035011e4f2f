"""Token counts that update incrementally after edits, without re-encoding whole documents.

A BPE tokenizer never merges across pre-tokens, so a text's count is the sum over its chunks.
Each document keeps two segment trees over short chunks of pre-tokens: character counts and token
counts. An edit searches the first for the affected chunks, re-encodes only those, and updates
their ancestors' sums. The trees are array columns, to be stored alongside the text.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import accumulate, cycle, pairwise
from operator import add
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.errors import MissingInputError
from hitmill.llm.batches import map_batches, slice_batches, select_texts
from hitmill.sources.scratch import lookup_table

LEAF_CHARS = 200
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# GPT-2-style pre-tokenization pattern for byte-level vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches two adjacent characters with a pre-token boundary between them, regardless of context.
_SAFE_BOUNDARY_PATTERN = re.compile(r"\S[ \t\r\n]|[^\W_][,.、。，]")
# A whitespace pre-token this long could overflow the tokenizer's regex engine.
_LONG_RUN_CHARS = 1_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{_LONG_RUN_CHARS},}})(?![\S\x1c-\x1f])"
)
_EDITS_SCHEMA = "array<struct<start long, length long, replacement string>>"


def count_tokens(
    docs: DataFrame, vocab_path: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return (doc_id, text, n_tokens, char_tree, token_tree) for every row.

    `vocab_path` is a tiktoken ranks file, by default `DEFAULT_VOCABULARY` under TOKENIZER_DIR; it
    is only needed on the driver. Special tokens count as ordinary text. Null and empty texts have
    no tokens. Rows are counted independently, even if their ids are duplicated or null.
    """
    unedited_df = docs.select(
        "doc_id", "text", F.lit(None).cast(_EDITS_SCHEMA).alias("edits")
    )
    counts_df = apply_edits(unedited_df, vocab_path, leaf_chars)
    return counts_df.select("doc_id", "text", "n_tokens", "char_tree", "token_tree")


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Join a table of (doc_id, edit_no, start, length, replacement) as the array column `edits`."""
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("edit_no", "start", "length", "replacement"))
    )
    edits_col = F.transform(
        sorted_edits, lambda edit: edit.dropFields("edit_no")
    ).alias("edits")
    doc_edits_df = lookup_table(edits.groupBy("doc_id").agg(edits_col))
    return docs.drop("edits").join(doc_edits_df, "doc_id", "left")


def apply_edits(
    docs: DataFrame, vocab_path: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's `edits` and return the columns of `count_tokens` for the edited text.

    Also appends `n_tokens_before`, `n_edits` and `reencoded_chars`. Edits are (start, length,
    replacement) with zero-based character offsets, and are applied sequentially. Ranges are
    clipped to the text, a null length or replacement is treated as empty, and edits with a null
    start are skipped. Trees from `count_tokens` or an earlier call are reused and must come from
    the same vocabulary; they are rebuilt first if missing or inconsistent with the text length.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocab_path))
    dtypes = dict(docs.dtypes)
    tree_cols = [
        (
            name
            if dtypes.get(name) == "array<int>"
            else F.lit(None).cast("array<int>").alias(name)
        )
        for name in ("char_tree", "token_tree")
    ]

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = build_encoder(broadcast_ranks.value)

        def edit_document(
            text: str, edits: list | None, chars: list | None, tokens: list | None
        ) -> tuple:
            tree = TokenTree(text, encode, leaf_chars, chars, tokens)
            n_tokens_before = tree.n_tokens
            valid_edits = [
                edit for edit in edits or () if edit and edit["start"] is not None
            ]
            reencoded_chars = sum(
                tree.edit(edit["start"], edit["length"] or 0, edit["replacement"] or "")
                for edit in valid_edits
            )
            return (
                tree.text,
                tree.n_tokens,
                tree.chars,
                tree.tokens,
                n_tokens_before,
                len(valid_edits),
                reencoded_chars,
            )

        for batch in slice_batches(batches):
            columns = [column.to_pylist() for column in batch.columns[1:]]
            yield batch["doc_id"], *zip(*map(edit_document, *columns))

    return map_batches(
        select_texts(docs, F.col("edits").cast(_EDITS_SCHEMA), *tree_cols),
        edit_partition,
        "doc_id long, text string, n_tokens long, char_tree array<int>, token_tree array<int>,"
        " n_tokens_before long, n_edits int, reencoded_chars long",
    )


class TokenTree:
    """Segment trees of character and token counts over one text's chunks of pre-tokens.

    Node 1 is the root, node i has the children 2i and 2i + 1, and the second half of each list
    holds the leaves. Leaves may be empty.
    """

    def __init__(
        self,
        text: str,
        encode: Callable[[str], Sequence[int]],
        leaf_chars: int = LEAF_CHARS,
        chars: list[int] | None = None,
        tokens: list[int] | None = None,
    ):
        self._encode = encode
        self._leaf_chars = leaf_chars
        if chars and tokens and len(chars) == len(tokens) and chars[1:2] == [len(text)]:
            boundaries = accumulate(chars[len(chars) // 2 :], initial=0)
            self._leaves = [text[start:end] for start, end in pairwise(boundaries)]
            self.chars, self.tokens = chars, tokens
        else:
            self._build(*self._encoded_runs(text))

    @property
    def text(self) -> str:
        """The current text, with all edits applied."""
        return "".join(self._leaves)

    @property
    def n_tokens(self) -> int:
        """The token count of the current text."""
        return self.tokens[1]

    def edit(self, start: int, length: int, replacement: str) -> int:
        """Replace a character range and return the number of characters re-encoded.

        The re-encoded region includes the leaves holding the characters just before and after the
        range. Its outer boundaries then lie between unchanged characters, so they remain valid.
        """
        total_chars = self.chars[1]
        start, end = (
            min(max(position, 0), total_chars)
            for position in (start, start + max(length, 0))
        )
        first_leaf, offset = self._leaf_at(max(start - 1, 0))
        last_leaf, _ = self._leaf_at(max(min(end, total_chars - 1), 0))
        old_region = "".join(self._leaves[first_leaf : last_leaf + 1])
        new_region = (
            old_region[: start - offset] + replacement + old_region[end - offset :]
        )

        chunks, counts = self._encoded_runs(new_region)
        num_leaves = last_leaf + 1 - first_leaf
        if len(chunks) > num_leaves + 1:
            old_counts = self.tokens[len(self._leaves) :]
            leaves = [
                *self._leaves[:first_leaf],
                *chunks,
                *self._leaves[last_leaf + 1 :],
            ]
            counts = [*old_counts[:first_leaf], *counts, *old_counts[last_leaf + 1 :]]
            self._build(list(filter(None, leaves)), list(filter(None, counts)))
        else:
            for i in range(num_leaves):
                chunk_slice = slice(i, i + 1 if i + 1 < num_leaves else None)
                self._update(
                    first_leaf + i,
                    "".join(chunks[chunk_slice]),
                    sum(counts[chunk_slice]),
                )
        return len(new_region)

    def _encoded_runs(self, text: str) -> tuple[list[str], list[int]]:
        boundaries = [0]
        while boundary := _SAFE_BOUNDARY_PATTERN.search(
            text, boundaries[-1] + max(self._leaf_chars - 1, 0)
        ):
            boundaries.append(boundary.start() + 1)
        chunks = [text[start:end] for start, end in pairwise([*boundaries, len(text)])]
        return chunks, [len(self._encode(chunk)) for chunk in chunks]

    def _build(self, chunks: list[str], counts: list[int]) -> None:
        padding = (1 << (len(chunks) - 1).bit_length()) - len(chunks)
        self._leaves = chunks + [""] * padding
        self.chars = _build_sum_tree(list(map(len, self._leaves)))
        self.tokens = _build_sum_tree(counts + [0] * padding)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and starting character offset of the leaf containing `position`."""
        node, offset = 1, 0
        while node < len(self._leaves):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - len(self._leaves), offset

    def _update(self, leaf: int, chunk: str, count: int) -> None:
        node = len(self._leaves) + leaf
        char_delta = len(chunk) - self.chars[node]
        token_delta = count - self.tokens[node]
        self._leaves[leaf] = chunk
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _build_sum_tree(leaves: list[int]) -> list[int]:
    tree = level = leaves
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [0, *tree]


def build_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Return a function that encodes text into token ids."""

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        settings = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
        return tiktoken.Encoding("ranks", **settings).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) < _LONG_RUN_CHARS:
            return get_encoder(PRE_TOKEN_PATTERN)(text)
        pieces = zip(
            _LONG_WHITESPACE_PATTERN.split(text), cycle([PRE_TOKEN_PATTERN, r"\s+"])
        )
        return [
            token for piece, pattern in pieces for token in get_encoder(pattern)(piece)
        ]

    return encode


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a vocabulary file into a token-to-rank mapping. See `count_tokens` for the default."""
    file = Path(path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_VOCABULARY))
    if not file.is_file():
        raise MissingInputError(
            f"no vocabulary at {file}; give its path or set TOKENIZER_DIR"
        )
    entries = map(bytes.split, file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}
