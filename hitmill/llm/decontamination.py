"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

Corpus and item windows are compared by cosine similarity in a latent space. Windows that share a
long enough word n-gram are also candidates, since a short excerpt may barely affect the similarity.
Each candidate is verified by aligning the item with the surrounding document words using their
longest common subsequence. A weaker alignment counts only if the item's answer is also present.

The corpus is never shuffled. Benchmark items are broadcast in chunks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.alignment import LcsAligner
from hitmill.llm.batches import (
    BroadcastModel,
    map_batches,
    slice_batches,
    sanitize_text,
    select_texts,
)
from hitmill.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    PassageWindows,
    fit_latent_space,
)
from hitmill.llm.verbatim import (
    NormalizedTexts,
    PhraseIndex,
    NgramIndex,
    count_unspaced_chars,
)
from hitmill.llm.words import (
    TokenizedTexts,
    split_normalized_words,
    positions_within_groups,
)
from hitmill.sources.scratch import lookup_table, materialize

# Larger benchmarks are split into chunks, each requiring a separate scan of the corpus.
BENCHMARK_CHUNK_BYTES = 4 * 2**20
_WINDOW_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 2_048
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, kind string, cosine double, overlap double, has_answer boolean,"
    " start long, end long"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection. Overlap is the fraction of an item's words that are aligned.

    A candidate must reach `min_latent_cosine` in the latent space, then `min_cosine` on the full
    vectors. Both are relative to the maximum cosine possible given the two windows' norms. Neither
    applies if the candidate has `excerpt_words` consecutive item words, or all of a shorter item.
    A match is a `copy` at `copy_overlap`, a `paraphrase` at `paraphrase_overlap` if `answer_share`
    of the answer's words appear nearby in any order, or an `excerpt` with `excerpt_words`
    consecutive words. At least `min_words` must be aligned, or all words of a shorter item.

    Items shorter than `min_item_words`, and items in a script without spaces, use exact character
    matching. Items below both `min_item_words` and `min_item_letters` are ignored because they can
    match by chance. In a script without spaces, each character counts as two letters.
    """

    min_latent_cosine: float = 0.35
    min_cosine: float = 0.3
    copy_overlap: float = 0.75
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.6
    excerpt_words: int = 13
    min_words: int = 10
    min_item_words: int = 5
    min_item_letters: int = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int | None = None,
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return (doc_id, item_id, kind, cosine, overlap, has_answer, start, end) per document-item match.

    `benchmark` has (item_id, text) and an optional column named by `answer`. If an item has no
    answer, its last quarter is used instead. Matching ignores case and punctuation. `start` and
    `end` are the character offsets of the best match, with ties going to the earliest.

    By default, the latent space's `rank` scales from 128 to 512 with benchmark size. A rank that is
    too low for the number of items is slower, because more false positives must be filtered out.

    Null or empty texts on either side never match. Long texts are not truncated. Benchmark items
    are deduplicated. Duplicate documents and documents with a null ID are each reported.
    """
    answer_col = F.lit("") if answer is None else sanitize_text(answer)
    item_id = F.col("item_id").cast("long").alias("item_id")
    items = materialize(
        benchmark.select(
            item_id, sanitize_text(), answer_col.alias("answer")
        ).distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0] or 1
    )
    texts = select_texts(docs)
    space = fit_latent_space(
        texts, items, rank or min(max(math.isqrt(total_bytes) // 2, 128), 512)
    )

    num_chunks = math.ceil(total_bytes / portion_bytes)
    leak_dfs = []
    for chunk_id in range(num_chunks):
        chunk = items.filter(
            F.pmod(F.xxhash64("*"), F.lit(num_chunks)) == chunk_id
        ).toArrow()
        leak_dfs.append(_search_index(texts, ItemIndex(chunk, space, criteria)))
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return (doc_id, contaminated, item_ids, overlap) per document, given the output of `find_leaks`.

    `item_ids` is sorted, and `overlap` is the maximum overlap, or 0 if there are no leaks. The join
    is null-safe on `doc_id`, so rows with the same ID, including null, get the same result.
    """
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaked_in")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaked_in"))
    return (
        docs.select("doc_id")
        .join(lookup_table(leaks_by_doc), join_condition, "left")
        .selectExpr(
            "doc_id",
            "overlap IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(overlap, 0D) AS overlap",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    contaminated_ids = lookup_table(leaks.select("doc_id").distinct())
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


class _Leak(NamedTuple):
    kind: str
    cosine: float
    overlap: float
    has_answer: bool
    first_word: int
    last_word: int


class ItemIndex:
    """Search index over the window embeddings and words of one benchmark chunk."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self._space, self._criteria = space, criteria
        self._ids = items["item_id"].to_pylist()
        words, answers = (
            split_normalized_words(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        self._words = np.split(words.hashes(), words.offsets[1:-1])
        self._answers = np.split(answers.hashes(), answers.offsets[1:-1])
        self._aligners: dict[int, LcsAligner] = {}

        passages = Passages.cut(words, words.hashes())
        windows = space.embed(passages)
        has_min_words = (
            words.counts[passages.owners[windows.firsts]] >= criteria.min_item_words
        )
        first_passages, terms, vectors, norms = (
            column[has_min_words] for column in windows
        )
        # Projection retains only part of each window's squared norm. Dividing by that fraction lets
        # a dot product estimate the cosine of the full vectors consistently across items.
        latent_sq_norms = np.maximum(np.square(vectors).sum(axis=1), 1e-12)
        self._windows = PassageWindows(
            first_passages, terms, vectors * (norms / latent_sq_norms)[:, None], norms
        )
        self._owners = passages.owners[first_passages]

        ngram_sizes = np.minimum(words.counts, criteria.excerpt_words)
        ngram_counts = (words.counts - ngram_sizes + 1) * (
            words.counts >= max(criteria.min_item_words, 1)
        )
        starts = np.repeat(words.offsets[:-1], ngram_counts) + positions_within_groups(
            ngram_counts
        )
        item_indices = words.owners[starts]
        self._runs = NgramIndex(
            words.hashes(), starts, ngram_sizes[item_indices], item_indices
        )
        self._run_windows = _find_window_indices(passages, self._windows, starts)

        item_texts = NormalizedTexts(words)
        answer_texts = NormalizedTexts(answers)
        phrase_indices = [
            i
            for i, count in enumerate(words.counts)
            if self._is_phrase(item_texts.of(i), count)
        ]
        self._phrases = (
            PhraseIndex(item_texts, phrase_indices) if phrase_indices else None
        )
        self._phrase_answers = {
            item_idx: answer_texts.of(item_idx) for item_idx in phrase_indices
        }

    def search(self, texts: pa.Array) -> list[tuple]:
        """Return one `find_leaks` row per leak, with the index into `texts` in place of `doc_id`."""
        words = split_normalized_words(texts)
        leaks = self._aligned_leaks(words) | self._exact_copies(words)
        return [
            (text_idx, self._ids[item_idx], *leak)
            for (text_idx, item_idx), leak in leaks.items()
        ]

    def _is_phrase(self, text: str, word_count: int) -> bool:
        """Return whether an item is long enough to be a leak but needs character-level matching."""
        unspaced_count = count_unspaced_chars(text)
        criteria = self._criteria
        if word_count >= criteria.min_item_words:
            return unspaced_count > 0
        return len(text) + unspaced_count >= max(criteria.min_item_letters, 1)

    def _exact_copies(self, words: TokenizedTexts) -> dict[tuple[int, int], tuple]:
        if self._phrases is None:
            return {}
        texts, copies = NormalizedTexts(words), {}
        for text_idx, item_idx, start, end in self._phrases.find(texts):
            if (text_idx, item_idx) not in copies:
                answer, (lower, upper) = (
                    self._phrase_answers[item_idx],
                    texts.offsets[text_idx : text_idx + 2],
                )
                margin = end - start + len(answer)
                context = texts.text[
                    max(start - margin, lower) : min(end + margin, upper)
                ]
                span = texts.span(text_idx, start, end)
                copies[text_idx, item_idx] = "copy", 1.0, 1.0, answer in context, *span
        return copies

    def _aligned_leaks(self, words: TokenizedTexts) -> dict[tuple[int, int], tuple]:
        hashes = words.hashes()
        passages = Passages.cut(words, hashes)
        best_leaks: dict[tuple[int, int], _Leak] = {}
        for passage_idx, item_idx, cosine in sorted(
            set(self._candidates(passages, hashes, words.offsets))
        ):
            text_idx = int(passages.owners[passage_idx])
            first_word = int(passages.first_words[passage_idx])
            best = best_leaks.get((text_idx, item_idx))
            if best and (
                best.overlap == 1 or best.first_word <= first_word <= best.last_word
            ):
                continue
            margin = 3 * len(self._words[item_idx]) // 2
            start = max(first_word - margin, words.offsets[text_idx])
            end = min(
                first_word + 2 * PASSAGE_WORDS + margin, words.offsets[text_idx + 1]
            )
            leak = self._verify(item_idx, cosine, hashes[start:end].tolist(), start)
            if leak and (not best or leak.overlap > best.overlap):
                best_leaks[text_idx, item_idx] = leak
        if not best_leaks:
            return {}
        word_bounds = np.array(
            [(leak.first_word, leak.last_word) for leak in best_leaks.values()]
        )
        return {
            pair: (leak.kind, leak.cosine, leak.overlap, leak.has_answer, *span)
            for (pair, leak), *span in zip(
                best_leaks.items(), *words.spans(*word_bounds.T)
            )
        }

    def _candidates(
        self, passages: Passages, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (first passage index, item index, cosine) for windows matched by similarity or n-gram."""
        windows = self._space.embed(passages)
        item_windows = self._windows

        def score_pairs(
            rows: np.ndarray, columns: np.ndarray, min_cosine: float
        ) -> Iterator[tuple]:
            item_norms = item_windows.lengths[columns]
            products = self._space.full_products(
                windows.terms[rows], item_windows.terms[columns]
            )
            cosines = products / (
                item_norms * np.minimum(windows.lengths[rows], item_norms)
            )
            candidates = (
                windows.firsts[rows],
                self._owners[columns],
                np.minimum(cosines, 1),
            )
            return zip(
                *(column[cosines >= min_cosine].tolist() for column in candidates)
            )

        for rows, columns in self._latent_neighbours(windows):
            yield from score_pairs(rows, columns, self._criteria.min_cosine)
        for starts, ngrams in self._runs.find(hashes, offsets, _PAIR_BATCH_SIZE):
            yield from score_pairs(
                _find_window_indices(passages, windows, starts),
                self._run_windows[ngrams],
                0,
            )

    def _latent_neighbours(
        self, windows: PassageWindows
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (document window, item window) indices that reach `min_latent_cosine`."""
        item_windows = self._windows
        for rows in _batch_slices(len(windows.firsts), _WINDOW_BATCH_SIZE):
            for columns in _batch_slices(len(item_windows.firsts), _WINDOW_BATCH_SIZE):
                products = windows.vectors[rows] @ item_windows.vectors[columns].T
                products /= np.minimum(
                    windows.lengths[rows, None], item_windows.lengths[columns]
                )
                hits = np.flatnonzero(products >= self._criteria.min_latent_cosine)
                for batch_slice in _batch_slices(len(hits), _PAIR_BATCH_SIZE):
                    row, column = np.divmod(hits[batch_slice], products.shape[1])
                    yield rows.start + row, columns.start + column

    def _verify(
        self, item_idx: int, cosine: float, context: list[int], offset: int
    ) -> _Leak | None:
        """Return the item's leak in `context`, if any. `offset` is the index of the first context word."""
        criteria = self._criteria
        item_words = self._words[item_idx].tolist()
        if item_idx not in self._aligners:
            self._aligners[item_idx] = LcsAligner(item_words)
        aligner = self._aligners[item_idx]
        item_length = len(item_words)
        lowest_threshold = min(
            criteria.paraphrase_overlap * item_length, criteria.excerpt_words
        )
        min_lcs_length = max(lowest_threshold, min(criteria.min_words, item_length))
        if (
            aligner.upper_bound(context) < min_lcs_length
            or aligner.common_length(context) < min_lcs_length
        ):
            return None

        # Limit the span to twice the item length, since common words align by chance in long spans.
        starts = range(0, max(len(context) - item_length, 1), max(item_length // 4, 1))
        start = max(
            starts,
            key=lambda i: aligner.common_length(context[i : i + 2 * item_length]),
        )
        span_words = context[start : start + 2 * item_length]
        lcs_length, lcs_start, lcs_end = aligner.common(span_words)
        answer = set(
            self._answers[item_idx].tolist() or item_words[-max(item_length // 4, 1) :]
        )
        answer_context = context[
            start : start + 2 * item_length + len(self._answers[item_idx])
        ]
        has_answer = len(
            answer.intersection(answer_context)
        ) >= criteria.answer_share * len(answer)

        if lcs_length < min_lcs_length:
            return None
        if lcs_length >= criteria.copy_overlap * item_length:
            kind = "copy"
        elif lcs_length >= criteria.paraphrase_overlap * item_length and has_answer:
            kind = "paraphrase"
        elif aligner.longest_run(context) >= criteria.excerpt_words:
            kind = "excerpt"
        else:
            return None
        first = offset + start + lcs_start
        return _Leak(
            kind,
            cosine,
            lcs_length / item_length,
            has_answer,
            first,
            first + lcs_end - lcs_start - 1,
        )


def _search_index(texts: DataFrame, index: ItemIndex) -> DataFrame:
    broadcast_index = BroadcastModel(texts.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        local_index = broadcast_index.load()
        for batch in slice_batches(batches):
            if leaks := local_index.search(batch["text"]):
                row_indices, *columns = zip(*leaks)
                yield batch["doc_id"].take(list(row_indices)), *columns

    leaks = materialize(map_batches(texts, search_partition, _LEAKS_SCHEMA))
    broadcast_index.release()
    return leaks


def _find_window_indices(
    passages: Passages, windows: PassageWindows, word_indices: np.ndarray
) -> np.ndarray:
    """Return the index of the last window containing each word."""
    return (
        np.searchsorted(passages.first_words[windows.firsts], word_indices, "right") - 1
    )


def _batch_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]
