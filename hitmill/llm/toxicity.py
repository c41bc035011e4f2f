"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

A word's score is the log-odds that it comes from a toxic rather than a clean document, under
Dirichlet priors (Monroe et al., 2008). Words outside the lexicon incur a small penalty, so a few
insults stand out at any text length while scattered matches do not accumulate. Segments are rated
by how rarely clean text reaches their score, and these ratings determine the document's score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hitmill.llm.batches import BroadcastModel, map_batches, slice_batches, select_texts
from hitmill.llm.learning import fit_calibration, sample_per_class, sigmoid
from hitmill.llm.segments import ChanceLaw, Segment, find_maximal_segments
from hitmill.llm.words import TokenizedTexts, combine_hashes, split_normalized_words
from hitmill.sources.scratch import lookup_table, materialize

FOLDS = 4
# Prefix stemming: words that share this many leading bytes are treated as forms of one word.
STEM_BYTES = 6
_STEM_HASH_SALT = np.uint64(0x5851F42D4C957F2D)
_PASSAGE_SCHEMA = "struct<start long, end long, log_odds double, e_value double>"


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hash `keys` with their positive `scores`; other words score `drift`."""

    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))
    drift: float = -0.02

    def segments(self, words: TokenizedTexts) -> list[list[Segment]]:
        """Find each text's maximal segments, using the higher of the word and stem scores."""
        scores = np.maximum(*map(self._scores_of, _keys(words)))
        positions = np.flatnonzero(scores)
        positive_scores = list(zip(positions.tolist(), scores[positions].tolist()))
        boundaries = np.searchsorted(positions, words.offsets).tolist()
        return [
            find_maximal_segments(positive_scores[start:end], self.drift)
            for start, end in pairwise(boundaries)
        ]

    def _scores_of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.scores[indices], 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null model for clean text, and a calibration from evidence to log-odds."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    chance: ChanceLaw = ChanceLaw()
    slope: float = 1.0
    intercept: float = -5.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 15_000,
    max_terms: int = 50_000,
    prior_strength: float = 1.0,
    min_llr: float = 7.0,
) -> ToxicityModel:
    """Train on at most `max_per_class` documents per class. Labels are (doc_id, label); 1 is toxic.

    Words are counted by their distinct contexts, so duplicates, boilerplate and repetition cannot
    make a benign word look toxic. The prior adds `prior_strength` pseudocounts per word, split in
    proportion to the class totals. Words and stems enter the lexicon if the log-likelihood ratio
    (LLR) of their counts reaches `min_llr`; only the top `max_terms` by LLR are kept.

    The null model and the calibration are fitted on out-of-fold segments: each document is scored
    with the lexicon from the other folds. If no term qualifies, nothing is classified as toxic.
    """
    sample_df = lookup_table(sample_per_class(docs, labels, max_per_class))
    fold = F.pmod(F.hash("text"), F.lit(FOLDS)).alias("fold")
    train_df = materialize(
        select_texts(docs).join(sample_df, "doc_id").select("*", fold)
    )
    counts_df = materialize(_count_distinct_contexts(train_df))
    lexicons = _build_lexicons(counts_df, max_terms, prior_strength, min_llr)
    if not (lexicons and len(lexicons[FOLDS].keys)):
        return ToxicityModel()

    scored_rows = _score_folds(train_df, lexicons)
    clean_rows = [row for row in scored_rows if row.label == 0]
    null_model = ChanceLaw.fit(
        np.array([score for row in clean_rows for score in row.scores]),
        sum(row.words for row in clean_rows),
    )
    examples = [
        (_compute_evidence(row.scores, row.words, null_model), row.label, row.weight)
        for row in scored_rows
    ]
    return ToxicityModel(
        lexicons[FOLDS], null_model, *fit_calibration(*np.array(examples).T)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Return (doc_id, score, evidence, passages) for every row, scoring only the text, in one pass.

    `score` is the probability that the document is toxic. `passages` lists, in order, all segments
    expected at most `max_e_value` times in clean text of the same length, as (start, end, log_odds,
    e_value) with zero-based character offsets.

    Null and empty texts have no passages and the lowest score. Texts are never truncated. Rows are
    scored independently, even if their ids are duplicated or null.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        model = broadcast_model.load()
        for batch in slice_batches(batches):
            words = split_normalized_words(batch["text"])
            segmented_texts = list(
                zip(model.lexicon.segments(words), words.counts.tolist())
            )
            evidence = np.array(
                [
                    _compute_evidence(
                        [s.score for s in segments], num_words, model.chance
                    )
                    for segments, num_words in segmented_texts
                ]
            )
            passages = _find_toxic_passages(
                words, segmented_texts, model.chance, max_e_value
            )
            scores = sigmoid(model.slope * evidence + model.intercept)
            yield batch["doc_id"], scores, evidence, passages

    schema = (
        f"doc_id long, score double, evidence double, passages array<{_PASSAGE_SCHEMA}>"
    )
    return map_batches(select_texts(docs), score_partition, schema)


def _compute_evidence(
    scores: list[float], num_words: int, null_model: ChanceLaw
) -> float:
    """Sum softplus(-log E-value) over the segments, so insignificant ones add almost nothing."""
    return float(
        sum(np.logaddexp(0, null_model.surprise(score, num_words)) for score in scores)
    )


def _find_toxic_passages(
    words: TokenizedTexts,
    segmented_texts: list[tuple[list[Segment], int]],
    null_model: ChanceLaw,
    max_e_value: float,
) -> list[list[tuple]]:
    passages: list[list[tuple]] = [[] for _ in segmented_texts]
    significant = [
        (text_index, *segment, e_value)
        for text_index, (segments, num_words) in enumerate(segmented_texts)
        for segment in segments
        if (e_value := math.exp(-null_model.surprise(segment.score, num_words)))
        <= max_e_value
    ]
    if significant:
        text_indices, first_word_indices, last_word_indices, *stats = zip(*significant)
        starts, ends = words.spans(
            np.array(first_word_indices), np.array(last_word_indices)
        )
        for text_index, *passage in zip(text_indices, starts, ends, *stats):
            passages[text_index].append(tuple(passage))
    return passages


def _keys(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of the words and of their stems."""
    return words.hashes().view(np.int64), (
        words.hashes(STEM_BYTES) ^ _STEM_HASH_SALT
    ).view(np.int64)


def _count_distinct_contexts(train_df: DataFrame) -> DataFrame:
    """Count each key's distinct (previous, next) word pairs per fold, as (key, toxic, clean)."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            words = split_normalized_words(batch["text"])
            (word_keys, stem_keys), text_indices = _keys(words), words.owners
            previous_keys = np.where(
                np.diff(text_indices, prepend=-1) == 0, np.roll(word_keys, 1), 0
            )
            next_keys = np.where(
                np.diff(text_indices, append=-1) == 0, np.roll(word_keys, -1), 0
            )
            contexts = combine_hashes(
                previous_keys.view(np.uint64), next_keys.view(np.uint64)
            ).astype(np.int32)
            yield word_keys, stem_keys, contexts, batch["label"].take(
                text_indices
            ), batch["fold"].take(text_indices)

    def count_by_fold(label: int) -> Column:
        counts = [
            F.count_if(F.expr(f"label = {label} AND fold = {fold}"))
            for fold in range(FOLDS)
        ]
        return F.array(*counts)

    schema = "word long, stem long, context int, label int, fold int"
    return (
        map_batches(train_df.select("text", "label", "fold"), extract_contexts, schema)
        .groupBy("word", "stem", "context", "label")
        .agg(F.min_by("fold", F.hash("word", "context", "fold")).alias("fold"))
        .select(F.explode(F.array("word", "stem")).alias("key"), "label", "fold")
        .groupBy("key")
        .agg(count_by_fold(1).alias("toxic"), count_by_fold(0).alias("clean"))
    )


def _build_lexicons(
    counts_df: DataFrame, max_terms: int, prior_strength: float, min_llr: float
) -> list[Lexicon]:
    """Build a lexicon per held-out fold, then one on all folds. Empty if a class has no words."""

    def sum_folds(col_name: str, held_out_fold: int = FOLDS) -> Column:
        return sum(
            F.col(col_name)[fold] for fold in range(FOLDS) if fold != held_out_fold
        )

    toxic_total, clean_total = counts_df.agg(
        F.sum(sum_folds("toxic")), F.sum(sum_folds("clean"))
    ).first()
    if not (toxic_total and clean_total):
        return []
    base_rate = toxic_total / (toxic_total + clean_total)

    def compute_term_stats(held_out_fold: int) -> Column:
        toxic_count = sum_folds("toxic", held_out_fold)
        clean_count = sum_folds("clean", held_out_fold)
        odds = (toxic_count + prior_strength * base_rate) / (
            clean_count + prior_strength * (1 - base_rate)
        )
        log_odds = F.log(odds * (1 - base_rate) / base_rate)
        llr = sum(
            F.when(
                count > 0,
                count * F.log(count / ((toxic_count + clean_count) * expected_rate)),
            ).otherwise(0.0)
            for count, expected_rate in (
                (toxic_count, base_rate),
                (clean_count, 1 - base_rate),
            )
        )
        score = F.when((llr >= min_llr) & (log_odds >= 1), log_odds).otherwise(0.0)
        return F.struct(llr.alias("surprise"), score.alias("score"))

    term_stats_df = counts_df.select(
        "key", F.array(*map(compute_term_stats, range(FOLDS + 1))).alias("entries")
    )
    top_terms_df = (
        term_stats_df.filter(F.array_max("entries.score") > 0)
        .orderBy(F.col("entries")[FOLDS]["surprise"].desc(), "key")
        .limit(max_terms)
    )
    rows = sorted(top_terms_df.select("key", "entries.score").collect())
    keys = np.array([key for key, _ in rows], np.int64)
    scores = np.array([scores for _, scores in rows]).reshape(-1, FOLDS + 1)
    return [
        Lexicon(keys[fold_scores > 0], fold_scores[fold_scores > 0])
        for fold_scores in scores.T
    ]


def _score_folds(train_df: DataFrame, lexicons: list[Lexicon]) -> list[Row]:
    """Collect each sampled document's label, weight, word count and out-of-fold segment scores."""
    broadcast_lexicons = BroadcastModel(train_df.sparkSession, lexicons[:FOLDS])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fold_lexicons = broadcast_lexicons.load()
        for batch in slice_batches(batches):
            for fold, lexicon in enumerate(fold_lexicons):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                words = split_normalized_words(fold_batch["text"])
                scores = [
                    [s.score for s in segments] for segments in lexicon.segments(words)
                ]
                yield fold_batch["doc_id"], fold_batch["label"], fold_batch[
                    "weight"
                ], words.counts, scores

    schema = "doc_id long, label int, weight double, words long, scores array<double>"
    return sorted(
        map_batches(train_df, score_partition, schema)
        .dropDuplicates(["doc_id"])
        .collect()
    )
