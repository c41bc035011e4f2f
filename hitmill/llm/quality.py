"""Learn document quality from preferences (Bradley and Terry, 1952) and filter by quantile.

A document's raw score (the `merit` column) is a weighted sum of its features. The probability that
it is preferred to another document is the logistic function of the difference in raw scores. The
weights are fitted on a bounded sample. The rejection threshold is an exact quantile of the raw
scores of all documents.
"""

import dataclasses
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.batches import (
    map_batches,
    slice_bounds,
    slice_batches,
    sanitize_text,
    select_texts,
)
from hitmill.llm.learning import (
    fit_calibration,
    fit_logistic,
    sample_per_class,
    sigmoid,
)
from hitmill.llm.quality_features import extract_quality_features
from hitmill.sources.scratch import lookup_table, materialize

# The score of a document exactly at the rejection threshold.
PASS_SCORE = 0.7
# Raw scores are quantized and clipped to keep their histogram small and exact.
RAW_SCORE_STEP = 2.0**-8
RAW_SCORE_LIMIT = 128.0
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class QualityRanker:
    """Feature weights and, if fitted on labels, a map from raw score to log-odds of good quality.

    Without weights, all texts get the same raw score.
    """

    weights: np.ndarray | None = None
    calibration: tuple[float, float] | None = None

    def merit(self) -> Column:
        """Return the raw score of the `text` column, or null if the text has no words."""
        weights = self.weights

        @F.arrow_udf("double")
        def merit(texts: pa.Array) -> pa.Array:
            raw_scores = np.zeros(len(texts))
            has_words = np.zeros(len(texts), bool)
            for start, end in slice_bounds(texts):
                features, has_words[start:end] = extract_quality_features(
                    texts[start:end]
                )
                raw_scores[start:end] = 0 if weights is None else features @ weights
            quantized = (
                np.round(
                    np.clip(raw_scores, -RAW_SCORE_LIMIT, RAW_SCORE_LIMIT)
                    / RAW_SCORE_STEP
                )
                * RAW_SCORE_STEP
            )
            return pa.array(quantized, mask=~has_words)

        return merit(sanitize_text())


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 20_000
) -> QualityRanker:
    """Fit a ranker on at most `max_pairs` of the (winner, loser) id pairs in `preferences`.

    A pair is skipped if either document is missing or has no words. Pairs are not deduplicated.
    """
    pairs = preferences.selectExpr(
        "bigint(winner) AS winner", "bigint(loser) AS loser"
    ).dropna()
    pairs = materialize(pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs))
    ids, features = _collect_features(
        docs, pairs.select(F.explode(F.array("*")).alias("doc_id"))
    )
    pair_ids = np.array(pairs.collect(), np.int64).reshape(-1, 2)
    winners, losers = np.searchsorted(
        ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
    ).T
    return _fit_pairwise_ranker(features, winners, losers)


def fit_ranker_to_labels(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 10_000, pairs: int = 30_000
) -> QualityRanker:
    """Fit a ranker on (doc_id, label), preferring documents labelled 1 to those labelled 0.

    The `pairs` training pairs are sampled from at most `max_per_class` documents per class. If
    either class is missing, an untrained ranker is returned.
    """
    sample = sample_per_class(docs, labels, max_per_class)
    ids, features = _collect_features(docs, sample.select("doc_id"))
    sample_by_id = {doc_id: values for doc_id, *values in sample.collect()}
    targets, sample_weights = (
        np.array([sample_by_id[doc_id] for doc_id in ids.tolist()]).reshape(-1, 2).T
    )
    positives = np.flatnonzero(targets == 1)
    negatives = np.flatnonzero(targets == 0)
    if not (len(positives) and len(negatives)):
        return QualityRanker()
    rng = np.random.RandomState(0)
    ranker = _fit_pairwise_ranker(
        features,
        np.resize(positives, pairs),
        rng.permutation(np.resize(negatives, pairs)),
    )
    calibration = fit_calibration(features @ ranker.weights, targets, sample_weights)
    return dataclasses.replace(ranker, calibration=calibration)


def score_quality(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Return (doc_id, merit, score, kept) for every row, based on text alone.

    The bottom `reject_share` of rows by raw score is rejected. This defaults to the fraction of
    low-quality documents in `docs` estimated by the ranker's calibration, so a clean corpus is kept
    in full; without a calibration it defaults to 0. Tied rows get the same result, and ties at the
    threshold are kept. `score` increases from 0 to 1 with the raw score, and is at least
    `PASS_SCORE` for kept rows.

    Null texts and texts with no words get a null raw score and a `score` of 0, and are rejected in
    addition to `reject_share`. Texts are never truncated. Duplicate rows and rows with a null id
    are all counted.
    """
    raw_scores = materialize(docs.select("doc_id", ranker.merit().alias("merit")))
    slope, _ = ranker.calibration or (1.0, 0.0)
    margin = F.col("merit") - _find_reject_threshold(raw_scores, ranker, reject_share)
    logit = slope * margin + math.log(PASS_SCORE / (1 - PASS_SCORE))
    score = F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))
    return raw_scores.withColumns({"score": score, "kept": score >= PASS_SCORE})


def drop_low_quality(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows kept by `score_quality`, with all their columns.

    Raw scores are computed twice, for the threshold and for the filter, to avoid shuffling text.
    """
    threshold = _find_reject_threshold(
        docs.select(ranker.merit().alias("merit")), ranker, reject_share
    )
    return docs.filter(ranker.merit() > threshold)


def _collect_features(docs: DataFrame, ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted ids and features for a bounded set of documents, skipping any with no words."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            features, has_words = extract_quality_features(batch["text"])
            serialized = [
                row.tobytes() for row in features[has_words].astype(np.float32)
            ]
            yield batch["doc_id"].filter(has_words), serialized

    texts = select_texts(docs.join(lookup_table(ids), "doc_id", "left_semi"))
    doc_features = map_batches(texts, extract_features, "doc_id long, features binary")
    rows = sorted(doc_features.groupBy("doc_id").agg(F.min("features")).collect())
    features = np.array(
        [np.frombuffer(serialized, np.float32) for _, serialized in rows]
    )
    return np.array([doc_id for doc_id, _ in rows], np.int64), features


def _fit_pairwise_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> QualityRanker:
    if not len(winners):
        return QualityRanker()
    differences = features[winners]
    differences -= features[losers]
    # Cap the total weight at the document count: pairs that reuse documents are not independent.
    sample_weights = np.full(len(winners), min(1, len(features) / len(winners)))
    return QualityRanker(
        fit_logistic(differences, np.ones(len(winners)), sample_weights, _L2_PENALTY)
    )


def _find_reject_threshold(
    raw_scores: DataFrame, ranker: QualityRanker, reject_share: float | None
) -> float:
    """Return a threshold between the highest raw score to reject and the lowest to keep."""
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("the share to reject must lie between 0 and 1")
    score_counts = raw_scores.groupBy("merit").count().collect()
    histogram = sorted(row for row in score_counts if row.merit is not None)
    if not histogram:
        return 0.0
    values, counts = np.array(histogram).T
    if reject_share is None and ranker.calibration:
        slope, intercept = ranker.calibration
        num_to_reject = round(counts @ sigmoid(-slope * values - intercept))
    else:
        num_to_reject = round(counts.sum() * (reject_share or 0))
    cutoff_index = np.searchsorted(np.cumsum(counts), num_to_reject, "right")
    padded = [values[0] - 1, *values, values[-1] + 1]
    return float(padded[cutoff_index] + padded[cutoff_index + 1]) / 2
