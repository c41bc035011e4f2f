"""Shared classifier utilities: stratified sampling of labelled documents and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.sources.scratch import materialize

_MAX_NEWTON_STEPS = 100
_ROW_BATCH_SIZE = 1_024


def sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return (doc_id, label, weight) for up to `max_per_class` documents per class (0 and 1).

    `labels` has columns (doc_id, label). Other labels, ids with no matching document and ids with
    conflicting labels are dropped. Sampling is deterministic, and each row's weight is the number
    of labelled documents it represents.
    """
    valid_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        .select("doc_id", "label")
        .withColumn(
            "weight", F.lit(max(class_counts.get(label, 0) / max_per_class, 1.0))
        )
        for label in (0, 1)
    )
    return materialize(negatives.union(positives))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float | np.ndarray,
) -> np.ndarray:
    """Fit the coefficients of a weighted, L2-regularised logistic regression by Newton's method."""
    l2 = np.broadcast_to(penalty, features.shape[1])
    # Process rows in batches to avoid float64 copies of the full feature matrix.
    batches = [
        slice(i, i + _ROW_BATCH_SIZE) for i in range(0, len(features), _ROW_BATCH_SIZE)
    ]

    def compute_logits(coefficients: np.ndarray) -> np.ndarray:
        return np.concatenate([features[batch] @ coefficients for batch in batches])

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = compute_logits(coefficients)
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2 @ coefficients**2 / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(compute_logits(coefficients))
        residuals = weights * (probs - targets)
        variances = weights * probs * (1 - probs)
        gradient, hessian = l2 * coefficients, np.diag(l2)
        for batch in batches:
            gradient += residuals[batch] @ features[batch]
            hessian += features[batch].T * variances[batch] @ features[batch]
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map a score to the log-odds of label 1 (Platt, 1999).

    The slope is clamped to a positive value so that calibration preserves the score ranking.
    """
    mean_score = float(np.average(scores, weights=weights))
    features = np.column_stack([scores - mean_score, np.ones(len(scores))])
    penalties = np.array([0.1, 1e-3])
    slope, intercept = fit_logistic(
        features, labels, weights / weights.mean(), penalties
    )
    slope = max(float(slope), 1e-3)
    return slope, float(intercept) - slope * mean_score
