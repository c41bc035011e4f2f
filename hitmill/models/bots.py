"""Bot detection based on client request behaviour."""

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import dates, http
from hitmill.models.evaluation import EvaluationResult
from hitmill.operators.selection import known
from hitmill.sources.scratch import checkpoint

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# Relative error of the approximate distinct count features, which are log-transformed.
DISTINCT_ERROR = 0.1


@dataclass(frozen=True)
class BotModel:
    """JSON-serializable logistic regression coefficients for `extract_client_features` columns."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the bot probability for a row from `extract_client_features`."""
        terms = [F.col(feature) * weight for feature, weight in self.weights.items()]
        # Round to six decimals for reproducibility: later digits depend on task completion order.
        return F.round(1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), 6)


def score_clients(
    requests: DataFrame, labels: DataFrame, test_from: dt.date
) -> EvaluationResult:
    """Assign each client a `role` (train, test or unlabelled) and a `bot_score` from 0 to 1.

    Each client's latest non-null label is used. Labels dated before `test_from` form the training
    set; the rest are held out to compute the area under the ROC curve.
    """
    role = (
        F.when(F.col("labelled_on") < dates.date_literal(test_from), TRAIN)
        .when(F.col("labelled_on").isNotNull(), TEST)
        .otherwise(UNLABELLED)
    )
    clients = extract_client_features(requests).join(
        get_latest_labels(labels), "client_ip", "left"
    )
    clients = checkpoint(clients.withColumn("role", role))
    model = fit(clients.filter(F.col("role") == TRAIN))
    scored_df = clients.withColumn("bot_score", model.score())
    metrics = _compute_test_metrics(scored_df.filter(F.col("role") == TEST))
    return EvaluationResult(scored_df.select("client_ip", "role", "bot_score"), metrics)


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each client's latest non-null `label` as 1 (bot) or 0. Same-day ties go to bot."""
    latest = F.max(F.struct("labelled_on", "is_bot"))
    return (
        known(labels, "is_bot")
        .groupBy("client_ip")
        .agg(
            latest["labelled_on"].alias("labelled_on"),
            latest["is_bot"].cast("double").alias("label"),
        )
    )


def extract_client_features(requests: DataFrame) -> DataFrame:
    """Compute the feature columns for each client in one aggregation with fixed-size state."""
    features = [feature.alias(name) for name, feature in _feature_expressions().items()]
    return known(requests, "client_ip").groupBy("client_ip").agg(*features)


def fit(train_df: DataFrame) -> BotModel:
    """Train on client features with a `label`. Single-class input yields a constant model."""
    client_count, bot_count = _class_sizes(train_df)
    if bot_count in (0, client_count):
        return BotModel(math.log((bot_count + 1) / (client_count - bot_count + 1)), {})
    feature_names = list(_feature_expressions())
    vectors = train_df.select(
        "label", array_to_vector(F.array(feature_names)).alias("features")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
    return BotModel(
        model.intercept, dict(zip(feature_names, map(float, model.coefficients)))
    )


def _feature_expressions() -> dict[str, Column]:
    status = F.col("http_status")
    method = F.col("verb")
    hour = F.substring("request_time", 1, 2)
    conditions = {
        "page": http.is_page("route"),
        "client_error": status.startswith("4"),
        "not_found": status == "404",
        "not_modified": status == "304",
        "redirect": status.isin("301", "302"),
        "head": method == "HEAD",
        "post": method == "POST",
        "night": hour < "06",
    }
    total = F.count("*")
    features = {"log_requests": F.log(total)}
    for name, condition in conditions.items():
        count = F.count_if(condition)
        features[f"{name}_share"] = count / total
        # Smoothed log-odds give a proportion more weight when it is based on more requests.
        features[f"{name}_log_odds"] = F.log((count + 0.5) / (total - count + 0.5))
    distinct_count_cols = {
        "routes": "route",
        "days": "request_date",
        "hours": hour,
        "times": "request_time",
    }
    for name, column in distinct_count_cols.items():
        features[f"log_{name}"] = F.log1p(
            F.approx_count_distinct(column, DISTINCT_ERROR)
        )
    return features


def _compute_test_metrics(test_df: DataFrame) -> dict[str, float | None]:
    client_count, bot_count = _class_sizes(test_df)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score")
    auc = evaluator.evaluate(test_df) if 0 < bot_count < client_count else None
    return {
        "test_clients": client_count,
        "test_robots": bot_count,
        "area_under_roc": auc,
    }


def _class_sizes(labelled_df: DataFrame) -> tuple[int, int]:
    return labelled_df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
