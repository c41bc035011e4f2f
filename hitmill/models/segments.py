"""Segment clients by behaviour using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.errors import HitmillError
from hitmill.functions import http
from hitmill.operators.selection import known
from hitmill.sources.scratch import checkpoint

_MAX_FIT_ATTEMPTS = 20


def segment_clients(
    requests: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each client's request count, distinct routes, 4xx rate and k-means `segment`.

    Counts are log-transformed and all three features are standardized. Most clients have little
    traffic and share a feature vector with many others, so the model is fitted on the distinct
    vectors, weighted by client count.
    """
    clients = checkpoint(
        known(requests, "client_ip")
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("route").alias("distinct_routes"),
            (F.count_if(http.is_client_error("http_status")) / F.count("*")).alias(
                "error_share"
            ),
        )
    )
    features = [F.log1p("requests"), F.log1p("distinct_routes"), F.col("error_share")]
    scaled_df = clients.withColumn("point", _standardize_features(clients, features))
    vector_cols = {"features": array_to_vector("point")}
    weighted_points = checkpoint(
        scaled_df.groupBy("point").count().withColumns(vector_cols)
    )
    num_clusters = min(num_segments, weighted_points.count())
    if num_clusters < 2:
        return clients.withColumn("segment", F.lit(0))
    model = _fit_kmeans(weighted_points, num_clusters, seed)
    return model.transform(scaled_df.withColumns(vector_cols)).select(
        *clients.columns, "segment"
    )


def _standardize_features(clients: DataFrame, features: list[Column]) -> Column:
    stats = [F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in features]
    scaled = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, clients.agg(*stats).first()
        )
    ]
    return F.array(scaled)


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="segment",
        maxIter=300,
        tol=1e-6,
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans.setSeed(seed + attempt).setInitMode("random" if attempt else "k-means||")
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise HitmillError(
        f"k-means left one of {num_clusters} segments empty {_MAX_FIT_ATTEMPTS} times"
    )
