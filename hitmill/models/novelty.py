"""Score requests for novelty against a historical baseline.

Routes are grouped into *families* by first segment, depth and file type. The model counts each
family's requests and the values of a few categorical features within it. A request's score is the
surprisal, in bits, of its family plus that of each feature conditional on the family.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import http
from hitmill.sources.scratch import lookup_table

_HTTP_METHODS = "GET,HEAD,POST,PUT,PATCH,DELETE,OPTIONS,CONNECT,TRACE"
# Each feature's values are encoded below this limit, which bounds the model size per family.
_CODES_PER_FEATURE = 1_000


def fit_baseline(history: DataFrame) -> DataFrame:
    """Return each `family` with its `requests` and a map of encoded feature values to counts."""
    # Pre-aggregate similar requests so that the regexes run once per group.
    request_groups = history.groupBy(
        "route", "verb", "http_status", _size_bucket()
    ).agg(F.max("response_bytes").alias("response_bytes"), F.count("*").alias("count"))
    # Each request has one code per feature, so the first feature's counts sum to the request count.
    is_first_feature = F.col("code") < _CODES_PER_FEATURE
    return (
        request_groups.select(
            _route_family().alias("family"), *_encode_features(), "count"
        )
        .withColumn("code", F.explode(F.array(*_feature_expressions())))
        .groupBy("family", "code")
        .agg(F.sum("count").alias("count"))
        .groupBy("family")
        .agg(
            F.sum(F.when(is_first_feature, F.col("count"))).alias("requests"),
            _code_count_map().alias("counts"),
        )
    )


def score_requests(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add each request's novelty `score` and a `reason` naming its largest component.

    Per-family frequencies are smoothed with the global frequencies as a prior, so an unseen family
    with common feature values scores lower than an unseen family with rare ones.
    """
    model = lookup_table(model)
    total_requests = model.agg(F.coalesce(F.sum("requests"), F.lit(0))).scalar()
    global_counts = (
        model.select(F.explode("counts").alias("code", "count"))
        .groupBy("code")
        .agg(F.sum("count").alias("count"))
        .agg(_code_count_map())
        .scalar()
    )

    def get_count(counts: Column, feature: str) -> Column:
        return F.coalesce(F.try_element_at(counts, F.col(feature)), F.lit(0))

    family_requests = F.coalesce("requests", F.lit(0))
    probabilities = {"route_family": (family_requests + 0.5) / (total_requests + 1)}
    for feature in _feature_expressions():
        prior = (get_count(global_counts, feature) + 0.5) / (total_requests + 1)
        probabilities[feature] = (get_count(F.col("counts"), feature) + prior) / (
            family_requests + 1
        )
    surprisal_df = (
        requests.select("*", _route_family().alias("family"), *_encode_features())
        .join(model, "family", "left")
        .withColumns(
            {name: -F.log2(probability) for name, probability in probabilities.items()}
        )
    )
    max_surprisal = F.greatest(*probabilities)
    return surprisal_df.select(
        *requests.columns,
        sum(map(F.col, probabilities)).alias("score"),
        F.coalesce(
            *[F.when(F.col(name) == max_surprisal, name) for name in probabilities]
        ).alias("reason"),
    )


def _route_family() -> Column:
    section = http.route_template(F.substring_index("route", "/", 2))
    depth = F.octet_length("route") - F.octet_length(F.replace("route", F.lit("/")))
    return F.concat_ws(" ", section, depth.cast("string"), http.file_type("route"))


def _size_bucket() -> Column:
    size = F.least(F.col("response_bytes").cast("double"), F.lit(2.0**64))
    return F.when(F.col("response_bytes") >= 0, F.log2(size + 2).cast("int"))


def _feature_expressions() -> dict[str, Column]:
    """Return each feature as a small positive number; null or 0 means missing or unrecognized."""
    return {
        "verb_used": F.find_in_set("verb", F.lit(_HTTP_METHODS)),
        "status": F.when(
            http.is_valid_status("http_status"), http.status_code("http_status")
        ),
        "response_size": _size_bucket(),
        "route_length": F.log2(F.octet_length("route") + 2),
        "route_characters": F.col("route").rlike(r"[^\w./~-]|\.\.|//").cast("int") + 1,
    }


def _encode_features() -> list[Column]:
    return [
        (index * _CODES_PER_FEATURE + F.coalesce(value.cast("int"), F.lit(0))).alias(
            feature
        )
        for index, (feature, value) in enumerate(_feature_expressions().items())
    ]


def _code_count_map() -> Column:
    # Spark map lookups are linear scans, so put the most frequent codes first.
    entries = F.sort_array(F.collect_list(F.struct("count", "code")), asc=False)
    return F.map_from_arrays(entries["code"], entries["count"])
