"""Response latency and log delivery delay metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions import dates, http
from hitmill.operators.parsing import parse_exact_requests
from hitmill.operators.percentiles import exact_percentiles
from hitmill.sources.raw_log import split_lines

PERCENTILES = (50, 95, 99)


def response_times(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the number of timed `responses` and the mean and exact percentiles of `duration_ms`
    for each route `template` in a proxy log."""
    durations = records.select(
        http.route_template("route").alias("template"), "duration_ms"
    )
    return exact_percentiles(durations, "template", "duration_ms", percentiles).select(
        "template",
        F.col("n").alias("responses"),
        (F.col("total") / F.col("n")).alias("mean_ms"),
        *[F.col(f"p{percent}").alias(f"p{percent}_ms") for percent in percentiles],
    )


def arrival_delays(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return exact percentiles and the maximum of the request-to-delivery delay, in whole seconds,
    per arrival date. Lines without a complete timestamp are excluded."""
    requests = parse_exact_requests(split_lines(lines, keep=["received_at"]))
    delays = requests.select(
        F.col("received_at").cast("date").alias("received_on"),
        (
            dates.to_epoch_seconds("received_at")
            - dates.to_epoch_seconds("requested_at_utc")
        ).alias("delay"),
    )
    return exact_percentiles(
        delays, "received_on", "delay", sorted({*percentiles, 100})
    ).select(
        "received_on",
        F.col("n").alias("deliveries"),
        *[F.col(f"p{percent}").alias(f"p{percent}_seconds") for percent in percentiles],
        F.col("p100").alias("max_seconds"),
    )
