"""Forecast hourly load from the weekly seasonality of traffic.

Requests are aggregated by hour in one pass. All later steps run on those counts, so their cost
scales with the date range rather than the traffic volume.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import dates
from hitmill.models.evaluation import EvaluationResult
from hitmill.operators.selection import filter_valid_timestamps
from hitmill.sources.scratch import checkpoint

HOURS_PER_WEEK = 168


def forecast_week(requests: DataFrame, cutoff: dt.datetime) -> EvaluationResult:
    """Return the actual `requests` and the `forecast` for the 168 hours starting at `cutoff`.

    Only requests before the cutoff are used for training. The metrics compare the forecast's RMSE
    with two baselines: repeating the previous week (seasonal naive) and the best constant.
    """
    cutoff_seconds = (cutoff - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)
    hour = F.floor((F.col("moment") - cutoff_seconds) / dates.HOUR).alias("hour")
    hourly_counts = checkpoint(
        filter_valid_timestamps(requests)
        .groupBy(hour)
        .agg(F.count("*").alias("requests"))
    )
    previous_week = hourly_counts.select(
        (F.col("hour") + HOURS_PER_WEEK).alias("hour"),
        F.col("requests").alias("week_before"),
    )
    forecast_df = checkpoint(
        requests.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
        .toDF("hour")
        .join(_predict(hourly_counts.filter(F.col("hour") < 0)), "hour", "left")
        .join(hourly_counts, "hour", "left")
        .join(previous_week, "hour", "left")
        .fillna(0)
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("requests")) ** 2))

    metrics = forecast_df.agg(
        rmse("forecast").alias("rmse"),
        rmse("week_before").alias("rmse_of_week_before"),
        F.stddev_pop("requests").alias("rmse_of_best_constant"),
    )
    hour_start = dates.wall_clock(cutoff_seconds + F.col("hour") * dates.HOUR).alias(
        "hour_start"
    )
    return EvaluationResult(
        forecast_df.select(hour_start, "requests", "forecast"), metrics.first().asDict()
    )


def _predict(history: DataFrame) -> DataFrame:
    """Return (hour, forecast) for hours 0 to 167: the weekly seasonality scaled by the trend."""
    clipped_df = checkpoint(_clip_outliers(history))
    daily_levels = clipped_df.groupBy(_day().alias("day")).agg(
        F.try_divide(F.sum("clipped"), F.sum("mean")).alias("level")
    )
    midweek_level = F.regr_intercept("level", "day") + 3 * F.regr_slope("level", "day")
    trend = daily_levels.agg(
        F.greatest(F.coalesce(midweek_level, F.lit(1.0)), F.lit(0.0))
    ).scalar()
    return _estimate_weekly_seasonality(clipped_df).select(
        "hour", (F.col("typical") * trend).alias("forecast")
    )


def _clip_outliers(history: DataFrame) -> DataFrame:
    """Return every hour of each day with requests, with spikes and outages `clipped` to a range
    around the hour-of-week median, plus the hour-of-week `mean` of the clipped counts.
    """
    first_hour = _day() * 24
    all_hours = history.select(
        F.explode(F.sequence(first_hour, first_hour + 23)).alias("hour")
    )
    hour_of_week_window = Window.partitionBy(_hour_of_week())
    median = F.median("requests").over(hour_of_week_window)
    noise_margin = 3 * F.sqrt(median) + 1
    clipped = F.greatest(
        F.least("requests", 2 * median + noise_margin), median / 2 - noise_margin
    )
    return (
        all_hours.distinct()
        .join(history, "hour", "left")
        .fillna(0)
        .withColumn("clipped", clipped)
        .withColumn("mean", F.avg("clipped").over(hour_of_week_window))
    )


def _estimate_weekly_seasonality(clipped_df: DataFrame) -> DataFrame:
    """Estimate the `typical` load for each hour of the week.

    Hour-of-week means are noisy. A multiplicative model of day-of-week and hour-of-day means has
    lower variance but gives every day the same profile. Each mean is shrunk towards that model by
    the fraction of the total squared difference that sampling variance explains.
    """
    overall_mean = clipped_df.agg(F.avg("clipped")).scalar()
    day_of_week_mean = F.avg("mean").over(Window.partitionBy(_day()))
    hour_of_day_mean = F.avg("mean").over(Window.partitionBy(F.col("hour") % 24))
    weekly_profile = checkpoint(
        clipped_df.groupBy(_hour_of_week().alias("hour"))
        .agg(
            F.avg("clipped").alias("mean"),
            (F.variance("clipped") / F.count("*")).alias("noise"),
        )
        .withColumn(
            "gap",
            F.try_divide(day_of_week_mean * hour_of_day_mean, overall_mean)
            - F.col("mean"),
        )
    )
    noise_ratio = F.try_divide(F.sum("noise"), F.sum(F.col("gap") ** 2))
    # Variance cannot be estimated from a single week of history, so fall back to 0.5.
    shrinkage = weekly_profile.agg(
        F.least(F.coalesce(noise_ratio, F.lit(0.5)), F.lit(1.0))
    ).scalar()
    return weekly_profile.select(
        "hour", (F.col("mean") + shrinkage * F.col("gap")).alias("typical")
    )


def _day() -> Column:
    return F.floor(F.col("hour") / 24)


def _hour_of_week() -> Column:
    return F.pmod("hour", F.lit(HOURS_PER_WEEK))
