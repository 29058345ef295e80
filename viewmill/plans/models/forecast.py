"""Forecast hourly view counts per network."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.clock import DAY, HOUR, utc_date, utc_hour
from viewmill.functions.measures import all_not_null
from viewmill.operators.campaign_list import with_network
from viewmill.scratch import materialize
from viewmill.sources.tables import read_campaigns, read_views

FIRST_FORECAST_DAY = date(2025, 3, 15)

HALF_LIFE_DAYS = 5

# Weight multiplier for past days of the same type (weekday or weekend) as the target day.
SAME_DAY_TYPE_WEIGHT = 2.0

_WEEKLY_DECAY = 0.5 ** (7 / HALF_LIFE_DAYS)


def _weight(past_day: Column, history_end: date) -> Column:
    """Return the exponentially decayed weight of ``past_day`` when forecasting the day in the ``target`` column."""
    is_same_day_type = (F.weekday(past_day) >= 5) == (F.weekday("target") >= 5)
    age_days = F.date_diff(F.lit(history_end), past_day)
    return F.pow(0.5, age_days / HALF_LIFE_DAYS) * F.when(
        is_same_day_type, SAME_DAY_TYPE_WEIGHT
    ).otherwise(1.0)


def _total_weight(history_start: Column, history_end: date) -> Column:
    """Sum the weights of all days in the range, with or without views, as one geometric series per day of week."""
    total = F.lit(0.0)
    for day in (F.lit(history_end - timedelta(days=age_days)) for age_days in range(7)):
        num_weeks = F.floor(F.date_diff(day, history_start) / 7) + 1
        total += (
            _weight(day, history_end)
            * (1 - F.pow(_WEEKLY_DECAY, num_weeks))
            / (1 - _WEEKLY_DECAY)
        )
    return total


def forecast_hours(
    views: DataFrame, campaigns: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Forecast each hour as a weighted mean of the same hour on every day since the network's first view.

    Recent days and days of the same type get higher weights, and days without views count as zero. The forecast only
    uses views that ended and were received before ``first_day``; ``actual_views`` includes all views.
    """
    is_training = F.greatest("end_timestamp", "received_at") < datetime.combine(
        first_day, time(), UTC
    )
    hourly_counts = materialize(
        with_network(views.filter(all_not_null("end_timestamp")), campaigns)
        .groupBy(
            "network_id",
            utc_date("end_timestamp").alias("day"),
            utc_hour("end_timestamp").alias("hour"),
        )
        .agg(
            F.count_if(is_training).alias("known_views"),
            F.count("*").alias("actual_views"),
        )
    )
    target_days = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=days - 1))
    )
    history_end = first_day - timedelta(days=1)
    past_views = F.zeroifnull(F.try_element_at("by_hour", "hour"))
    forecasts = (
        hourly_counts.filter(F.col("known_views") > 0)
        .groupBy("network_id", "day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "known_views"))).alias(
                "by_hour"
            )
        )
        .withColumn("target", F.explode(target_days))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy("network_id", "target", "hour")
        .agg(
            F.sum(_weight(F.col("day"), history_end) * past_views).alias("weighted"),
            F.min("day").alias("oldest_day"),
        )
        .withColumn(
            "forecast_views",
            F.round(
                F.col("weighted") / _total_weight(F.col("oldest_day"), history_end), 3
            ),
        )
        .withColumnRenamed("target", "day")
    )
    return forecasts.join(hourly_counts, ["network_id", "day", "hour"], "left").select(
        "network_id",
        F.timestamp_seconds(
            F.unix_date("day").cast("long") * DAY + F.col("hour") * HOUR
        ).alias("hour_start"),
        F.zeroifnull("actual_views").alias("actual_views"),
        "forecast_views",
    )


def forecast_network_views(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = 2,
) -> DataFrame:
    """Forecast each network's hourly views from its history and include actual counts for comparison."""
    return forecast_hours(
        read_views(spark, data_dir), read_campaigns(spark, data_dir), first_day, days
    )
