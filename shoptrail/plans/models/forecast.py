"""A seasonal forecast of hourly traffic per category.

Each forecast is the median daily total for the weekday, multiplied by the share of daily events for
that category and hour. The median is robust to outliers such as a replayed day or an outage.
Both terms are estimated from the full history with time-decay weights.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.time import (
    HOUR,
    WEEK,
    elapsed,
    floor_div,
    to_micros,
    shift_timestamp,
)
from shoptrail.plans.analytics.traffic import aggregate_hourly_traffic
from shoptrail.plans.models.holdout import EvaluationResult, compute_cutoff_time
from shoptrail.schemas import CATEGORIES
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

log = logging.getLogger(__name__)

HOURS_PER_WEEK = WEEK // HOUR
# A week this old has 1/8 the weight of the latest. Decay is a power law, so it never reaches zero.
LOOKBACK_WEEKS = 4


def forecast_next_week(
    silver: DataFrame, lookback_weeks: float = LOOKBACK_WEEKS
) -> DataFrame:
    """Return ``predicted`` event counts per known category for the 168 hours after silver ends."""
    traffic = _stage_known_category_traffic(silver)
    return _forecast(
        traffic, compute_cutoff_time(traffic, -HOUR, "hour_start"), lookback_weeks
    )


def backtest_last_week(
    silver: DataFrame, lookback_weeks: float = LOOKBACK_WEEKS
) -> EvaluationResult:
    """Forecast silver's last 168 hours from earlier weeks and compare with the ``actual`` counts.

    Reports the mean absolute error of the forecast and of a baseline that repeats the prior week.
    """
    traffic = _stage_known_category_traffic(silver)
    join_keys = ["category", "hour_start"]
    previous_week = traffic.withColumn(
        "hour_start", shift_timestamp("hour_start", WEEK)
    )
    backtest = stage(
        _forecast(
            traffic,
            compute_cutoff_time(traffic, WEEK - HOUR, "hour_start"),
            lookback_weeks,
        )
        .join(traffic.withColumnRenamed("events", "actual"), join_keys, "left")
        .join(previous_week.withColumnRenamed("events", "repeated"), join_keys, "left")
        .fillna({"actual": 0, "repeated": 0})
    )
    errors = backtest.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mean_error"),
        F.avg(F.abs(F.col("repeated") - F.col("actual"))).alias(
            "mean_error_of_repeating"
        ),
    )
    return EvaluationResult(
        backtest.select(*join_keys, "actual", "predicted"), errors.first().asDict()
    )


def _stage_known_category_traffic(silver: DataFrame) -> DataFrame:
    return stage(
        aggregate_hourly_traffic(silver).filter(F.col("category").isin(*CATEGORIES))
    )


def _forecast(
    traffic: DataFrame, week_start: Column, lookback_weeks: float
) -> DataFrame:
    """Forecast each category and hour of the week, using only traffic before ``week_start``."""
    hour = F.col("hour")
    calendar_cols = {
        "day": floor_div(hour, 24),
        "weekday": F.pmod(floor_div(hour, 24), F.lit(7)),
        "hour_of_day": F.pmod(hour, F.lit(24)),
    }
    hourly_traffic = traffic.withColumn(
        "hour", elapsed(week_start, "hour_start", HOUR).cast("long")
    )
    age_weeks = floor_div(-1 - hour, HOURS_PER_WEEK)
    weight = (1 + age_weeks / lookback_weeks) ** -3
    history = hourly_traffic.filter(hour < 0).withColumns(
        {**calendar_cols, "weight": weight}
    )

    daily_totals = history.groupBy("day", "weekday", "weight").agg(
        F.sum("events").alias("events")
    )
    weekday_levels = _compute_weighted_medians(daily_totals)
    fallback_level = weekday_levels.select(F.median("level")).scalar()
    weighted_sum = F.sum(F.col("events") * F.col("weight"))
    hourly_profile = history.groupBy("category", "hour_of_day").agg(
        weighted_sum.alias("learned")
    )
    share = F.try_divide("learned", history.select(weighted_sum).scalar())
    return (
        traffic.sparkSession.range(0, HOURS_PER_WEEK, numPartitions=1)
        .select(
            F.col("id").alias("hour"),
            F.explode(F.lit(list(CATEGORIES))).alias("category"),
        )
        .withColumns(calendar_cols)
        .join(weekday_levels, "weekday", "left")
        .join(hourly_profile, ["category", "hour_of_day"], "left")
        .select(
            "category",
            F.timestamp_micros(
                F.unix_micros(week_start) + hour * to_micros(HOUR)
            ).alias("hour_start"),
            F.zeroifnull(F.coalesce("level", fallback_level) * share).alias(
                "predicted"
            ),
        )
        .filter(F.isnotnull("hour_start"))
    )


def _compute_weighted_medians(daily_totals: DataFrame) -> DataFrame:
    """Return the lower weighted median of the daily totals for each weekday."""
    weekday_window = Window.partitionBy("weekday")
    cumulative, total = (
        F.sum("weight").over(w)
        for w in (weekday_window.orderBy("events"), weekday_window)
    )
    upper_half = daily_totals.withColumn("is_upper", 2 * cumulative >= total).filter(
        "is_upper"
    )
    return upper_half.groupBy("weekday").agg(F.min("events").alias("level"))


def category_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual event counts per category and hour for silver's last week."""
    result = backtest_last_week(dataset.silver(spark, data_dir))
    log.info("traffic forecast for the held-out week: %s", result.quality)
    return result.predictions


def category_traffic_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast event counts per category and hour for the week after silver ends."""
    return forecast_next_week(dataset.silver(spark, data_dir))
