"""Hourly traffic aggregation and anomaly detection per category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import has
from shoptrail.functions.time import (
    DAY,
    HOUR,
    period_index,
    period_start,
    shift_timestamp,
)
from shoptrail.operators.windows import flatten_windows
from shoptrail.sources import dataset


def aggregate_hourly_traffic(silver: DataFrame) -> DataFrame:
    """Sum the event counts of valid silver rows per category and ``hour_start``."""
    return (
        flatten_windows(silver)
        .filter(has("category", "window_start") & (F.col("event_count") >= 0))
        .groupBy("category", period_start("window_start", HOUR).alias("hour_start"))
        .agg(F.sum("event_count").alias("events"))
    )


def detect_hourly_anomalies(
    silver: DataFrame, baseline_days: int = 14, z_threshold: float = 3.0
) -> DataFrame:
    """Find hours whose absolute traffic z-score exceeds ``z_threshold``.

    The baseline is the same hour on the previous ``baseline_days`` days. Missing hours count as 0.
    They add nothing to the sum or the sum of squares, so no gap filling is needed. Both sums use
    exact decimals, so a constant baseline has a standard deviation of exactly 0.
    """
    hourly_traffic = aggregate_hourly_traffic(silver)
    hour_of_day = F.pmod(period_index("hour_start", HOUR), F.lit(24))
    baseline_window = (
        Window.partitionBy("category", hour_of_day)
        .orderBy(period_index("hour_start", DAY))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("events").cast("decimal(19, 0)")
    baselines = hourly_traffic.withColumns(
        {
            "sum": F.sum(count).over(baseline_window),
            "squares": F.sum(count * count).over(baseline_window),
        }
    )

    variance_numerator = (
        F.col("squares") * baseline_days - F.col("sum") * F.col("sum")
    ).cast("double")
    z_score = F.try_divide(
        F.col("events") - F.col("baseline_mean"), F.col("baseline_sd")
    )
    warmup_end = hourly_traffic.select(
        shift_timestamp(F.min("hour_start"), baseline_days * DAY)
    ).scalar()
    return (
        baselines.select(
            *hourly_traffic.columns,
            (F.col("sum").cast("double") / baseline_days).alias("baseline_mean"),
            F.sqrt(variance_numerator / (baseline_days * (baseline_days - 1))).alias(
                "baseline_sd"
            ),
        )
        .withColumn("z_score", z_score)
        .filter(
            (F.col("hour_start") >= warmup_end)
            & (F.abs(F.round("z_score", 6)) > z_threshold)
        )
    )


def category_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic anomalies per category against the same hour over the previous two weeks."""
    return detect_hourly_anomalies(dataset.silver(spark, data_dir))
