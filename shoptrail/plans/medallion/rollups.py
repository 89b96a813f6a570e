"""Time-based rollups of silver that complement gold's all-time totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import has
from shoptrail.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    period_start,
    shift_timestamp,
)
from shoptrail.operators.windows import DEFAULT_WINDOWING, Windowing, flatten_windows
from shoptrail.sources import dataset
from shoptrail.sources.tables import replace_table
from shoptrail.sources.workspace import new_workspace


def compute_hourly_run_totals(
    silver: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compute the new event count and running total for each hourly gold run and category.

    A window reaches silver once the watermark has passed it, and the next hourly run picks it up.
    The running total processes one row per hour, regardless of the category's volume.
    """
    run_time = period_start(
        shift_timestamp("window_end", windowing.delay + HOUR - MICROSECOND), HOUR
    )
    cumulative_window = Window.partitionBy("category").orderBy("run_time")
    return (
        flatten_windows(silver)
        .filter(has("window_end", "event_count"))
        .groupBy(run_time.alias("run_time"), "category")
        .agg(F.sum("event_count").alias("new_events"))
        .withColumn("total_events", F.sum("new_events").over(cumulative_window))
    )


def roll_up(silver: DataFrame) -> DataFrame:
    """Roll up event counts and weighted mean price by hour, day and total, by category and overall.

    Silver is pre-aggregated by hour, so the six grouping sets expand only the hourly rows.
    """
    event_count = F.col("event_count")
    hourly_totals = (
        flatten_windows(silver)
        .filter(has("window_start") & (event_count > 0))
        .groupBy(period_start("window_start", HOUR).alias("hour"), "category")
        .agg(
            F.sum(event_count).alias("events"),
            F.sum(F.when(has("avg_price"), event_count)).alias("priced_events"),
            F.sum(F.col("avg_price") * event_count).alias("price_sum"),
        )
        .withColumn("day", period_start("hour", DAY))
    )
    grouping_sets = [
        [*period, *dimensions]
        for period in (["hour"], ["day"], [])
        for dimensions in (["category"], [])
    ]
    grain = F.when(has("hour"), "hour").when(has("day"), "day").otherwise("total")
    return (
        hourly_totals.groupingSets(grouping_sets, "hour", "day", "category")
        .agg(
            (F.grouping("category") == 1).alias("all_categories"),
            F.sum("events").alias("total_events"),
            (F.sum("price_sum") / F.sum("priced_events")).alias("weighted_price"),
        )
        .select(
            grain.alias("grain"),
            F.coalesce("hour", "day").alias("period_start"),
            "all_categories",
            "category",
            "total_events",
            "weighted_price",
        )
    )


def gold_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the totals of each hourly gold run; gold itself keeps only the latest."""
    return compute_hourly_run_totals(dataset.silver(spark, data_dir))


def silver_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of hourly, daily and overall totals, and return it."""
    return replace_table(
        roll_up(dataset.silver(spark, data_dir)), new_workspace(spark, "rollup")
    )
