"""Silver table audits: preview, duplicate windows, outages and reconciliation with bronze."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has
from shoptrail.functions.time import (
    MINUTE,
    WEEK,
    floor_div,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
    utc_date,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.timeline import SlicedTimeline
from shoptrail.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    reconcile_layers,
    flatten_windows,
)
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

PREVIEW_ROWS = 20


def preview(silver: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` untruncated rows, with the table's row count in ``total_rows``."""
    total_rows = silver.select(F.count("*")).scalar()
    return flatten_windows(silver).limit(num_rows).withColumn("total_rows", total_rows)


def find_duplicate_windows(silver: DataFrame) -> DataFrame:
    """Count duplicate slots (window starts) and the excess events they add, per category.

    A slot's maximum event count is treated as correct, and the remainder as excess.
    """
    window_stats = (
        flatten_windows(silver)
        .filter(has("window_start", "event_count"))
        .groupBy("category", "window_start")
        .agg(
            F.count("*").alias("rows"),
            F.min("event_count").alias("least"),
            F.max("event_count").alias("greatest"),
            F.sum("event_count").alias("events"),
        )
    )
    return window_stats.groupBy("category").agg(
        F.count("*").alias("slots"),
        F.count_if(F.col("rows") > 1).alias("repeated_slots"),
        F.count_if(F.col("least") < F.col("greatest")).alias("conflicting_slots"),
        F.sum("events").alias("total_events"),
        F.sum("greatest").alias("single_events"),
        (F.sum("events") - F.sum("greatest")).alias("excess_events"),
    )


def find_outages(
    silver: DataFrame,
    min_gap: timedelta = 30 * MINUTE,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Find gaps of at least ``min_gap`` between stored windows in which no category has data."""
    window_starts = flatten_windows(silver).select("window_start").dropna().distinct()
    timeline = SlicedTimeline([], ["window_start"], period_index("window_start", WEEK))
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        timeline.with_neighbours(window_starts, "window_start")
        .select(
            shift_timestamp("window_start", windowing.length).alias("gap_start"),
            F.col("next.window_start").alias("gap_end"),
        )
        .filter(gap_micros >= to_micros(min_gap))
        .withColumn(
            "missing_windows", floor_div(gap_micros, to_micros(windowing.length))
        )
    )


def reconcile(
    bronze: DataFrame, silver: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compare silver counts with counts recomputed from bronze, on UTC dates present in both."""
    windows = stage(
        reconcile_layers(bronze, silver, windowing).filter(has("window_start"))
    )
    dated_windows = windows.withColumn("date", utc_date("window_start"))
    in_bronze = F.col("bronze_count") > 0
    in_silver = F.col("silver_rows") > 0
    dates = dated_windows.groupBy("date").agg(
        (F.bool_or(in_bronze) & F.bool_or(in_silver)).alias("shared")
    )

    difference = F.col("silver_count") - F.col("bronze_count")
    status = (
        F.when(~in_silver, "bronze_only")
        .when(~in_bronze, "silver_only")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return lookup_join(dated_windows, dates.filter("shared"), ["date"], "semi").select(
        "window_start",
        "category",
        "bronze_count",
        "silver_count",
        difference.alias("difference"),
        status.alias("status"),
    )


def silver_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-row preview of silver with its total row count."""
    return preview(dataset.silver(spark, data_dir))


def silver_replay_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much replays and concurrent writers have inflated each gold total."""
    return find_duplicate_windows(dataset.silver(spark, data_dir))


def silver_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of 30 minutes or more in which silver has no data."""
    return find_outages(dataset.silver(spark, data_dir))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver event counts against bronze for each window and category."""
    return reconcile(dataset.bronze(spark, data_dir), dataset.silver(spark, data_dir))
