"""Audits for events that distort totals: conflicting ids, price outliers and bot traffic.

Exact duplicates are counted once, unless a report says otherwise.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has, has_finite_price
from shoptrail.functions.time import MINUTE
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.repeats import (
    select_with_fingerprint,
    null_safe_hash,
    drop_exact_duplicates,
)
from shoptrail.operators.timeline import Timeline, apply_over_timelines
from shoptrail.schemas import EVENT_FIELDS
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage


def find_conflicting_ids(events: DataFrame) -> DataFrame:
    """Find event ids with conflicting rows. ``copies`` counts all rows, including duplicates.

    These are exactly the ids for which deduplicating by id loses information. Null differs from
    any non-null value. Comparing hashes keeps the aggregation buffers small and fixed-width, which
    avoids a sort.
    """

    def has_conflict(column: str) -> Column:
        return F.min(null_safe_hash(column)) != F.max(null_safe_hash(column))

    non_key_fields = (name for name in EVENT_FIELDS if name != "event_id")
    differing_fields = F.array_compact(
        F.array(*(F.when(has_conflict(name), name) for name in non_key_fields))
    )
    return (
        events.filter(has("event_id"))
        .groupBy("event_id")
        .agg(F.count("*").alias("copies"), differing_fields.alias("differing_fields"))
        .filter(F.size("differing_fields") > 0)
    )


def find_price_outliers(
    events: DataFrame, factor: float = 4.0, min_samples: int = 5
) -> DataFrame:
    """Find events priced more than ``factor`` times above or below their product's median price.

    The median uses positive prices only. Products with fewer than ``min_samples`` of them are
    skipped.
    """
    price = F.col("price")
    median = F.col("median_price")
    priced_events = events.filter(has("product_id") & has_finite_price())
    prices = drop_exact_duplicates(
        priced_events.filter(price > 0), "product_id", "price"
    )
    histogram = stage(prices.groupBy("product_id", "price").count())
    medians = exact_quantiles(histogram, ["product_id"], "price", {"median_price": 50})
    eligible_medians = stage(
        medians.filter(F.col("count") >= min_samples).drop("count")
    )
    return (
        lookup_join(priced_events, eligible_medians, ["product_id"])
        .filter((price > median * factor) | (price < median / factor))
        .distinct()
        .select("event_id", "event_time", "product_id", "price", "median_price")
    )


def detect_bot_users(
    events: DataFrame, min_burst: int = 20, window_length: timedelta = MINUTE
) -> DataFrame:
    """Find users with at least ``min_burst`` events in a sliding window and their traffic share."""

    def compute_user_stats(df: DataFrame, timeline: Timeline) -> DataFrame:
        first_peak = F.min(F.struct((-F.col("burst")).alias("rank"), "event_time"))
        return (
            timeline.with_recent_rows(timeline.distinct(df), "burst", window_length)
            .groupBy("user_id")
            .agg(
                F.max("burst").alias("peak_events"),
                first_peak["event_time"].alias("peak_time"),
                F.count("*").alias("events"),
                timeline.count_distinct("session_id").alias("sessions"),
            )
        )

    valid_events = events.filter(has("user_id", "event_time"))
    actions = select_with_fingerprint(
        valid_events, "user_id", "event_time", "session_id"
    )
    user_stats = stage(
        apply_over_timelines(actions, ["user_id"], ["event_time"], compute_user_stats)
    )
    share = F.col("events") / user_stats.select(F.sum("events")).scalar()
    return user_stats.filter(F.col("peak_events") >= min_burst).withColumn(
        "traffic_share", share
    )


def compute_traffic_breakdown(events: DataFrame) -> DataFrame:
    """Split each category's event count into duplicate, bot and human traffic.

    As in gold, only events with an event time are counted.
    """
    bots = detect_bot_users(events).select("user_id", F.lit(True).alias("is_robot"))
    valid_events = select_with_fingerprint(
        events.filter(has("event_time")), "category", "user_id"
    )
    fingerprint_counts = valid_events.groupBy(*valid_events.columns).count()
    user_counts = fingerprint_counts.groupBy("category", "user_id").agg(
        F.sum("count").alias("stored"), F.count("*").alias("distinct")
    )
    bot_event_count = F.sum(F.when(F.col("is_robot"), F.col("distinct")).otherwise(0))
    return (
        lookup_join(user_counts, bots, ["user_id"], "left")
        .groupBy("category")
        .agg(
            F.sum("stored").alias("stored_events"),
            (F.sum("stored") - F.sum("distinct")).alias("repeated_events"),
            bot_event_count.alias("robot_events"),
            (F.sum("distinct") - bot_event_count).alias("human_events"),
        )
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze event ids with conflicting values, and the fields that differ."""
    return find_conflicting_ids(dataset.bronze(spark, data_dir))


def price_outlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze events priced over four times, or under a quarter of, the product's median."""
    return find_price_outliers(dataset.bronze(spark, data_dir))


def bot_user_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user ids in bronze with at least 20 events within a minute."""
    return detect_bot_users(dataset.bronze(spark, data_dir))


def human_traffic_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much traffic remains per category after excluding duplicates and bots."""
    return compute_traffic_breakdown(dataset.bronze(spark, data_dir))
