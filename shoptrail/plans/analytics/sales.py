"""Sales analytics: conversion funnel, cart abandonment, purchase attribution and revenue."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import count_event_type, has, is_event_type, revenue
from shoptrail.functions.time import WEEK, shift_timestamp, utc_date
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.repeats import (
    FINGERPRINT_COLUMN,
    select_with_fingerprint,
    drop_exact_duplicates,
)
from shoptrail.operators.timeline import (
    Timeline,
    apply_over_timelines,
    min_after,
    min_before,
    running_sum,
)
from shoptrail.schemas import CART, PURCHASE, REMOVAL, VIEW
from shoptrail.sources import dataset
from shoptrail.sources.tables import replace_table
from shoptrail.sources.workspace import new_workspace, stage

_USER_PRODUCT_KEYS = ("user_id", "product_id")

# Sort order for equal timestamps: lookback start, view, lookback end. Both bounds are inclusive.
_OPENS, _VIEWS, _CLOSES = range(3)


def _event_time_if_type(*event_types: str) -> Column:
    return F.when(is_event_type(*event_types), F.col("event_time"))


def build_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each funnel step (view, cart, purchase) per first view date and category.

    A session converts if and only if it has a cart event between its first view and its last
    purchase, so its events do not need to be sorted.
    """
    keys = ["session_id", "category"]
    valid_events = events.filter(
        has(*keys, "event_time") & is_event_type(VIEW, CART, PURCHASE)
    )
    entries = stage(
        valid_events.groupBy(*keys)
        .agg(
            F.min(_event_time_if_type(VIEW)).alias("first_view"),
            F.max(_event_time_if_type(CART)).alias("last_cart"),
            F.max(_event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
        .filter(has("first_view"))
        .withColumn("view_date", utc_date("first_view"))
    )
    entry_counts = entries.groupBy("view_date", "category").agg(
        F.count("*").alias("viewed"),
        F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted"),
    )
    conversion_counts = (
        lookup_join(
            valid_events.filter(is_event_type(CART)),
            entries.filter(has("last_cart", "last_purchase")),
            keys,
        )
        .filter(
            F.col("event_time").between(F.col("first_view"), F.col("last_purchase"))
        )
        .groupBy("view_date", "category")
        .agg(F.count_distinct("session_id").alias("purchased"))
    )
    return (
        entry_counts.join(conversion_counts, ["view_date", "category"], "left")
        .fillna({"purchased": 0})
        .withColumn("conversion", F.col("purchased") / F.col("viewed"))
    )


def find_abandoned_carts(
    events: DataFrame, recovery_period: timedelta = WEEK
) -> DataFrame:
    """Find products that were not purchased or removed after their last cart event in a session.

    ``recovered_at`` is the time of the user's next purchase of the product, if it falls within
    ``recovery_period``. Carts and purchases are unioned into one timeline to avoid a pairwise join.
    """

    def last_cart_value(column: str) -> Column:
        return F.max(F.when(is_event_type(CART), F.struct("event_time", column)))[
            column
        ].alias(column)

    valid_events = events.filter(
        has("session_id", "product_id", "event_time")
        & is_event_type(CART, REMOVAL, PURCHASE)
    )
    abandoned = (
        valid_events.groupBy("session_id", "product_id")
        .agg(
            last_cart_value("user_id"),
            last_cart_value("price"),
            F.max(_event_time_if_type(CART)).alias("carted_at"),
            F.max(_event_time_if_type(REMOVAL, PURCHASE)).alias("cleared_at"),
        )
        .filter(F.coalesce(F.col("cleared_at") < F.col("carted_at"), has("carted_at")))
        .drop("cleared_at")
    )
    purchases = (
        valid_events.filter(is_event_type(PURCHASE) & has("user_id"))
        .select(*_USER_PRODUCT_KEYS, F.col("event_time").alias("purchased_at"))
        .distinct()
    )
    carts_and_purchases = stage(
        abandoned.unionByName(purchases, allowMissingColumns=True).withColumn(
            "time", F.coalesce("carted_at", "purchased_at")
        )
    )

    def find_next_purchase(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_running(df, next_purchase=min_after("purchased_at"))

    next_purchase = F.col("next_purchase")
    recovered_at = F.when(
        next_purchase <= shift_timestamp("carted_at", recovery_period), next_purchase
    )
    # Nulls sort last, which puts a purchase before a cart event with the same timestamp.
    return (
        apply_over_timelines(
            carts_and_purchases,
            _USER_PRODUCT_KEYS,
            ["time", "purchased_at"],
            find_next_purchase,
        )
        .filter(has("carted_at"))
        .withColumn("recovered_at", recovered_at)
        .select(
            "session_id", "product_id", "user_id", "carted_at", "price", "recovered_at"
        )
    )


def attribute_purchases(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Attribute each distinct purchase to the buyer's views of the product in the lookback window.

    Joining purchases to views would fan out for users with many of both. Instead, each purchase
    adds a marker at the start and end of its lookback window to the timeline of views. The running
    aggregates at those two markers give the metrics for the views between them.
    """

    def compute_attribution(df: DataFrame, timeline: Timeline) -> DataFrame:
        # Add the markers first so that all forward passes share one sort.
        views_and_markers = timeline.skip_keys_without(
            _build_views_and_markers(df, lookback), has("purchase")
        )
        running_stats = timeline.with_running(
            timeline.distinct(views_and_markers),
            seen=running_sum(F.when(has("view"), 1)),
            last_view=min_before("view"),
            next_view=min_after("view.event_time"),
        )
        return _aggregate_purchase_markers(running_stats)

    is_attributable_view = is_event_type(VIEW) & has(*_USER_PRODUCT_KEYS)
    valid_events = events.filter(
        has("event_time") & (is_event_type(PURCHASE) | is_attributable_view)
    )
    purchase = F.struct("event_id", "event_time", FINGERPRINT_COLUMN)
    actions = select_with_fingerprint(valid_events, "*").select(
        *_USER_PRODUCT_KEYS,
        "event_time",
        "event_type",
        F.when(is_event_type(VIEW), _VIEWS).otherwise(_CLOSES).alias("kind"),
        F.when(is_event_type(VIEW), F.col("session_id")).alias("session_id"),
        F.when(is_event_type(PURCHASE), purchase).alias("purchase"),
        FINGERPRINT_COLUMN,
    )
    return apply_over_timelines(
        actions, _USER_PRODUCT_KEYS, ["event_time", "kind"], compute_attribution
    )


def _build_views_and_markers(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit a ``view`` row per view and a ``purchase`` row at both ends of each lookback window."""
    event_position = F.struct("event_time", "kind")
    lookback_start = F.struct(shift_timestamp("event_time", -lookback), F.lit(_OPENS))
    positions = F.when(is_event_type(VIEW), F.array(event_position)).otherwise(
        F.array(
            event_position,
            lookback_start.cast("struct<event_time: timestamp, kind: int>"),
        )
    )
    # The minimum is the latest view, with ties broken by the smallest session id (nulls last).
    recency_key = F.struct(
        -F.unix_micros("event_time"), F.isnull("session_id"), "session_id", "event_time"
    )
    view = F.when(is_event_type(VIEW), recency_key).alias("view")
    exploded = events.select(
        *_USER_PRODUCT_KEYS, view, "purchase", FINGERPRINT_COLUMN, F.inline(positions)
    )
    # Add kind to the fingerprint so that deduplication keeps both markers of a purchase.
    return exploded.withColumn(
        FINGERPRINT_COLUMN, F.struct(f"{FINGERPRINT_COLUMN}.*", "kind")
    )


def _aggregate_purchase_markers(running_stats: DataFrame) -> DataFrame:
    def marker_value(kind: int, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    view_count = F.zeroifnull(marker_value(_CLOSES, "seen")) - F.zeroifnull(
        marker_value(_OPENS, "seen")
    )
    aggregations = {
        "views": view_count,
        "first_view_at": F.when(view_count > 0, marker_value(_OPENS, "next_view")),
        "last_view_at": F.when(
            view_count > 0, marker_value(_CLOSES, "last_view.event_time")
        ),
        "last_view_session": F.when(
            view_count > 0, marker_value(_CLOSES, "last_view.session_id")
        ),
    }
    purchased_at = F.col("purchase.event_time").alias("purchased_at")
    return (
        running_stats.filter(has("purchase"))
        .groupBy(*_USER_PRODUCT_KEYS, "purchase")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select("purchase.event_id", *_USER_PRODUCT_KEYS, purchased_at, *aggregations)
    )


def aggregate_daily_sales(events: DataFrame) -> DataFrame:
    """Aggregate traffic, buyers and revenue by UTC date and category, ignoring exact duplicates."""
    trailing_week = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    actions = drop_exact_duplicates(
        events.filter(has("event_time")),
        utc_date("event_time").alias("event_date"),
        F.when(is_event_type(PURCHASE), F.col("user_id")).alias("buyer"),
        "category",
        "event_type",
        "price",
    )
    return (
        actions.groupBy("event_date", "category")
        .agg(
            F.count("*").alias("events"),
            count_event_type(VIEW).alias("views"),
            count_event_type(CART).alias("carts"),
            count_event_type(PURCHASE).alias("purchases"),
            F.count_distinct("buyer").alias("buyers"),
            revenue().alias("revenue"),
        )
        .withColumn("revenue_7d", F.sum("revenue").over(trailing_week))
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view, cart and purchase funnel of bronze sessions per day and category."""
    return build_conversion_funnel(dataset.bronze(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products left in a session's cart and whether the user bought them within a week."""
    return find_abandoned_carts(dataset.bronze(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each purchase with its buyer's first and last product view in the preceding week."""
    return attribute_purchases(dataset.bronze(spark, data_dir))


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily gold table of traffic, buyers and revenue per category, and return it."""
    sales = aggregate_daily_sales(dataset.bronze(spark, data_dir))
    return replace_table(sales, new_workspace(spark, "daily-sales"))
