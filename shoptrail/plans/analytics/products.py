"""Product analytics: price history, best sellers, co-viewed products and market basket analysis."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    count_event_type,
    has,
    has_positive_price,
    is_event_type,
    revenue,
)
from shoptrail.functions.time import start_of_week, utc_date
from shoptrail.operators.cooccurrence import find_nearest_items
from shoptrail.operators.itemsets import find_frequent_itemsets
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.operators.repeats import drop_exact_duplicates
from shoptrail.operators.timeline import Timeline, apply_over_timelines, running_sum
from shoptrail.schemas import CART, PURCHASE, VIEW
from shoptrail.sources import dataset
from shoptrail.sources.tables import replace_table
from shoptrail.sources.workspace import new_workspace, stage


def build_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product. The current version has a null ``valid_to``.

    If several events for a product share a timestamp, the maximum price is used.
    """

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        observations = df.groupBy("product_id", "event_time").agg(
            F.max("price").alias("price")
        )
        price = F.col("price")
        with_change_flags = timeline.with_neighbours(
            observations, "event_time", "price"
        ).select(
            *observations.columns,
            (~price.eqNullSafe(F.col("previous.price")))
            .cast("int")
            .alias("starts_version"),
            F.when(price != F.col("next.price"), F.col("next.event_time")).alias(
                "replaced_at"
            ),
        )
        return (
            timeline.with_running(
                with_change_flags, version_no=running_sum("starts_version")
            )
            .groupBy("product_id", "version_no", "price")
            .agg(
                F.min("event_time").alias("valid_from"),
                F.max("replaced_at").alias("valid_to"),
                F.count("*").alias("observations"),
            )
        )

    priced_events = events.filter(
        has("product_id", "event_time") & has_positive_price()
    )
    return apply_over_timelines(
        priced_events, ["product_id"], ["event_time"], build_versions
    )


def weekly_best_sellers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by purchases per week and category, breaking ties by views."""
    keys = ["week_start", "category"]
    eligible_events = events.filter(
        has("event_time", "category", "product_id") & is_event_type(VIEW, PURCHASE)
    )
    week_start = start_of_week(utc_date("event_time")).alias("week_start")
    weekly_sales = (
        drop_exact_duplicates(
            eligible_events, week_start, "category", "product_id", "event_type", "price"
        )
        .groupBy(*keys, "product_id")
        .agg(
            count_event_type(PURCHASE).alias("purchases"),
            count_event_type(VIEW).alias("views"),
            revenue().alias("revenue"),
        )
        .filter(F.col("purchases") > 0)
    )
    ranking = top_n_per_key(
        weekly_sales, keys, [F.desc("purchases"), F.desc("views"), "product_id"], top_n
    )
    return ranking.select(*keys, "place", "product_id", "purchases", "views", "revenue")


def _session_products(events: DataFrame, *event_types: str) -> DataFrame:
    eligible_events = events.filter(
        has("session_id", "product_id") & is_event_type(*event_types)
    )
    return stage(
        eligible_events.select("session_id", "product_id")
        .distinct()
        .toDF("group", "item")
    )


def find_coviewed_products(
    events: DataFrame, top_n: int = 5, min_shared_sessions: int = 2
) -> DataFrame:
    """Find each product's ``top_n`` most similar products by overlap in viewing sessions."""
    return find_nearest_items(
        _session_products(events, VIEW), top_n, min_shared_sessions
    ).select(
        F.col("item").alias("product_id"),
        "place",
        F.col("other_item").alias("other_product_id"),
        F.col("shared").alias("shared_sessions"),
        "similarity",
    )


def find_bundle_candidates(
    events: DataFrame, min_baskets: int = 3, support_denominator: int = 10_000
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` baskets with support >= 1/``support_denominator``.

    A basket is the set of products added to the cart or purchased in a session.
    """
    basket_items = _session_products(events, CART, PURCHASE)
    basket_count = basket_items.select("group").distinct().count()
    min_support_count = max(min_baskets, math.ceil(basket_count / support_denominator))
    return find_frequent_itemsets(basket_items, min_support_count).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("groups").alias("baskets"),
        F.try_divide("groups", F.lit(basket_count)).alias("support"),
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price history from bronze events, write it to a table and return it."""
    history = build_price_history(dataset.bronze(spark, data_dir))
    return replace_table(history, new_workspace(spark, "price-history"))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and week."""
    return weekly_best_sellers(dataset.bronze(spark, data_dir))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-viewed products, ranked by session similarity."""
    return find_coviewed_products(dataset.bronze(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of products added to the cart or purchased together."""
    return find_bundle_candidates(dataset.bronze(spark, data_dir))
