"""Approximate analytics using fixed-size sketches: one pass over the events, minimal shuffle."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has, has_finite_price
from shoptrail.functions.sketches import (
    SKETCH_LOG_SIZE,
    distinct_sketch,
    merge_shard,
    hash_for_sketch,
)
from shoptrail.functions.time import start_of_week, utc_date
from shoptrail.schemas import CATEGORIES
from shoptrail.sources import dataset
from shoptrail.sources.tables import replace_table
from shoptrail.sources.workspace import new_workspace

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# With this many counters, the error in a value's count is below 0.03% of the total row count.
TRACKED_VALUES = 10_000
ID_FIELDS = ("user_id", "session_id", "product_id")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HLL sketch of users per UTC date and category."""
    return (
        events.filter(has("user_id", "event_time"))
        .groupBy(utc_date("event_time").alias("day"), "category")
        .agg(F.count("*").alias("events"), distinct_sketch("user_id").alias("sketch"))
    )


def users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly and total distinct user estimates per category."""
    period_starts = {
        "day": F.col("day"),
        "week": start_of_week("day"),
        "total": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
    )


def price_distribution(events: DataFrame) -> DataFrame:
    """Compute the range and approximate quantiles of finite prices per category and event type."""
    keys = ("category", "event_type")
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(PRICE_QUANTILES.values()))
    )
    return (
        events.filter(has_finite_price())
        .groupBy(*keys, merge_shard())
        .agg(
            F.count("*").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.kll_sketch_agg_double("price", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("prices").alias("prices"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find user, session and product ids estimated at ``min_share`` or more of their column."""
    top_k = 2 * math.ceil(1 / min_share)
    num_counters = max(TRACKED_VALUES, top_k)
    sketch = F.expr(f"approx_top_k_accumulate(field_value, {num_counters})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters})")
    top_values = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        events.unpivot([], list(ID_FIELDS), "field_name", "field_value")
        .filter(has("field_value"))
        .groupBy("field_name", merge_shard())
        .agg(sketch.alias("sketch"), F.count("*").alias("field_rows"))
        .groupBy("field_name")
        .agg(merged_sketch.alias("sketch"), F.sum("field_rows").alias("field_rows"))
        .select(
            "field_name",
            F.inline(top_values).alias("field_value", "events"),
            "field_rows",
        )
        .filter(F.col("events") >= F.col("field_rows") * min_share)
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of known categories."""

    def merge_category_sketches(category: str) -> Column:
        category_sketch = F.when(F.col("category") == category, F.col("sketch"))
        return F.theta_union_agg(category_sketch, SKETCH_LOG_SIZE).alias(category)

    def estimate_overlap(category_a: str, category_b: str) -> Column:
        union_size = F.theta_sketch_estimate(
            F.theta_union(category_a, category_b, SKETCH_LOG_SIZE)
        )
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(category_a, category_b)
        )
        return F.struct(
            F.lit(category_a).alias("category_a"),
            F.lit(category_b).alias("category_b"),
            union_size.alias("either_users"),
            F.least(intersection_size, union_size).alias("both_users"),
        )

    overlaps = (estimate_overlap(*pair) for pair in combinations(sorted(CATEGORIES), 2))
    return (
        events.filter(has("user_id") & F.col("category").isin(*CATEGORIES))
        .groupBy("category", merge_shard())
        .agg(
            F.theta_sketch_agg(hash_for_sketch("user_id"), SKETCH_LOG_SIZE).alias(
                "sketch"
            )
        )
        .agg(*map(merge_category_sketches, CATEGORIES))
        .select(F.inline(F.array(*overlaps)))
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches per category from bronze, then roll them up to every period."""
    sketches = daily_user_sketches(dataset.bronze(spark, data_dir))
    return users_by_period(
        replace_table(sketches, new_workspace(spark, "user-sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price distribution from bronze, since silver stores only the mean."""
    return price_distribution(dataset.bronze(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ids in bronze with at least a 0.5% share of their column, and none far below it."""
    return heavy_hitters(dataset.bronze(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories in bronze."""
    return audience_overlap(dataset.bronze(spark, data_dir))
