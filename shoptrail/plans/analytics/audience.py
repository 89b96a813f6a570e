"""User analytics: active users, retention, RFM scores, time to purchase and identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import has, is_event_type
from shoptrail.functions.time import (
    DAY,
    floor_div,
    to_micros,
    micros_between,
    start_of_week,
    utc_date,
)
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.repeats import drop_exact_duplicates
from shoptrail.schemas import PURCHASE
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

ACTIVITY_WINDOW_DAYS = (1, 7, 28)
PRICE_CEILING = 1e9
_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, assigning users to cohorts by the week they were first seen."""
    user_weeks = (
        events.filter(has("user_id", "event_time"))
        .select("user_id", start_of_week(utc_date("event_time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in week 0, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user and new user counts for each date with events.

    On any date, only a user's latest active day counts. Each active day therefore defines an
    interval that lasts until the user's next one. Aggregating these intervals before exploding
    them into dates avoids both replicating each user 28 times and a distinct count.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = F.datediff(F.lead("day").over(user_window), "day")
    activity_intervals = (
        events.filter(has("user_id", "event_time"))
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(days_until_next, F.lit(max(ACTIVITY_WINDOW_DAYS))).alias("length"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "length")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
    )
    days_since_active = F.col("age")
    return (
        activity_intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add("day", days_since_active).alias("event_date"))
        .agg(
            *(
                F.sum(F.when(days_since_active < days, F.col("users"))).alias(
                    f"users_{days}d"
                )
                for days in ACTIVITY_WINDOW_DAYS
            ),
            F.sum(F.when(days_since_active == 0, F.col("newcomers"))).alias(
                "new_users"
            ),
        )
        .filter(has("new_users"))
    )


def score_buyers(events: DataFrame) -> DataFrame:
    """Assign each buyer recency, frequency and monetary (RFM) scores from 1 to 5 by quintile.

    A score is 1 plus the number of quintile boundaries the buyer's value exceeds, so twelve exact
    quantiles replace three global rankings. Exact duplicates are counted once.
    """
    price = F.col("price")
    cents = F.when(
        (price > 0) & (price < PRICE_CEILING), price.cast("decimal(12, 2)") * 100
    )
    purchases = events.filter(is_event_type(PURCHASE) & has("user_id", "event_time"))
    buyers = stage(
        drop_exact_duplicates(purchases, "user_id", "event_time", "price")
        .groupBy("user_id")
        .agg(
            F.unix_date(utc_date(F.max("event_time"))).alias("last_day"),
            F.count("*").alias("purchases"),
            F.zeroifnull(F.sum(cents.cast("long"))).alias("spend_cents"),
        )
    )
    measures = {"r_score": "last_day", "f_score": "purchases", "m_score": "spend_cents"}
    histogram = (
        buyers.unpivot([], list(measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    quintiles = {
        row.measure: [row[name] for name in _QUINTILES]
        for row in exact_quantiles(
            histogram, ["measure"], "value", _QUINTILES
        ).collect()
    }
    scores = (
        sum(
            (
                (F.col(measure) > bound).cast("int")
                for bound in quintiles.get(measure, ())
            ),
            F.lit(1),
        ).alias(score_name)
        for score_name, measure in measures.items()
    )
    recency_days = buyers.select(F.max("last_day")).scalar() - F.col("last_day")
    return buyers.select(
        "user_id",
        recency_days.alias("recency_days"),
        "purchases",
        "spend_cents",
        *scores,
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Label each user id with the minimum id and size of its component of session-linked ids.

    Each id gets an edge only to the minimum id in its session. This yields the same connected
    components as linking all pairs, with one edge per id even on a device shared by thousands.
    """
    identified_events = events.filter(F.col("user_id") != "")
    user_sessions = stage(identified_events.select("user_id", "session_id").distinct())
    shared_sessions = (
        user_sessions.filter(F.col("session_id") != "")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("other"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = lookup_join(user_sessions, shared_sessions, ["session_id"]).select(
        F.col("user_id").alias("node"), "other"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("component", "user_id").alias("identity_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def purchase_curves(events: DataFrame) -> DataFrame:
    """Estimate cumulative conversion by whole days since first seen, per first-touch category.

    Uses the Kaplan-Meier estimator: users with no purchase yet are right-censored at the end of
    the observation period, so recent users do not bias the time to first purchase.
    """
    first_event = F.min(F.struct("event_time", F.isnull("category"), "category"))
    users = stage(
        events.filter(has("user_id", "event_time"))
        .groupBy("user_id")
        .agg(
            first_event["event_time"].alias("first_seen"),
            first_event["category"].alias("first_category"),
            F.min(F.when(is_event_type(PURCHASE), F.col("event_time"))).alias(
                "bought_at"
            ),
            F.max("event_time").alias("last_seen"),
        )
        .drop("user_id")
    )
    end_time = F.coalesce("bought_at", users.select(F.max("last_seen")).scalar())
    window = Window.partitionBy("first_category")
    at_risk = F.sum(F.col("bought") + F.col("not_yet")).over(
        window.orderBy(F.desc("wait_days"))
    )
    survival = F.product(1 - F.col("bought") / F.col("at_risk")).over(
        window.orderBy("wait_days")
    )
    return (
        users.withColumn(
            "wait_days",
            floor_div(micros_between("first_seen", end_time), to_micros(DAY)),
        )
        .groupBy("first_category", F.col("wait_days").cast("int").alias("wait_days"))
        .agg(
            F.count("bought_at").alias("bought"),
            F.count_if(~has("bought_at")).alias("not_yet"),
        )
        .select(
            "first_category", "wait_days", at_risk.alias("at_risk"), "bought", "not_yet"
        )
        .withColumn("bought_share", 1 - survival)
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention from the bronze table."""
    return cohort_retention(dataset.bronze(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user and new user counts for every day in bronze."""
    return active_users(dataset.bronze(spark, data_dir))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM scores relative to all buyers in bronze."""
    return score_buyers(dataset.bronze(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to first purchase for users in bronze, by first-touch category."""
    return purchase_curves(dataset.bronze(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the device and account ids in bronze into identities using shared sessions."""
    return resolve_identities(dataset.bronze(spark, data_dir))
