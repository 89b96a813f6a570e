"""Product scores from clickstream transitions, modelled as a random walk between products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has, is_event_type
from shoptrail.operators.fixed_point import solve_fixed_point
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.repeats import select_with_fingerprint
from shoptrail.operators.timeline import Timeline, apply_over_timelines
from shoptrail.schemas import PURCHASE, VIEW
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

_STEP_ORDER = ("event_time", "buys", "event_id", "product_id")


def view_moves(events: DataFrame) -> DataFrame:
    """Count transitions from each product view to the session's next view or purchase.

    ``next_product`` is set if another view follows, and ``bought`` is true if a purchase does;
    otherwise the session ended. Exact duplicates are counted once. The result is staged.
    """

    def add_adjacent_events(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_neighbours(timeline.distinct(df), "product_id", "buys")

    eligible_events = events.filter(
        has("session_id", "product_id", "event_time") & is_event_type(VIEW, PURCHASE)
    )
    steps = select_with_fingerprint(
        eligible_events.withColumn("buys", is_event_type(PURCHASE)),
        "session_id",
        *_STEP_ORDER
    )
    return stage(
        apply_over_timelines(steps, ["session_id"], _STEP_ORDER, add_adjacent_events)
        .filter(~F.col("buys"))
        .groupBy(
            "product_id",
            F.when(~F.col("next.buys"), F.col("next.product_id")).alias("next_product"),
            F.coalesce("next.buys", F.lit(False)).alias("bought"),
        )
        .agg(F.count("*").alias("moves"))
    )


def count_product_transitions(events: DataFrame) -> DataFrame:
    """Count direct transitions (``moves``) from each product to a different ``next_product``.

    Events not followed by a different product get a null ``next_product`` and a count of 0, so
    every product has a row. Duplicates sort next to each other and so add no transitions.
    """

    def add_adjacent_events(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_neighbours(timeline.skip_copies(df), "product_id")

    order = ("event_time", "event_id", "product_id")
    steps = events.filter(has("session_id", "product_id", "event_time"))
    return (
        apply_over_timelines(
            steps.select("session_id", *order),
            ["session_id"],
            order,
            add_adjacent_events,
        )
        .withColumn("next_product", F.nullif("next.product_id", "product_id"))
        .groupBy("product_id", "next_product")
        .agg(F.count("next_product").alias("moves"))
    )


def adjacent_products(events: DataFrame) -> DataFrame:
    """Count direct transitions in either direction between each product and each ``neighbour``."""
    bidirectional_edges = F.array(
        F.struct("product_id", F.col("next_product").alias("neighbour")),
        F.struct(
            F.col("next_product").alias("product_id"),
            F.col("product_id").alias("neighbour"),
        ),
    )
    return (
        count_product_transitions(events)
        .filter(has("next_product"))
        .select(F.inline(bidirectional_edges), "moves")
        .groupBy("product_id", "neighbour")
        .agg(F.sum("moves").alias("moves"))
    )


def rank_products(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over transitions between viewed products, weighted by transition count.

    Teleportation, including from dangling nodes, is uniform across products. The scores are
    therefore proportional to the fixed point in which every product has a base value of 1.
    """
    transitions = stage(count_product_transitions(events.filter(is_event_type(VIEW))))
    products = stage(
        transitions.groupBy("product_id").agg(F.sum("moves").alias("out_weight"))
    )
    edges = lookup_join(
        transitions.filter(has("next_product")), products, ["product_id"]
    ).select(
        F.col("product_id").alias("source"),
        F.col("next_product").alias("target"),
        (damping * F.col("moves") / F.col("out_weight")).alias("weight"),
    )
    nodes = products.select(F.col("product_id").alias("node"), F.lit(1.0).alias("base"))
    raw_scores = solve_fixed_point(edges, nodes).withColumnRenamed("node", "product_id")
    score = F.col("value") / raw_scores.select(F.sum("value")).scalar()
    return products.join(raw_scores, "product_id").select(
        *products.columns, score.alias("score")
    )


def conversion_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a random walk from each viewed product ends in a purchase.

    This is the direct purchase probability plus the transition-weighted conversion probabilities
    of the products viewed next.
    """
    transitions = view_moves(events)
    products = stage(
        transitions.groupBy("product_id").agg(
            F.sum("moves").alias("views"),
            F.sum(F.when(F.col("bought"), F.col("moves")).otherwise(0)).alias(
                "direct_purchases"
            ),
        )
    )
    edges = lookup_join(
        transitions.filter(has("next_product")), products, ["product_id"]
    ).select(
        F.col("next_product").alias("source"),
        F.col("product_id").alias("target"),
        (F.col("moves") / F.col("views")).alias("weight"),
    )
    direct_probability = F.col("direct_purchases") / F.col("views")
    nodes = products.select(
        F.col("product_id").alias("node"), direct_probability.alias("base")
    )
    probabilities = solve_fixed_point(edges, nodes).select(
        F.col("node").alias("product_id"),
        F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)).alias("conversion_chance"),
    )
    return products.join(probabilities, "product_id")


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the view-to-view transition graph."""
    return rank_products(dataset.bronze(spark, data_dir))


def product_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a browsing path from each product ends in a purchase."""
    return conversion_probabilities(dataset.bronze(spark, data_dir))
