"""Product recommendations from an item-to-item model blended with overall popularity."""

import logging
import math
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions import offers
from shoptrail.functions.events import has, is_event_type
from shoptrail.functions.time import WEEK
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.analytics.journeys import adjacent_products
from shoptrail.plans.models.holdout import EvaluationResult, compute_cutoff_time
from shoptrail.schemas import VIEW
from shoptrail.sources import dataset
from shoptrail.sources.tables import replace_table
from shoptrail.sources.workspace import ScratchSpace, new_workspace

log = logging.getLogger(__name__)

# Affinity is the share of a product's transitions that go to a neighbour. A pseudocount shrinks it
# for rarely seen products, and an absolute discount shrinks it for edges seen only once.
PRIOR_TRANSITIONS = 5
DISCOUNT = 0.75
AFFINITY_WEIGHT = 0.1
# Approximate size of the model block that a task holds in memory.
BLOCK_BYTES = 64 << 20
# Approximate number of user-product interactions processed per task.
BUCKET_ROWS = 1_000_000

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def compute_product_affinities(history: DataFrame) -> DataFrame:
    """Compute each product's affinity to the products viewed directly before or after it."""
    transitions = adjacent_products(history.filter(is_event_type(VIEW)))
    totals = transitions.groupBy("product_id").agg(F.sum("moves").alias("all_moves"))
    affinity = (F.col("moves") - DISCOUNT) / (F.col("all_moves") + PRIOR_TRANSITIONS)
    return lookup_join(transitions, totals, ["product_id"]).select(
        "product_id", "neighbour", affinity.alias("affinity")
    )


def score_candidates(
    interactions: DataFrame, affinities: DataFrame, top_n: int, scratch: ScratchSpace
) -> DataFrame:
    """Return unseen products that could rank in each user's top N by ``score`` or ``popularity``.

    ``interactions`` has one row per user and product, with ``met`` false if the pair occurs only
    after the cutoff. Such pairs are flagged as ``met_later`` and do not affect the scores.

    A product's score is its popularity plus its weighted affinities to all products the user has
    seen. Joining interactions to edges could produce a row for every user-product pair. Instead,
    each task holds one block of products, sized by bytes, streams one bucket of users through it
    and emits their top candidates.
    """
    seen = interactions.filter("met").select(*_USER_PRODUCT_KEYS)
    share = F.count("*") / seen.select(F.count("*")).scalar()
    popularity = seen.groupBy("product_id").agg(share.alias("weight"))
    edges = affinities.select(
        F.col("product_id").alias("after"),
        F.col("neighbour").alias("product_id"),
        (AFFINITY_WEIGHT * F.col("affinity")).alias("weight"),
    )
    model = scratch.stage(edges.unionByName(popularity, allowMissingColumns=True))
    model_bytes = model.agg(F.sum(2 * F.octet_length("product_id") + 16)).first()[0]
    num_blocks = math.ceil((model_bytes or 1) / BLOCK_BYTES)

    # Each user has at most one row per product, regardless of their event count.
    # Tasks have similar run times, so size the task count to fill whole waves across the cores.
    num_cores = interactions.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(num_blocks * seen.count() / BUCKET_ROWS / num_cores)
    num_buckets = max(1, num_waves * num_cores // num_blocks)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("long")))

    block = F.pmod(F.xxhash64("product_id"), num_blocks).alias("block")
    bucket = F.pmod(F.xxhash64("user_id"), num_buckets).alias("bucket")
    catalogue = model.filter(~has("after")).select(
        block, "product_id", F.col("weight").alias("popularity")
    )
    packed_edges = _pack_links(model.filter(has("after")), catalogue)
    candidates = (
        seen.select("*", explode_range(num_blocks).alias("block"), bucket)
        .unionByName(
            catalogue.withColumn("bucket", explode_range(num_buckets)),
            allowMissingColumns=True,
        )
        # Long runs of null arrays are much slower to convert to Arrow than empty arrays.
        .withColumns({"targets": F.array(), "weights": F.array()})
        .unionByName(
            packed_edges.withColumn("bucket", explode_range(num_buckets)),
            allowMissingColumns=True,
        )
        .repartitionById(
            num_blocks * num_buckets,
            (F.col("block") * num_buckets + F.col("bucket")).cast("int"),
        )
        .drop("block", "bucket")
        .sortWithinPartitions(F.asc_nulls_first("user_id"), "product_id")
        .mapInArrow(partial(offers.best_unmet, top_n), offers.OUTPUT_SCHEMA)
    )
    seen_later = interactions.filter(~F.col("met")).select(
        *_USER_PRODUCT_KEYS, F.lit(True).alias("met_later")
    )
    return candidates.join(seen_later, _USER_PRODUCT_KEYS, "left").fillna(
        {"met_later": False}
    )


def recommend(
    events: DataFrame, table_path: str, top_n: int = 10, held_out: timedelta = WEEK
) -> EvaluationResult:
    """Train on events before the held-out period and write each user's top N unseen products.

    Reports the number of users who later interact with a recommended product, for both the model
    and a popularity-only baseline.
    """
    valid_events = events.filter(has(*_USER_PRODUCT_KEYS, "event_time"))
    is_history = F.col("event_time") <= compute_cutoff_time(valid_events, held_out)

    def rank_by(score_col: str) -> Column:
        user_window = Window.partitionBy("user_id").orderBy(
            F.desc(score_col), "product_id"
        )
        return F.row_number().over(user_window)

    def count_users_with_hits(rank_col: str) -> Column:
        return F.count_distinct(F.when(F.col(rank_col) <= top_n, F.col("user_id")))

    is_recommended = F.col("place") <= top_n
    is_hit = F.col("met_later")
    with ScratchSpace() as scratch:
        interactions = scratch.stage(
            valid_events.groupBy(*_USER_PRODUCT_KEYS).agg(
                F.bool_or(is_history).alias("met")
            )
        )
        ranked = scratch.stage(
            score_candidates(
                interactions,
                compute_product_affinities(valid_events.filter(is_history)),
                top_n,
                scratch,
            )
            .withColumns(
                {"place": rank_by("score"), "popular_place": rank_by("popularity")}
            )
            .filter(is_recommended | is_hit)
        )
        metrics = ranked.filter(is_hit).agg(
            count_users_with_hits("place").alias("hits"),
            count_users_with_hits("popular_place").alias("popularity_hits"),
        )
        recommendations = ranked.filter(is_recommended).select(
            "user_id", "place", "product_id", "score"
        )
        return EvaluationResult(
            replace_table(recommendations, table_path), metrics.first().asDict()
        )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's top ten unseen products as of one week before bronze ends."""
    result = recommend(
        dataset.bronze(spark, data_dir), new_workspace(spark, "recommendations")
    )
    log.info("recommendations in the held-out week: %s", result.quality)
    return result.predictions


def _pack_links(edges: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Pack edges into one adjacency list per source product and target block.

    Targets are stored as block-local indices rather than product ids, so each edge takes 12 bytes.
    """
    target_index = (
        F.row_number().over(Window.partitionBy("block").orderBy("product_id")) - 1
    )
    indexed_products = catalogue.select(
        "block", "product_id", target_index.alias("target")
    )
    return (
        lookup_join(edges, indexed_products, ["product_id"])
        .groupBy("block", F.col("after").alias("product_id"))
        .agg(F.collect_list(F.struct("target", "weight")).alias("links"))
        .withColumns(
            {"targets": F.col("links.target"), "weights": F.col("links.weight")}
        )
        .drop("links")
    )
