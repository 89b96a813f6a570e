"""K-means user segmentation by browsing, cart and purchase activity."""

from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import count_event_type, has
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.operators.repeats import drop_exact_duplicates
from shoptrail.schemas import CART, PURCHASE, VIEW
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

ACTIVITY_FEATURES = ("sessions", "views", "carts", "purchases")
# K-means converges to a local optimum, so keep the best of several initialisations.
KMEANS_RUNS = 2
_MAX_SEED_ATTEMPTS = 20


def user_activity(events: DataFrame) -> DataFrame:
    """Count each user's sessions, views, carts and purchases after dropping exact duplicates."""
    return (
        drop_exact_duplicates(
            events.filter(has("user_id")), "user_id", "event_type", "session_id"
        )
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            count_event_type(VIEW).alias("views"),
            count_event_type(CART).alias("carts"),
            count_event_type(PURCHASE).alias("purchases"),
        )
    )


def segment_users(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster users by log-transformed activity counts into segments numbered from 0.

    Most users share a few low counts, so k-means runs on the distinct points, weighted by user
    count. This has the same optimum as clustering individual users, on much less data.
    """
    users = stage(user_activity(events))
    points = stage(users.groupBy(*ACTIVITY_FEATURES).agg(F.count("*").alias("users")))
    if points.count() <= num_segments:
        point_segments = top_n_per_key(
            points, [], ACTIVITY_FEATURES, num_segments
        ).select(*ACTIVITY_FEATURES, (F.col("place") - 1).alias("segment"))
        return lookup_join(users, point_segments, ACTIVITY_FEATURES)

    feature_vector = array_to_vector(F.array(*map(F.log1p, ACTIVITY_FEATURES)))
    model = _fit_best_kmeans(
        points.withColumn("features", feature_vector), num_segments
    )
    return model.transform(users.withColumn("features", feature_vector)).drop(
        "features"
    )


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost model among the first ``KMEANS_RUNS`` fits with no empty cluster."""
    kmeans = KMeans(
        k=num_segments, weightCol="users", predictionCol="segment", tol=0.02, maxIter=50
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(_MAX_SEED_ATTEMPTS))
    valid_models = (model for model in models if min(model.summary.clusterSizes) > 0)
    return min(
        islice(valid_models, KMEANS_RUNS), key=lambda model: model.summary.trainingCost
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user in bronze to one of five segments, along with their activity counts."""
    return segment_users(dataset.bronze(spark, data_dir))
