"""Running totals upserted into keyed tables: gold, user profiles and defect counts.

Each is a streaming aggregation without a watermark, so late data is never dropped. State is stored
in the checkpoint and each batch upserts complete rows rather than increments, so replaying a batch
is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import count_event_type, has, latest_value, revenue
from shoptrail.functions.messages import decode_events
from shoptrail.operators.windows import DEFAULT_WINDOWING, Windowing
from shoptrail.schemas import EVENT_FIELDS, PURCHASE
from shoptrail.sources import dataset
from shoptrail.sources.batch_sinks import UpsertSink
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.replay import Replay, assign_shuffled_deliveries
from shoptrail.streaming.state import get_small_state_settings


def aggregate_running_gold(silver: DataFrame) -> DataFrame:
    """Compute total events, silver row count and latest window end per category."""
    return silver.groupBy("category").agg(
        F.sum("event_count").alias("total_events"),
        F.count("*").alias("silver_rows"),
        F.max("time_window.end_time").alias("latest_window_end"),
    )


def build_user_profiles(records: DataFrame) -> DataFrame:
    """Compute each user's first and last event times, activity counts, revenue and last category."""
    events = decode_events(
        records, ("event_time", "event_type", "user_id", "category", "price")
    )
    return (
        events.filter(has("user_id", "event_time"))
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("events"),
            count_event_type(PURCHASE).alias("purchases"),
            revenue().alias("revenue"),
            latest_value("category").alias("last_category"),
        )
    )


def count_defects(
    records: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Count records that silver drops or that will fail quality gates, per message-time window."""
    has_event_time = has("event_time")
    all_null = ~F.array_contains(F.array(*map(has, EVENT_FIELDS)), True)
    return (
        decode_events(records, keep=("msg_time",))
        .groupBy(windowing.start("msg_time").alias("window_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(all_null).alias("all_null"),
            F.count_if(~has_event_time).alias("undated"),
            F.count_if(has_event_time & ~has("category")).alias("no_category"),
            F.count_if(has_event_time & ~has("price")).alias("no_price"),
        )
        .withColumn(
            "defect_share", (F.col("undated") + F.col("no_category")) / F.col("records")
        )
    )


def gold_feed(silver: DataFrame, root: str) -> Feed:
    """Gold, kept current from a stream of silver rows instead of summed anew every hour."""
    sink = UpsertSink.under(root, keys=["category"])
    return Feed(
        aggregate_running_gold(silver),
        sink,
        settings=get_small_state_settings(silver.sparkSession),
    )


def profile_feed(records: DataFrame, root: str) -> Feed:
    """Build a feed that upserts one profile per user."""
    return Feed(build_user_profiles(records), UpsertSink.under(root, keys=["user_id"]))


def defect_feed(records: DataFrame, root: str) -> Feed:
    """Build a feed that upserts defect counts per five-minute message-time window."""
    sink = UpsertSink.under(root, keys=["window_start"])
    return Feed(
        count_defects(records),
        sink,
        settings=get_small_state_settings(records.sparkSession),
    )


def _replay_with_restarts(
    archive: DataFrame,
    key_columns: Sequence[str],
    build_feed: Callable[[DataFrame, str], Feed],
) -> DataFrame:
    """Replay an archive out of order, restarting the feed for each delivery, and return its table."""
    root = new_workspace(archive.sparkSession, "totals")
    replay = Replay(archive, assign_shuffled_deliveries(*key_columns), root)
    feed = build_feed(replay.stream(), root)
    for _ in replay.deliveries():
        feed.start().awaitTermination()
    return feed.read()


def gold_incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert gold from silver across restarts and return the final table."""
    silver = dataset.silver(spark, data_dir)
    return _replay_with_restarts(silver, ("time_window", "category"), gold_feed)


def stream_user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert user profiles from the topic across restarts and return the final table."""
    records = dataset.topic(data_dir).read(spark)
    return _replay_with_restarts(records, ("msg_partition", "msg_offset"), profile_feed)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic backlog and return defect counts per five-minute window."""
    return defect_feed(
        dataset.topic(data_dir).stream(spark), new_workspace(spark, "defects")
    ).run()
