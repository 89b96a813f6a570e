"""Windowed aggregations of live traffic that complement the basic counts in silver."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from shoptrail.functions.events import count_event_type, has, is_event_type
from shoptrail.functions.messages import decode_events
from shoptrail.functions.sketches import distinct_sketch
from shoptrail.functions.time import (
    HOUR,
    MINUTE,
    to_interval_string,
    micros_between,
    period_start,
)
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.operators.repeats import FINGERPRINT_COLUMN, select_with_fingerprint
from shoptrail.operators.windows import (
    SILVER_INPUT_FIELDS,
    DEFAULT_WINDOWING,
    Windowing,
    aggregate_category_windows,
    flatten_windows,
    to_watermark_time,
)
from shoptrail.schemas import PURCHASE, VIEW, nullable_struct
from shoptrail.sources import dataset
from shoptrail.sources.batch_sinks import BatchSink
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.workspace import ScratchSpace, new_workspace
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.state import get_small_state_settings

TRENDING_TOP_N = 5
TRENDING_SCHEMA = nullable_struct(
    window_start=TimestampType(),
    window_end=TimestampType(),
    place=IntegerType(),
    product_id=StringType(),
    views=LongType(),
)

_SORTED_BUCKET_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def aggregate_deduplicated_windows(
    events: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Aggregate a stream into category windows, deduplicating events on all fields.

    Deduplication uses an aggregation rather than dropDuplicates. This combines duplicates from a
    retry storm before the shuffle, and keeps an event's fingerprint in state for exactly as long
    as its window is open.
    """
    fingerprinted = select_with_fingerprint(events, *SILVER_INPUT_FIELDS)
    distinct_events = windowing.group(
        fingerprinted, "category", "price", FINGERPRINT_COLUMN
    ).count()
    return (
        distinct_events.groupBy("window", "window_start", "category")
        .agg(F.count("count").alias("event_count"), F.avg("price").alias("avg_price"))
        .select(
            "window_start",
            windowing.end("window_start").alias("window_end"),
            "category",
            "event_count",
            "avg_price",
        )
    )


def aggregate_time_clamped_windows(
    records: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Aggregate silver windows with each event time capped at its message time.

    Without the cap, a single device with a fast clock advances the global watermark, and all
    on-time events are dropped until real time catches up.
    """
    events = decode_events(records, SILVER_INPUT_FIELDS, keep=("msg_time",))
    timestamped = events.filter(has("event_time"))
    clamped = timestamped.withColumn("event_time", F.least("event_time", "msg_time"))
    return aggregate_category_windows(clamped, windowing)


def aggregate_visitor_windows(
    events: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Estimate distinct users and sessions per category window using fixed-size HLL sketches."""
    return (
        windowing.group(events, "category")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias("users"),
            F.hll_sketch_estimate(distinct_sketch("session_id")).alias("sessions"),
        )
        .drop("window")
    )


def classify_known_users(history: DataFrame) -> DataFrame:
    """Classify each user in ``history`` as 'buyer' if they made a purchase, otherwise 'browser'."""
    segment = F.when(count_event_type(PURCHASE) > 0, "buyer").otherwise("browser")
    return (
        history.filter(has("user_id")).groupBy("user_id").agg(segment.alias("segment"))
    )


def aggregate_segment_windows(
    events: DataFrame, segments: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Aggregate traffic per window and user segment. Unmatched users are 'new', null IDs 'unknown'.

    Stateful streams get no AQE skew handling, so events are pre-aggregated per user and window.
    Even a hot key then contributes only one row per window to the join.
    """
    user_counts = windowing.group(events, "user_id").agg(
        F.count("*").alias("event_count"), count_event_type(PURCHASE).alias("purchases")
    )
    segment = F.coalesce("segment", F.when(has("user_id"), "new").otherwise("unknown"))
    return (
        user_counts.join(segments, "user_id", "left")
        .groupBy("window", "window_start", segment.alias("segment"))
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("window")
    )


def count_sliding_product_views(
    events: DataFrame,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = 15 * MINUTE,
    delay: timedelta = DEFAULT_WINDOWING.delay,
) -> DataFrame:
    """Count views per product and sliding window, emitting each window when it closes."""
    watermark_time = to_watermark_time("event_time")
    # Offset from event-time windows to watermark-time windows. Nonzero only for views before 1970.
    offset_micros = micros_between(
        period_start("event_time", slide_duration),
        period_start("clock", slide_duration),
    )
    counts = (
        events.filter(is_event_type(VIEW) & has("product_id", "event_time"))
        .withColumn("clock", watermark_time)
        .withWatermark("clock", to_interval_string(delay))
        .groupBy(
            F.window(
                "clock",
                to_interval_string(window_duration),
                to_interval_string(slide_duration),
            ),
            offset_micros.alias("setback"),
            "product_id",
        )
        .agg(F.count("*").alias("views"))
    )
    start, end = (
        F.timestamp_micros(F.unix_micros(f"window.{bound}") - F.col("setback"))
        for bound in ("start", "end")
    )
    return counts.select(
        start.alias("window_start"), end.alias("window_end"), "product_id", "views"
    )


def rank_closed_windows(closed_windows: DataFrame, _batch_id: int) -> DataFrame:
    """Return the most viewed products per window. All rows of a window arrive in the same batch."""
    window_columns = ["window_start", "window_end"]
    totals = closed_windows.groupBy(*window_columns, "product_id").agg(
        F.sum("views").alias("views")
    )
    ranking = top_n_per_key(
        totals, window_columns, [F.desc("views"), "product_id"], TRENDING_TOP_N
    )
    return ranking.select(*TRENDING_SCHEMA.names)


def deduplicated_window_feed(records: DataFrame, root: str) -> Feed:
    """Build a feed of closed category windows with redelivered messages deduplicated."""
    return Feed(
        aggregate_deduplicated_windows(decode_events(records)), AppendSink.under(root)
    )


def guarded_window_feed(records: DataFrame, root: str) -> Feed:
    """Build a silver feed whose watermark cannot be advanced by device clock skew."""
    settings = get_small_state_settings(records.sparkSession)
    return Feed(
        aggregate_time_clamped_windows(records),
        AppendSink.under(root),
        settings=settings,
    )


def visitor_feed(records: DataFrame, root: str) -> Feed:
    """Build a feed of closed category windows with approximate user and session counts."""
    events = decode_events(records, ("event_time", "category", "user_id", "session_id"))
    return Feed(aggregate_visitor_windows(events), AppendSink.under(root))


def build_segment_feed(records: DataFrame, root: str, history: DataFrame) -> Feed:
    """Build a feed of closed windows per user segment, using a build-time snapshot of ``history``.

    The segment lookup table is bucketed and sorted, so no batch has to shuffle or sort it, and a
    batch that closes no windows reads very little of it.
    """
    events = decode_events(records, ("event_time", "event_type", "user_id"))
    segments = ScratchSpace().stage_by(classify_known_users(history), "user_id")
    return Feed(
        aggregate_segment_windows(events, segments),
        AppendSink.under(root),
        settings=_SORTED_BUCKET_SETTINGS,
    )


def trending_feed(records: DataFrame, root: str) -> Feed:
    """Build a feed of the five most viewed products per one-hour window, sliding every 15 minutes."""
    events = decode_events(records, ("event_time", "event_type", "product_id"))
    sink = BatchSink.under(root, finish=rank_closed_windows)
    return Feed(count_sliding_product_views(events), sink, TRENDING_SCHEMA)


def stream_dedup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's closed category windows with redelivered messages deduplicated."""
    records = dataset.topic(data_dir).stream(spark)
    return deduplicated_window_feed(
        records, new_workspace(spark, "deduplicated-windows")
    ).run()


def silver_guarded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's closed category windows with event times capped at message time."""
    records = dataset.topic(data_dir).stream(spark)
    return flatten_windows(
        guarded_window_feed(records, new_workspace(spark, "guarded")).run()
    )


def stream_approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's closed category windows with approximate user and session counts."""
    records = dataset.topic(data_dir).stream(spark)
    return visitor_feed(records, new_workspace(spark, "visitor-windows")).run()


def stream_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's closed windows per user segment, with segments derived from bronze."""
    records = dataset.topic(data_dir).stream(spark)
    history = dataset.bronze(spark, data_dir)
    return build_segment_feed(
        records, new_workspace(spark, "segment-windows"), history
    ).run()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's five most viewed products per one-hour window, sliding every 15 minutes."""
    records = dataset.topic(data_dir).stream(spark)
    return trending_feed(records, new_workspace(spark, "trending")).run()
