"""Sessionize the live stream into visits using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import count_event_type, has
from shoptrail.functions.messages import decode_events
from shoptrail.functions.time import DAY, MINUTE, to_interval_string, shift_timestamp
from shoptrail.operators.windows import DEFAULT_WINDOWING
from shoptrail.schemas import PURCHASE
from shoptrail.sources import dataset
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.feed import Feed

# Merge sessions locally to shuffle a high-volume user's partial visits instead of all their events.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_TWO_THOUSAND_YEARS = 730_485 * DAY


def visit_feed(
    records: DataFrame,
    root: str,
    inactivity_gap: timedelta = 30 * MINUTE,
    delay: timedelta = DEFAULT_WINDOWING.delay,
) -> Feed:
    """Build a feed that appends each visit once the user is idle for longer than ``inactivity_gap``.

    Spark's watermark starts at the Unix epoch and would drop events from clocks reset to before
    1970. Visits depend only on the intervals between events, so the watermark column is shifted
    forward by exactly 2,000 years. Query progress reports show the shifted watermark.
    """
    visits = (
        decode_events(records, ("event_time", "event_type", "user_id"))
        .filter(has("user_id", "event_time"))
        .withColumn("clock", shift_timestamp("event_time", _TWO_THOUSAND_YEARS))
        .withWatermark("clock", to_interval_string(delay))
        .groupBy(
            "user_id", F.session_window("clock", to_interval_string(inactivity_gap))
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            count_event_type(PURCHASE).alias("purchases"),
        )
        .drop("session_window")
    )
    return Feed(visits, AppendSink.under(root), settings=_MERGE_BEFORE_SHUFFLE)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's completed visits, sessionized per user with a 30-minute inactivity gap."""
    return visit_feed(
        dataset.topic(data_dir).stream(spark), new_workspace(spark, "visits")
    ).run()
