"""Tumbling event-time windows, with the same definition for streaming and batch."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptrail.functions.events import has
from shoptrail.functions.time import (
    MILLISECOND,
    MINUTE,
    to_interval_string,
    period_start,
    shift_timestamp,
)

SILVER_INPUT_FIELDS = ("event_time", "category", "price")


def to_watermark_time(timestamp: Column | str) -> Column:
    """Truncate an event time to milliseconds and clamp it to after the epoch for watermarking.

    The watermark starts at the epoch, so the first micro-batch would otherwise drop events from
    a device whose clock has been reset to before 1970.
    """
    return F.greatest(
        period_start(timestamp, MILLISECOND), F.timestamp_millis(F.lit(1))
    )


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned tumbling windows of ``length``, with a watermark ``delay`` for late events."""

    length: timedelta = 5 * MINUTE
    delay: timedelta = 10 * MINUTE

    def start(self, timestamp: Column | str) -> Column:
        """Return the inclusive start of the window containing the timestamp."""
        return period_start(timestamp, self.length)

    def end(self, timestamp: Column | str) -> Column:
        """Return the exclusive end of the window containing the timestamp."""
        return shift_timestamp(self.start(timestamp), self.length)

    def watermark(self, max_event_time: Column | str) -> Column:
        """Return the watermark for ``max_event_time``. It closes windows ending at or before it."""
        return shift_timestamp(period_start(max_event_time, MILLISECOND), -self.delay)

    def group(self, events: DataFrame, *keys: Column | str) -> GroupedData:
        """Group events with a non-null event time by ``window_start`` and ``keys``.

        A stream is also grouped by ``window``, the watermarked column that makes Spark emit each
        group once and then evict its state. Group by both again to chain a second aggregation.
        """
        timestamped_events = events.filter(has("event_time"))
        group_keys = (self.start("event_time").alias("window_start"), *keys)
        if not events.isStreaming:
            return timestamped_events.groupBy(*group_keys)
        return (
            timestamped_events.withColumn("clock", to_watermark_time("event_time"))
            .withWatermark("clock", to_interval_string(self.delay))
            .groupBy(F.window("clock", to_interval_string(self.length)), *group_keys)
        )


DEFAULT_WINDOWING = Windowing()


def aggregate_category_windows(
    events: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Aggregate events into silver rows. Streaming emits only closed windows; batch emits all."""
    time_window = F.struct(
        F.col("window_start").alias("start_time"),
        windowing.end("window_start").alias("end_time"),
    )
    return (
        windowing.group(events, "category")
        .agg(F.count("*").alias("event_count"), F.avg("price").alias("avg_price"))
        .select(
            time_window.alias("time_window"), "category", "event_count", "avg_price"
        )
    )


def flatten_windows(silver: DataFrame) -> DataFrame:
    """Replace the stored window struct with leading ``window_start`` and ``window_end`` columns."""
    return silver.select(
        F.col("time_window.start_time").alias("window_start"),
        F.col("time_window.end_time").alias("window_end"),
        *silver.drop("time_window").columns,
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compare bronze and silver counts per ``window_start`` and category, including null keys.

    ``bronze_count`` and ``silver_rows`` are row counts, and ``silver_count`` sums silver's event
    counts. A union followed by a single aggregation avoids an outer join.
    """
    events = bronze.select(
        windowing.start("event_time").alias("window_start"),
        "category",
        F.lit(False).alias("in_silver"),
    )
    windows = flatten_windows(silver).withColumn("in_silver", F.lit(True))
    return (
        events.unionByName(windows, allowMissingColumns=True)
        .groupBy("window_start", "category")
        .agg(
            F.count_if(~F.col("in_silver")).alias("bronze_count"),
            F.count_if("in_silver").alias("silver_rows"),
            F.coalesce(F.sum("event_count"), F.lit(0)).alias("silver_count"),
        )
    )
