"""Watermark audits: windows that are still open and events that are dropped as late.

The silver writer reports neither, so these jobs derive both from the topic, assuming one
micro-batch per minute of send time (``msg_time``).
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has
from shoptrail.functions.messages import decode_events
from shoptrail.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    period_index,
    period_start,
    shift_timestamp,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.timeline import SlicedTimeline, max_before, min_after
from shoptrail.operators.windows import (
    SILVER_INPUT_FIELDS,
    DEFAULT_WINDOWING,
    Windowing,
)
from shoptrail.sources import dataset
from shoptrail.sources.tables import replace_table
from shoptrail.sources.workspace import new_workspace, stage

CANDIDATE_DELAY_MINUTES = (0, 1, 5, 10, 30, 60, 360)


def find_open_windows(
    records: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Find the category windows that are still open, and the event time that would close each."""
    events = decode_events(records, SILVER_INPUT_FIELDS)
    windows = stage(
        windowing.group(events, "category").agg(
            F.count("*").alias("event_count"),
            F.avg("price").alias("avg_price"),
            F.max("event_time").alias("newest"),
        )
    )
    window_end = windowing.end("window_start")
    return windows.select(
        "window_start",
        window_end.alias("window_end"),
        "category",
        "event_count",
        "avg_price",
        windows.select(windowing.watermark(F.max("newest")))
        .scalar()
        .alias("watermark"),
        shift_timestamp(window_end, windowing.delay).alias("closes_at"),
    ).filter(F.col("window_end") > F.col("watermark"))


def _batch() -> Column:
    return period_start("msg_time", MINUTE).alias("batch")


def _count_arrivals(records: DataFrame, windowing: Windowing) -> DataFrame:
    """Count the events that have an event time, per ``batch`` and ``window_end``.

    ``newest_before`` is the maximum event time of all earlier batches, or null if there are none.
    ``credible_before`` is the same maximum with each event time capped at its send time.
    """
    capped_event_time = F.least("event_time", "msg_time")
    counts = stage(
        decode_events(records, ("event_time",), keep=("msg_time",))
        .filter(has("event_time"))
        .groupBy(_batch(), windowing.end("event_time").alias("window_end"))
        .agg(
            F.count("*").alias("events"),
            F.max("event_time").alias("newest"),
            F.max(capped_event_time).alias("credible"),
        )
    )
    time_columns = ("newest", "credible")
    batches = counts.groupBy("batch").agg(
        *(F.max(name).alias(name) for name in time_columns)
    )
    progress = SlicedTimeline([], ["batch"], period_index("batch", DAY)).with_running(
        batches,
        newest_before=max_before("newest"),
        credible_before=max_before("credible"),
    )
    return lookup_join(
        counts.drop(*time_columns), progress.drop(*time_columns), ["batch"]
    )


def find_late_events(
    records: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Find events that arrived after their window closed, with message metadata and watermark."""
    closed_windows = stage(
        _count_arrivals(records, windowing)
        .select(
            "batch",
            "window_end",
            windowing.watermark("newest_before").alias("watermark"),
        )
        .filter(F.col("window_end") <= F.col("watermark"))
    )
    metadata_columns = ("msg_partition", "msg_offset", "msg_time")
    # The event time is enough to find the few late records, so only those are fully decoded.
    windowed_records = decode_events(
        records, ("event_time",), keep=(*metadata_columns, "msg_value")
    ).select(
        *metadata_columns,
        "msg_value",
        _batch(),
        windowing.end("event_time").alias("window_end")
    )
    late_records = lookup_join(
        windowed_records, closed_windows, ["batch", "window_end"]
    )
    return decode_events(
        late_records, keep=(*metadata_columns, "window_end", "watermark")
    )


def count_drops_by_delay(
    records: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Count dropped events and affected windows for each candidate watermark delay."""

    def count_dropped(minutes: int) -> Column:
        watermark = replace(windowing, delay=minutes * MINUTE).watermark(
            "newest_before"
        )
        return F.sum(F.when(F.col("window_end") <= watermark, F.col("events")))

    windows = (
        _count_arrivals(records, windowing)
        .groupBy("window_end")
        .agg(
            F.sum("events").alias("events"),
            F.array(*map(count_dropped, delay_minutes)).alias("dropped"),
        )
    )
    delay_metrics = (
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("dated_events"),
            F.coalesce(F.sum(F.col("dropped")[index]), F.lit(0)).alias(
                "dropped_events"
            ),
            F.count(F.col("dropped")[index]).alias("damaged_windows"),
        )
        for index, minutes in enumerate(delay_minutes)
    )
    return (
        windows.agg(F.array(*delay_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("dropped_share", F.try_divide("dropped_events", "dated_events"))
    )


def count_clock_skew_drops(
    records: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Count all dropped events, and those dropped only due to clock skew, per hour of send time.

    A single future-dated event advances the global watermark. The second count is the number of
    events that would be retained if the watermark capped each event time at its send time.
    """

    def is_window_closed(time_column: str) -> Column:
        return F.col("window_end") <= windowing.watermark(time_column)

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("events")).otherwise(0))

    is_dropped = is_window_closed("newest_before")
    return (
        _count_arrivals(records, windowing)
        .groupBy(period_start("batch", HOUR).alias("sent_hour"))
        .agg(
            F.sum("events").alias("dated_events"),
            count_events_if(is_dropped).alias("dropped_events"),
            count_events_if(is_dropped & ~is_window_closed("credible_before")).alias(
                "lost_to_fast_clocks"
            ),
        )
    )


def compute_write_delays(
    records: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compute when the watermark closes each non-empty window, and the latency from its end.

    Both are null for a window that is still open. Low traffic makes the latency longer than the
    watermark delay, and a clock running ahead makes it shorter, or negative.

    An event closes all windows that end at or before its watermark. In a combined timeline of
    window ends and watermarks, a window is therefore closed by the earliest batch among the
    watermarks that follow it.
    """
    is_window = F.isnull("batch")
    markers = F.array(
        F.struct(windowing.end("event_time").alias("time"), F.lit(None).alias("batch")),
        F.struct(
            windowing.start(windowing.watermark("event_time")).alias("time"), _batch()
        ),
    )
    grouped_markers = (
        decode_events(records, ("event_time",), keep=("msg_time",))
        .filter(has("event_time"))
        .select(F.inline(markers))
        .groupBy("time", (~is_window).alias("is_watermark"))
        .agg(F.count("*").alias("events"), F.min("batch").alias("batch"))
    )
    timeline = SlicedTimeline([], ["time", "is_watermark"], period_index("time", DAY))
    return (
        timeline.with_running(grouped_markers, closing_batch=min_after("batch"))
        .filter(is_window)
        .select(
            F.col("time").alias("window_end"),
            "events",
            shift_timestamp("closing_batch", MINUTE).alias("closed_at"),
        )
        .withColumn(
            "wait_seconds", elapsed("window_end", "closed_at", SECOND).cast("long")
        )
    )


def silver_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the windows that are still open, which explain why silver and gold lag the topic."""
    return find_open_windows(dataset.topic(data_dir).read(spark))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full events that silver would drop as late, and return their audit columns."""
    late_events = find_late_events(dataset.topic(data_dir).read(spark))
    return replace_table(late_events, new_workspace(spark, "late-events")).select(
        "msg_partition",
        "msg_offset",
        "event_id",
        "event_time",
        "window_end",
        "watermark",
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data loss per candidate watermark delay, to weigh completeness against freshness."""
    return count_drops_by_delay(dataset.topic(data_dir).read(spark))


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time events that silver drops because another device's clock runs ahead."""
    return count_clock_skew_drops(dataset.topic(data_dir).read(spark))


def silver_write_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver freshness as the latency from each window's end to the batch that writes it."""
    return compute_write_delays(dataset.topic(data_dir).read(spark))
