"""Recover silver when its checkpoint state is lost and the topic cannot be replayed.

Bronze holds every event exactly once and its writer is stateless, so it becomes silver's source.
The first batch rebuilds the open windows from bronze and restores the watermark from the latest
event time. No offsets need to be reconciled, and the old table is left unchanged.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptrail.lakehouse import Lakehouse
from shoptrail.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    aggregate_category_windows,
)
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.tables import read_silver, stream_silver, stream_table
from shoptrail.streaming.checkpoints import read_pending_windows
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.state import get_small_state_settings

log = logging.getLogger(__name__)


def is_state_readable(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a silver writer's checkpoint state can be fully loaded, logging any error."""
    try:
        read_pending_windows(spark, checkpoint).count()
    except (PySparkException, Py4JJavaError) as exc:
        log.error("the state in %s is unreadable: %.500s", checkpoint, exc)
        return False
    return True


def build_silver_recovery_feed(
    spark: SparkSession,
    lakehouse: Lakehouse,
    root: str,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> Feed:
    """Build a new silver feed from the old table's committed rows plus later windows from bronze.

    The old writer must stay stopped. Windows close in order, so everything up to the last committed
    window end is final. Events before that point are skipped using file statistics.
    """
    old_silver = read_silver(spark, lakehouse.silver.path)
    cutoff_micros = old_silver.agg(
        F.unix_micros(F.max("time_window.end_time"))
    ).first()[0]
    events = stream_table(spark, lakehouse.bronze.path, EVENT_SCHEMA)
    if cutoff_micros is not None:
        events = events.filter(
            F.col("event_time") >= F.timestamp_micros(F.lit(cutoff_micros))
        )
    windows = aggregate_category_windows(events, windowing).union(
        stream_silver(spark, lakehouse.silver.path)
    )
    return Feed(
        windows, AppendSink.under(root), settings=get_small_state_settings(spark)
    )
