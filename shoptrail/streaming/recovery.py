"""Recovery scenarios: replay an archived topic to show how restarts and resets affect the tables."""

import logging
from datetime import UTC, date, datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.added_columns import (
    AddedColumn,
    decode_events_with_added_columns,
)
from shoptrail.functions.time import DAY, HOUR, period_index
from shoptrail.operators.windows import flatten_windows
from shoptrail.schemas import EVENT_SCHEMA, SILVER_SCHEMA
from shoptrail.sources import dataset
from shoptrail.sources.sinks import AppendSink, CheckpointMismatchError
from shoptrail.sources.tables import create_literal_df
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.ingest import start_bronze, start_silver
from shoptrail.streaming.replay import Replay

log = logging.getLogger(__name__)

SCHEMA_EVOLVED_AT = datetime(2026, 3, 9, 18, tzinfo=UTC)
ADDED_COLUMNS = (
    AddedColumn("device", "device", "string"),
    AddedColumn("consent", "consent", "boolean"),
    AddedColumn("tags", "tags", "strings"),
    AddedColumn("campaign_category", "campaign.category", "string"),
)

_EPOCH = date(1970, 1, 1)


def _prepare_recovery_replay(
    spark: SparkSession, data_dir: str, period: timedelta
) -> tuple[Replay, AppendSink]:
    """Create a topic replay with one delivery per ``period`` of message time, and an empty sink."""
    root = new_workspace(spark, "drill")
    records = dataset.topic(data_dir).read(spark)
    return Replay(records, period_index("msg_time", period), root), AppendSink.under(
        root
    )


def bronze_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the bronze writer for each day's records, then once more with no new data.

    Returns the committed table's counts after each run. Every delivery is appended exactly once.
    """
    replay, sink = _prepare_recovery_replay(spark, data_dir, DAY)
    run_stats, previous_count = [], 0
    for run_no, day in enumerate(chain(replay.deliveries(), [None]), start=1):
        start_bronze(replay.stream(), sink).awaitTermination()
        row_count, id_count = (
            sink.read(spark, EVENT_SCHEMA)
            .agg(F.count("*"), F.count_distinct("event_id"))
            .first()
        )
        delivery_date = None if day is None else _EPOCH + day * DAY
        run_stats.append(
            (run_no, delivery_date, row_count - previous_count, row_count, id_count)
        )
        previous_count = row_count
    schema = "run_no int, delivery_date date, rows_added long, rows_total long, event_ids long"
    return create_literal_df(spark, run_stats, schema)


def silver_restart_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the silver writer for every six hours of records and return the final table.

    Open windows and the watermark persist across restarts, so an event is dropped as late if and
    only if an earlier delivery has closed its window.
    """
    replay, sink = _prepare_recovery_replay(spark, data_dir, 6 * HOUR)
    for _ in chain(replay.deliveries(), [None]):
        start_silver(replay.stream(), sink).awaitTermination()
    return flatten_windows(sink.read(spark, SILVER_SCHEMA))


def checkpoint_reset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate losing the silver checkpoint after the first day and try two recovery strategies.

    A new checkpoint with the existing table is rejected; a new checkpoint with a new table
    replays the whole topic. Returns the committed table's counts after each stage.
    """
    replay, original_sink = _prepare_recovery_replay(spark, data_dir, DAY)
    new_sink = AppendSink.under(new_workspace(spark, "drill"))

    def run_stage(stage: str, sink: AppendSink) -> tuple[str, bool, int, int]:
        try:
            start_silver(replay.stream(), sink).awaitTermination()
            refused = False
        except CheckpointMismatchError as exc:
            log.warning("%s refused: %s", stage, exc)
            refused = True
        row_count, event_count = (
            sink.read(spark, SILVER_SCHEMA)
            .agg(F.count("*"), F.sum("event_count"))
            .first()
        )
        return stage, refused, row_count, event_count or 0

    next(replay.deliveries(), None)
    stage_stats = [run_stage("first_run", original_sink)]
    replay.deliver_rest()
    stage_stats.append(
        run_stage(
            "checkpoint_only_reset", AppendSink(original_sink.path, new_sink.checkpoint)
        )
    )
    stage_stats.append(run_stage("full_reset", new_sink))
    schema = "stage string, refused boolean, silver_rows long, silver_events long"
    return create_literal_df(spark, stage_stats, schema)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the bronze writer with four additional columns at ``SCHEMA_EVOLVED_AT``.

    Returns the full table. The new columns are null for rows written before the restart.
    """
    root = new_workspace(spark, "drill")
    is_after_evolution = (F.col("msg_time") >= SCHEMA_EVOLVED_AT).cast("int")
    replay = Replay(dataset.topic(data_dir).read(spark), is_after_evolution, root)
    sink = AppendSink.under(root)
    for delivery_id, added_columns in enumerate([(), ADDED_COLUMNS]):
        replay.deliver(delivery_id)
        start_bronze(replay.stream(), sink, added=added_columns).awaitTermination()
    return sink.read(
        spark, decode_events_with_added_columns(replay.stream(), ADDED_COLUMNS).schema
    )
