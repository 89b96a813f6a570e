"""Inspect the silver writer's checkpoint state. Safe to use while the writer is running."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources import dataset
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.ingest import start_silver

# State fields are matched by position: the grouping keys, and the count and avg aggregation buffers.
_STATE_KEY_SCHEMA = "struct<clock: struct<start: timestamp, end: timestamp>, start: timestamp, name: string>"
_STATE_VALUE_SCHEMA = "struct<events: bigint, price_sum: double, prices: bigint>"


def read_pending_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the open category windows and their partial aggregates from silver's state store."""
    state_key = F.col("key").cast(_STATE_KEY_SCHEMA)
    state_value = F.col("value").cast(_STATE_VALUE_SCHEMA)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        state_key["start"].alias("window_start"),
        state_key["name"].alias("category"),
        state_value["events"].alias("event_count"),
        F.try_divide(state_value["price_sum"], state_value["prices"]).alias(
            "avg_price"
        ),
    )


def silver_checkpoint_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic backlog into silver and return the windows still open in the checkpoint."""
    sink = AppendSink.under(new_workspace(spark, "silver"))
    start_silver(dataset.topic(data_dir).stream(spark), sink).awaitTermination()
    return read_pending_windows(spark, sink.checkpoint)
