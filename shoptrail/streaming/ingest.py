"""Core streaming job: write topic events to bronze and closed category windows to silver."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.added_columns import (
    AddedColumn,
    decode_events_with_added_columns,
)
from shoptrail.functions.messages import decode_events
from shoptrail.lakehouse import Lakehouse
from shoptrail.operators.windows import (
    SILVER_INPUT_FIELDS,
    DEFAULT_WINDOWING,
    Windowing,
    aggregate_category_windows,
    reconcile_layers,
    flatten_windows,
)
from shoptrail.schemas import EVENT_SCHEMA, SILVER_SCHEMA
from shoptrail.sources import dataset
from shoptrail.sources.files import Folder
from shoptrail.sources.sinks import AVAILABLE_NOW_TRIGGER, AppendSink, Trigger
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.state import get_small_state_settings
from shoptrail.streaming.writers import WriterGroup


class IncompatibleSchemaError(ValueError):
    """Raised when a writer would drop an existing column or change its type."""


def start_bronze(
    records: DataFrame,
    sink: AppendSink,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    added: Sequence[AddedColumn] = (),
) -> StreamingQuery:
    """Append one decoded row per record, including duplicates, late events and malformed messages.

    A restart may extend the schema with ``added`` columns, which read as null in older files. All
    subsequent writers to the table must include them.
    """
    events = decode_events_with_added_columns(records, added)
    _declare_columns(records.sparkSession, sink.path, added)
    return sink.start(events, trigger)


def _declare_columns(
    spark: SparkSession, path: str, added: Sequence[AddedColumn]
) -> None:
    """Validate and record added columns using marker files, so no data files need to be read."""
    markers_dir = f"{path}/_added_columns"
    writer_columns = {f"{c.name}.{c.kind}" for c in added}
    if missing := set(Folder(spark, markers_dir).find("*")) - writer_columns:
        raise IncompatibleSchemaError(
            f"{path} has columns that the writer lacks: {', '.join(sorted(missing))}"
        )
    for marker in writer_columns:
        Folder(spark, f"{markers_dir}/{marker}").write_text("")


def start_silver(
    records: DataFrame,
    sink: AppendSink,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Append each category window once it closes. Late events for closed windows are dropped."""
    windows = aggregate_category_windows(
        decode_events(records, SILVER_INPUT_FIELDS), windowing
    )
    return sink.start(windows, trigger, get_small_state_settings(records.sparkSession))


@contextmanager
def running_writers(
    records: DataFrame, lakehouse: Lakehouse, trigger: Trigger, windowing: Windowing
) -> Iterator[WriterGroup]:
    """Run the bronze and silver writers concurrently until the context exits."""
    with WriterGroup() as writers:
        writers.add(
            start_bronze(records, lakehouse.bronze, trigger, lakehouse.added_columns)
        )
        writers.add(start_silver(records, lakehouse.silver, trigger, windowing))
        yield writers


def ingest(
    records: DataFrame,
    lakehouse: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> None:
    """Ingest a stream of records into bronze and silver, resuming from their checkpoints."""
    with running_writers(records, lakehouse, trigger, windowing) as writers:
        writers.wait()


def reconcile_record_counts(
    bronze: DataFrame, silver: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Count bronze rows per category by status: no event time, in an open window, or in silver."""
    bronze_count = F.col("bronze_count")
    is_undated = F.isnull("window_start")
    is_open = ~is_undated & (F.col("silver_rows") == 0)
    return (
        reconcile_layers(bronze, silver, windowing)
        .groupBy("category")
        .agg(
            F.sum(bronze_count).alias("bronze_rows"),
            F.sum(F.when(is_undated, bronze_count).otherwise(0)).alias("undated_rows"),
            F.sum(F.when(is_open, bronze_count).otherwise(0)).alias("open_rows"),
            F.sum("silver_rows").alias("silver_rows"),
            F.sum("silver_count").alias("silver_events"),
        )
    )


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic backlog into a new bronze table and return its committed rows."""
    sink = AppendSink.under(new_workspace(spark, "bronze"))
    start_bronze(dataset.topic(data_dir).stream(spark), sink).awaitTermination()
    return sink.read(spark, EVENT_SCHEMA)


def silver_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic backlog into a new silver table and return the closed windows."""
    sink = AppendSink.under(new_workspace(spark, "silver"))
    start_silver(dataset.topic(data_dir).stream(spark), sink).awaitTermination()
    return flatten_windows(sink.read(spark, SILVER_SCHEMA))


def stream_bronze_and_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both writers over the topic backlog and reconcile record counts by category."""
    lakehouse = Lakehouse.under(new_workspace(spark, "lakehouse"))
    ingest(dataset.topic(data_dir).stream(spark), lakehouse)
    return reconcile_record_counts(
        lakehouse.bronze.read(spark, EVENT_SCHEMA),
        lakehouse.silver.read(spark, SILVER_SCHEMA),
    )
