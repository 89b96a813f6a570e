"""Ingestion with a dead-letter table that preserves the raw bytes of invalid messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shoptrail.functions.messages import (
    event_columns,
    message_text,
    parse_iso_timestamp,
    with_parsed_body,
)
from shoptrail.schemas import TOPIC_RECORD_SCHEMA
from shoptrail.sources import dataset
from shoptrail.sources.sinks import AVAILABLE_NOW_TRIGGER, AppendSink, Trigger
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.writers import WriterGroup

REJECTED_RECORD_SCHEMA = StructType(list(TOPIC_RECORD_SCHEMA)).add(
    "reason", StringType()
)


def _body_size_bytes() -> Column:
    return F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long")


def _rejection_reason() -> Column:
    """Return a record's first validation error, or null if valid. Requires a parsed ``body``."""
    raw_event_time = F.col("body.event_time")
    # Missing and unparseable prices both decode to null. To tell them apart, re-parse only those
    # messages with the price as a string.
    raw_price = F.from_json(message_text(), "price string")["price"]
    return (
        F.when(_body_size_bytes() == 0, "empty")
        .when(F.isnull("body"), "malformed")
        .when(
            raw_event_time.isNotNull() & parse_iso_timestamp(raw_event_time).isNull(),
            "bad_time",
        )
        .when(F.isnull("body.price") & raw_price.isNotNull(), "bad_price")
    )


def get_accepted_events(records: DataFrame) -> DataFrame:
    """Decode valid records into events. Missing and extra JSON keys are allowed."""
    return (
        with_parsed_body(records)
        .filter(_rejection_reason().isNull())
        .select(*event_columns())
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records unchanged, with an added ``reason`` column."""
    classified = with_parsed_body(records, ("event_time", "price")).withColumn(
        "reason", _rejection_reason()
    )
    return classified.filter(F.isnotnull("reason")).drop("body")


def ingest_with_quarantine(
    records: DataFrame,
    bronze: AppendSink,
    quarantine: AppendSink,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Route each record to exactly one table: bronze if valid, quarantine otherwise."""
    with WriterGroup() as writers:
        writers.add(bronze.start(get_accepted_events(records), trigger))
        writers.add(quarantine.start(get_rejected_records(records), trigger))
        writers.wait()


def dead_letter_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic backlog and return quarantined records with their rejection reason and size."""
    root = new_workspace(spark, "quarantine")
    bronze = AppendSink.under(f"{root}/bronze")
    quarantine = AppendSink.under(f"{root}/rejected")
    ingest_with_quarantine(dataset.topic(data_dir).stream(spark), bronze, quarantine)
    return quarantine.read(spark, REJECTED_RECORD_SCHEMA).select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "reason",
        _body_size_bytes().alias("n_bytes"),
    )
