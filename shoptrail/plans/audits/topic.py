"""Audits of the raw topic: offsets, ingestion lag, redeliveries and payload schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from shoptrail.functions.events import has
from shoptrail.functions.messages import (
    decode_events,
    tag_json_strings,
    with_json_object,
)
from shoptrail.functions.time import (
    HOUR,
    MINUTE,
    floor_div,
    to_micros,
    micros_between,
    period_start,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.timeline import SlicedTimeline
from shoptrail.schemas import EVENT_FIELDS
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

OFFSETS_PER_SLICE = 1 << 16
LAG_PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
CANDIDATE_DEDUP_TTL_MINUTES = (1, 10, 60, 360, 1440)


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report volume, offset gaps and out-of-order timestamps for each topic partition."""
    offset = F.col("msg_offset")
    slice_id = floor_div(offset, OFFSETS_PER_SLICE)
    timeline = SlicedTimeline(["msg_partition"], ["msg_offset"], slice_id)
    record_sizes = records.select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        F.octet_length("msg_value").alias("bytes"),
    )
    return (
        timeline.with_neighbours(record_sizes, "msg_offset", "msg_time")
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("records"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            (F.max(offset) - F.min(offset) + 1 - F.count("*")).alias("missing_offsets"),
            F.count_if(offset > F.col("previous.msg_offset") + 1).alias("gaps"),
            F.count_if(F.col("msg_time") < F.col("previous.msg_time")).alias(
                "time_reversals"
            ),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("payload_bytes"),
        )
    )


def compute_hourly_lag_percentiles(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-topic lag, in microseconds, per publish hour."""
    lag_counts = stage(
        decode_events(records, ("event_time",), keep=("msg_time",))
        .groupBy(
            period_start("msg_time", HOUR).alias("sent_hour"),
            micros_between("event_time", "msg_time").alias("lag"),
        )
        .count()
    )
    hourly_stats = lag_counts.groupBy("sent_hour").agg(
        F.sum("count").alias("records"),
        F.sum(F.when(has("lag"), F.col("count")).otherwise(0)).alias("dated_records"),
        F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias(
            "early_records"
        ),
        F.max("lag").alias("max_us"),
    )
    percentiles = exact_quantiles(
        lag_counts.filter(has("lag")), ["sent_hour"], "lag", LAG_PERCENTILES
    )
    return hourly_stats.join(percentiles, "sent_hour", "left").select(
        "sent_hour",
        "records",
        "dated_records",
        "early_records",
        *LAG_PERCENTILES,
        "max_us"
    )


def count_duplicates_by_ttl(
    records: DataFrame, ttl_minutes: Sequence[int] = CANDIDATE_DEDUP_TTL_MINUTES
) -> DataFrame:
    """Count the duplicates a consumer would catch with each candidate deduplication TTL.

    Every record after an event id's first is a duplicate. The TTL starts when the first is sent.
    """
    deliveries = stage(
        decode_events(records, ("event_id",), keep=("msg_time",)).dropna()
    )
    duplicate_ids = (
        deliveries.groupBy("event_id")
        .agg(F.min("msg_time").alias("first_sent"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    delay = micros_between("first_sent", "msg_time")
    first_delivery_count = F.count_distinct("event_id")
    ttl_stats = (
        F.struct(
            F.lit(minutes).alias("memory_minutes"),
            (F.count("*") - first_delivery_count).alias("repeats"),
            (
                F.count_if(delay <= to_micros(minutes * MINUTE)) - first_delivery_count
            ).alias("caught_repeats"),
        )
        for minutes in ttl_minutes
    )
    return (
        lookup_join(deliveries, duplicate_ids, ["event_id"])
        .agg(F.array(*ttl_stats).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("caught_share", F.try_divide("caught_repeats", "repeats"))
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Profile the top-level fields of JSON object payloads by name and value type.

    After `tag_json_strings`, the first character of each value identifies its JSON type.
    """
    payloads = with_json_object(
        records, tag_json_strings(), MapType(StringType(), StringType())
    )
    fields = payloads.select(
        "msg_time", F.inline(_last_entry_per_key(F.map_entries("body")))
    )

    first_char = F.substring("value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        fields.groupBy(
            F.substr("key", F.lit(2)).alias("field_name"), json_type.alias("json_type")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*EVENT_FIELDS))
    )


def _last_entry_per_key(entries: Column) -> Column:
    keys, size = entries["key"], F.size(entries)
    last_entries = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"]) + index
        == size,
    )
    return F.when(F.size(F.array_distinct(keys)) == size, entries).otherwise(
        last_entries
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition's missing offsets, ordering and volume before relying on a replay."""
    return audit_partitions(dataset.topic(data_dir).read(spark))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long events take to reach the topic, by hour."""
    return compute_hourly_lag_percentiles(dataset.topic(data_dir).read(spark))


def topic_redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long a consumer must retain event ids to deduplicate the topic."""
    return count_duplicates_by_ttl(dataset.topic(data_dir).read(spark))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload fields and types, including those that decoding ignores."""
    return profile_payload_fields(dataset.topic(data_dir).read(spark))
