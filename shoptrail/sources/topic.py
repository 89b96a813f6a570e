"""The event topic, backed by Kafka or an archive folder. Both produce the same records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.time import MILLISECOND, period_start
from shoptrail.schemas import TOPIC_RECORD_SCHEMA
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import stream_table

KAFKA_FORMAT = "kafka"
# Maps each record column to its name in Spark's Kafka connector.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_time": "timestamp",
    "msg_time_type": "timestampType",
    "msg_key": "key",
    "msg_value": "value",
}
# By default, the connector decodes each partition in a single task, regardless of its size.
_KAFKA_DEFAULTS = {"maxRecordsPerPartition": "500000"}
_TIMESTAMP_TYPE_CREATE_TIME = 0
# The low bits of monotonically_increasing_id hold the row number within a partition.
_ROW_NUMBER_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the records as a stream."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records as a batch."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the binary ``msg_value`` of every row, without a key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` ("earliest", "latest" or offsets as JSON) applies to a new checkpoint
    only. ``options`` are passed to the connector, e.g. security settings or ``maxOffsetsPerTrigger``
    to rate-limit a backlog. Large partitions are split across several tasks.
    """

    servers: str
    name: str
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self._options(
            subscribe=self.name, startingOffsets=self.starting_offsets
        )
        return _to_topic_records(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options(subscribe=self.name)
        return _to_topic_records(
            spark.read.format(KAFKA_FORMAT).options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        payloads = messages.select(F.col("msg_value").alias("value"))
        options = self._options(topic=self.name)
        payloads.write.format(KAFKA_FORMAT).options(**options).mode("append").save()

    def _options(self, **overrides: str) -> dict[str, str]:
        servers = {"kafka.bootstrap.servers": self.servers}
        return {**_KAFKA_DEFAULTS, **self.options, **servers, **overrides}


def _to_topic_records(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        *(
            F.col(source).cast(TOPIC_RECORD_SCHEMA[name].dataType).alias(name)
            for name, source in _KAFKA_COLUMNS.items()
        )
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, always consumed from the earliest record.

    Concurrent publishers are not supported, because offsets continue from the highest one stored.
    """

    path: str
    name: str = "events"
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_table(spark, self.path, TOPIC_RECORD_SCHEMA, self.files_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame) -> None:
        row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
        records = messages.select(
            (row_number + self._next_offset(messages.sparkSession)).alias("msg_offset"),
            F.spark_partition_id().cast("long").alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            period_start(F.current_timestamp(), MILLISECOND).alias("msg_time"),
            F.lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("msg_time_type"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
        )
        records.write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not Folder(spark, self.path).exists():
            return 0
        return (
            self.read(spark)
            .agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0)))
            .first()[0]
        )
