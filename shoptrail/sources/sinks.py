"""Streaming sinks. Each pairs an output table with its writer's checkpoint."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.session import Settings, overridden, get_unset_defaults
from shoptrail.sources.commit_log import COMMIT_LOG, list_logged_batches
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import read_table

log = logging.getLogger(__name__)

Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}

NO_BATCH = -1

# On a mounted file system, the default checkpoint file manager spawns shell processes on rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class CheckpointMismatchError(RuntimeError):
    """A table and its checkpoint are out of sync, so writing would silently lose rows."""


@dataclass(frozen=True)
class Sink(ABC):
    """An output table and the checkpoint of its single writer."""

    path: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, **kwargs: Any) -> Self:
        """Create a sink with its table and checkpoint under ``root``."""
        return cls(f"{root}/table", f"{root}/checkpoint", **kwargs)

    def start(
        self,
        df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        settings: Settings | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        ``settings`` are Spark SQL settings that apply to this query only.
        """
        spark = df.sparkSession
        self._require_own_checkpoint(spark)
        is_mounted = Folder(spark, self.checkpoint).uri.startswith("file:")
        defaults = (
            get_unset_defaults(spark, _MOUNTED_CHECKPOINT_SETTINGS)
            if is_mounted
            else {}
        )
        log.info("writing a stream to %s", self.path)
        with overridden(spark, {**defaults, **(settings or {})}):
            writer = df.writeStream.option("checkpointLocation", self.checkpoint)
            return self._launch(writer.trigger(**trigger))

    @abstractmethod
    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Configure the writer for this table and start the query."""

    @abstractmethod
    def _last_batch(self, spark: SparkSession) -> int:
        """Return the ID of the table's last committed batch, or -1 if there is none."""

    def _require_own_checkpoint(self, spark: SparkSession) -> None:
        """Raise if the checkpoint and the table disagree on the last batch.

        A sink skips batch IDs it has already committed, and a source skips input recorded in the
        checkpoint. Resetting only one of the two therefore causes silent data loss.
        """
        last_batch_id = self._last_batch(spark)
        if last_batch_id > _last_logged_batch(spark, f"{self.checkpoint}/offsets"):
            raise CheckpointMismatchError(
                f"{self.path} holds committed batches that the checkpoint {self.checkpoint} "
                "does not know; replay into a fresh table with a fresh checkpoint"
            )
        if last_batch_id < _last_logged_batch(spark, f"{self.checkpoint}/commits"):
            raise CheckpointMismatchError(
                f"the checkpoint {self.checkpoint} has completed batches that {self.path} "
                "lacks; replay into a fresh table with a fresh checkpoint"
            )


def _last_logged_batch(spark: SparkSession, log_path: str) -> int:
    return max(list_logged_batches(spark, log_path), default=NO_BATCH)


@dataclass(frozen=True)
class AppendSink(Sink):
    """Appends a stream to a Parquet table exactly once, using Spark's commit log."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return read_table(spark, self.path, schema)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(self.path, "parquet", "append")

    def _last_batch(self, spark: SparkSession) -> int:
        return _last_logged_batch(spark, f"{self.path}/{COMMIT_LOG}")
