"""Sinks for output that Spark's file sink cannot write: closed-window rankings, upserts, updates.

Each sink keeps a small commit file with its last batch ID and the few folders that make up its
table. This makes batch retries idempotent and avoids listing the output of every batch.
"""

import json
import uuid
from abc import abstractmethod
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.sources.files import Folder
from shoptrail.sources.sinks import NO_BATCH, Sink
from shoptrail.sources.tables import read_table
from shoptrail.sources.workspace import ScratchSpace

SNAPSHOT_EVERY = 32
MERGED_AT_ONCE = 8

BatchTransform = Callable[[DataFrame, int], DataFrame]

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


def is_snapshot(batch_id: int) -> bool:
    """Return True if the batch writes a full snapshot that supersedes all earlier batches."""
    return batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0


class Part(NamedTuple):
    """A data folder within a table and its compaction level (``merges``)."""

    folder: str
    merges: int


class Commit(NamedTuple):
    """A table's last batch ID and the parts that hold its rows, oldest first."""

    batch: int
    parts: list[Part]


class _FolderSink(Sink):
    _output_mode = "append"

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, unless an earlier attempt already committed it."""
        spark = df.sparkSession
        last_commit = self._last_commit(spark)
        if batch_id <= last_commit.batch:
            # Stateful operators upstream only save their state if the batch is consumed.
            df.write.format("noop").mode("append").save()
        else:
            commit = Commit(batch_id, self._store(df, batch_id, last_commit.parts))
            self._record(spark, batch_id).write_text(json.dumps(commit))

    @abstractmethod
    def _store(self, df: DataFrame, batch_id: int, parts: list[Part]) -> list[Part]:
        """Write a batch and return the table's updated list of parts."""

    def _write(self, df: DataFrame, batch_id: int, level: int = 0) -> Part:
        """Write a part to a unique folder, so the output of a failed attempt is never read."""
        part = Part(f"batch={batch_id}/attempt={uuid.uuid4().hex}", level)
        df.write.parquet(f"{self.path}/{part.folder}")
        return part

    def _read(
        self, spark: SparkSession, schema: StructType, parts: list[Part]
    ) -> DataFrame:
        """Read the given parts, with each part's batch ID in the ``batch`` column."""
        full_schema = (
            StructType(list(schema)).add("batch", "long").add("attempt", "string")
        )
        if not parts:
            return spark.createDataFrame([], full_schema).drop("attempt")
        reader = spark.read.schema(full_schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{part.folder}" for part in parts)).drop(
            "attempt"
        )

    def _record(self, spark: SparkSession, batch_id: int) -> Folder:
        """Return the batch's commit file. Two files alternate, so one survives a partial write."""
        return Folder(spark, f"{self.path}/_commit-{batch_id % 2}")

    def _last_commit(self, spark: SparkSession) -> Commit:
        commits = [Commit(NO_BATCH, [])]
        for commit_file in filter(
            Folder.exists, (self._record(spark, slot) for slot in range(2))
        ):
            try:
                with suppress(json.JSONDecodeError):
                    batch_id, parts = json.loads(commit_file.read_text())
                    commits.append(Commit(batch_id, [Part(*part) for part in parts]))
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getSimpleName()
                    not in _PARTIAL_WRITE_ERRORS
                ):
                    raise
        return max(commits)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.outputMode(self._output_mode).foreachBatch(self.add_batch).start()

    def _last_batch(self, spark: SparkSession) -> int:
        return self._last_commit(spark).batch


@dataclass(frozen=True, kw_only=True)
class BatchSink(_FolderSink):
    """An append-only sink for results whose final transform, ``finish``, cannot run on a stream.

    Empty batches write no data. Whenever `MERGED_AT_ONCE` parts accumulate at the same level, they
    are compacted, so both the part count and the write amplification grow only logarithmically
    over time.
    """

    finish: BatchTransform

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self._read(spark, schema, self._last_commit(spark).parts).drop("batch")

    def _store(self, df: DataFrame, batch_id: int, parts: list[Part]) -> list[Part]:
        with ScratchSpace() as scratch:
            out_df = scratch.stage(self.finish(df, batch_id))
            if out_df.isEmpty():
                return parts
            level = 0
            while sum(part.merges == level for part in parts) == MERGED_AT_ONCE - 1:
                level += 1
            if to_compact := [part for part in parts if part.merges < level]:
                out_df = out_df.union(
                    self._read(out_df.sparkSession, out_df.schema, to_compact).drop(
                        "batch"
                    )
                )
            new_part = self._write(out_df.hint("rebalance"), batch_id, level)
        return [*(part for part in parts if part.merges >= level), new_part]


@dataclass(frozen=True)
class RelaySink(_FolderSink):
    """Forwards an aggregation's updated rows to another stream with at-least-once delivery.

    Consumers archive the files they read, so they must not share files. For multiple consumers,
    ``lane`` is a SQL expression that routes each row to one consumer's partition.
    """

    lane: str | None = None

    _output_mode = "update"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return read_table(spark, self.path, schema)

    def stream(
        self, spark: SparkSession, schema: StructType, lane: str | None = None
    ) -> DataFrame:
        """Stream the forwarded rows, archiving processed files to a sibling folder."""
        path = f"{self.path}/lane={lane}" if lane else self.path
        Folder(spark, path).create()
        archive_options = {
            "cleanSource": "archive",
            "sourceArchiveDir": f"{self.path}-read",
        }
        return spark.readStream.schema(schema).options(**archive_options).parquet(path)

    def _store(self, df: DataFrame, batch_id: int, parts: list[Part]) -> list[Part]:
        partition_cols = {"lane": F.expr(self.lane)} if self.lane else {}
        df.withColumns(partition_cols).write.mode("append").partitionBy(
            list(partition_cols)
        ).parquet(self.path)
        return parts


@dataclass(frozen=True, kw_only=True)
class UpsertSink(_FolderSink):
    """Upserts each batch into a table with one row per key.

    A batch writes only its changed rows, so its cost does not grow with the table. One batch in
    `SNAPSHOT_EVERY` writes a full snapshot instead, which lets readers skip all earlier batches.

    ``keep`` is a SQL predicate; an update that does not satisfy it deletes its key.
    """

    keys: Sequence[str]
    keep: str = "true"

    _output_mode = "update"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        parts = self._last_commit(spark).parts
        versions = self._read(spark, schema, parts)
        return versions.drop("batch") if len(parts) == 1 else self._newest(versions)

    def _store(self, df: DataFrame, batch_id: int, parts: list[Part]) -> list[Part]:
        if not parts:
            df = df.filter(self.keep)
        elif is_snapshot(batch_id):
            existing_df = self._read(df.sparkSession, df.schema, parts)
            df = self._newest(
                existing_df.unionByName(df.withColumn("batch", F.lit(batch_id)))
            )
            parts = []
        return [*parts, self._write(df, batch_id)]

    def _newest(self, versions: DataFrame) -> DataFrame:
        columns = versions.drop("batch").columns
        aggs = (
            F.max_by(name, "batch").alias(name)
            for name in columns
            if name not in self.keys
        )
        return (
            versions.groupBy(*self.keys).agg(*aggs).select(*columns).filter(self.keep)
        )
