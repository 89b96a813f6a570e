"""Parquet table I/O. Tables are always read with an explicit schema."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.schemas import SILVER_SCHEMA, SPARK_WINDOW_SILVER_SCHEMA
from shoptrail.sources.commit_log import COMMIT_LOG, resolve_committed_paths
from shoptrail.sources.files import Folder

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
# Some clusters disable the success marker, but we rely on it to detect completed writes.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_TABLE_FILES_GLOB = f"{{{SUCCESS_MARKER},_temporary,part-*}}"


class MissingColumnsError(ValueError):
    """A stored table is missing required columns."""

    def __init__(self, path: str, columns: Sequence[str]) -> None:
        super().__init__(f"{path} has no column {', '.join(columns)}")
        self.columns = columns


def read_table(
    spark: SparkSession, path: str, schema: StructType, needed: Sequence[str] = ()
) -> DataFrame:
    """Read a table. For a streaming table, read only committed files, even if it was relocated.

    A folder with no data yet is an empty table, whereas a missing folder is an error. Missing
    columns are read as null, except that those in ``needed`` raise `MissingColumnsError`.
    """
    if needed:
        _require_columns(path, get_stored_columns(spark, path), needed)
    df = spark.read.schema(schema).parquet(*resolve_committed_paths(spark, path))
    return df.select(*schema.names)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's existing rows, followed by any that are appended."""
    if resolve_committed_paths(spark, path) != [path]:
        raise ValueError(
            f"{path} was written at another location; stream an export of it instead"
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], columns: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(columns)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)


def get_stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names in the table's files, or an empty list if it has no data yet."""
    try:
        return spark.read.parquet(*resolve_committed_paths(spark, path)).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA" or "infer schema" in str(
            error
        ):
            return []
        raise


def _require_columns(
    path: str, stored_columns: Sequence[str], needed: Sequence[str]
) -> None:
    if stored_columns and (
        missing := [name for name in needed if name not in stored_columns]
    ):
        raise MissingColumnsError(path, missing)


def read_silver(
    spark: SparkSession, path: str, needed: Sequence[str] = ()
) -> DataFrame:
    """Read a silver table, including one written externally with Spark's ``window`` column."""
    return _to_silver_schema(
        read_table(spark, path, _detect_silver_schema(spark, path, needed))
    )


def stream_silver(spark: SparkSession, path: str) -> DataFrame:
    """Stream a silver table stored with either a ``time_window`` or a ``window`` column."""
    return _to_silver_schema(
        stream_table(spark, path, _detect_silver_schema(spark, path))
    )


def _detect_silver_schema(
    spark: SparkSession, path: str, needed: Sequence[str] = ()
) -> StructType:
    columns = get_stored_columns(spark, path)
    log.info("%s has the columns %s", path, columns)
    normalized_columns = [
        "time_window" if name == "window" else name for name in columns
    ]
    _require_columns(path, normalized_columns, needed)
    return SPARK_WINDOW_SILVER_SCHEMA if "window" in columns else SILVER_SCHEMA


def _to_silver_schema(df: DataFrame) -> DataFrame:
    if "window" not in df.columns:
        return df
    time_window = F.col("window").cast(SILVER_SCHEMA["time_window"].dataType)
    return df.withColumn("time_window", time_window).select(*SILVER_SCHEMA.names)


def require_batch_table(spark: SparkSession, path: str) -> None:
    """Reject a streaming table: its commit log hides appended files and is lost on overwrite."""
    if Folder(spark, f"{path}/{COMMIT_LOG}").exists():
        raise ValueError(
            f"{path} belongs to a stream; write to a separate batch table instead"
        )


def versions_folder(spark: SparkSession, path: str) -> Folder:
    """Return the hidden sibling folder that keeps a table's previous versions until they expire."""
    parent, _, name = Folder(spark, path).uri.rpartition("/")
    return Folder(spark, f"{parent}/_{name}.versions")


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a table with ``df`` and return the stored table.

    The data is written to a staging folder and swapped in only once it is complete, so a failure
    leaves the table unchanged. The previous version is moved to the `versions_folder` rather than
    deleted. Only batch tables written by Spark can be replaced.
    """
    spark = df.sparkSession
    require_batch_table(spark, path)
    target = Folder(spark, path)
    has_contents = target.holds("*")
    if target.is_file() or (has_contents and not target.holds(_TABLE_FILES_GLOB)):
        raise ValueError(f"{path} holds something other than a table written by Spark")
    writer = (
        df.write.mode("append")
        .options(**SUCCESS_MARKER_OPTIONS)
        .partitionBy(list(partition_by))
    )
    if has_contents:
        _write_and_swap(writer, target, spark)
    else:
        writer.parquet(path)
    log.info("wrote the table %s", path)
    return read_table(spark, path, df.schema)


def _write_and_swap(
    writer: DataFrameWriter, target: Folder, spark: SparkSession
) -> None:
    versions_uri = versions_folder(spark, target.uri).uri
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    staging, backup = (
        Folder(spark, f"{versions_uri}/{kind}-{version_id}")
        for kind in ("writing", "replaced")
    )
    staging.create_temporary()
    try:
        writer.parquet(staging.uri)
        target.move_to(backup.uri)
        staging.move_to(target.uri)
    finally:
        if not target.exists():
            backup.move_to(target.uri)
        staging.remove_temporary()
    log.info("the earlier content of %s is now in %s", target.uri, backup.uri)


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that must not exist yet and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    log.info("wrote the table %s", path)
    return read_table(df.sparkSession, path, df.schema)
