"""Scratch space on storage shared by all executors.

Intermediate results are materialized there instead of being cached in executor memory, so losing an
executor only reruns a few tasks and never discards completed work.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path for one run's tables. It is not deleted when the application exits."""
    return f"{get_shared_folder(spark)}/shoptrail/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and return the stored copy, which is kept until the application exits.

    This truncates the lineage and gives the optimizer accurate size statistics, so it broadcasts
    the result only if it is small.
    """
    return ScratchSpace().stage(df)


class ScratchSpace:
    """Tracks staged intermediate tables. As a context manager, it deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._folders)

    def stage(self, df: DataFrame, **options: str) -> DataFrame:
        """Materialize ``df`` like `stage`, passing ``options`` to the Parquet writer."""
        folder = _temporary_folder(df.sparkSession)
        df.write.mode("append").options(**options).parquet(folder.uri)
        table = df.sparkSession.read.schema(df.schema).parquet(folder.uri)
        self._folders[table] = folder
        return table

    def stage_by(self, df: DataFrame, *keys: str) -> DataFrame:
        """Stage ``df`` bucketed and sorted by ``keys``, so joins on them do not reshuffle it."""
        spark = df.sparkSession
        name = f"shoptrail_{uuid.uuid4().hex}"
        folder = _temporary_folder(spark)
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(name, "parquet", path=folder.uri)
        table = spark.table(name)
        # The DataFrame retains the bucketing, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {name}")
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables if they were staged here. They must not be read afterwards."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove_temporary()


def _temporary_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, new_workspace(spark, "staged"))
    folder.create_temporary()
    return folder
