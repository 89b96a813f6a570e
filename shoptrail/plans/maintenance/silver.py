"""Silver maintenance: backfills and upserts from bronze, and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    aggregate_category_windows,
    flatten_windows,
)
from shoptrail.schemas import SILVER_SCHEMA
from shoptrail.sources import dataset
from shoptrail.sources.files import require_disjoint_paths
from shoptrail.sources.tables import create_table, read_silver, replace_table
from shoptrail.sources.workspace import new_workspace, stage


def backfill(
    events: DataFrame, silver_path: str, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Recompute and overwrite a silver table in batch, including late events and open windows."""
    return replace_table(aggregate_category_windows(events, windowing), silver_path)


def upsert_recount(
    silver: DataFrame,
    events: DataFrame,
    output_path: str,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Upsert aggregates recomputed from the events into silver, keyed by window and category.

    The result is written to a new location, so the old table stays readable even on failure.
    Returns the stored rows, each with its ``action``: replaced, inserted or kept.
    """
    merge_keys = ["start_time", "category"]

    def with_start_time(df: DataFrame) -> DataFrame:
        return df.select("*", "time_window.start_time")

    existing = with_start_time(silver)
    existing_keys = (
        existing.select(*merge_keys).distinct().withColumn("action", F.lit("replaced"))
    )
    recomputed = with_start_time(aggregate_category_windows(events, windowing))
    changes = stage(
        lookup_join(recomputed, existing_keys, merge_keys, "left").fillna(
            {"action": "inserted"}
        )
    )

    unchanged = lookup_join(
        existing, changes.select(*merge_keys), merge_keys, "anti"
    ).select(*SILVER_SCHEMA.names)
    merged = create_table(
        unchanged.union(changes.select(*SILVER_SCHEMA.names)), output_path
    )
    annotated = lookup_join(
        with_start_time(merged),
        changes.select(*merge_keys, "action"),
        merge_keys,
        "left",
    )
    return annotated.fillna({"action": "kept"}).drop("start_time")


def export_committed(
    spark: SparkSession, silver_path: str, export_path: str
) -> DataFrame:
    """Export a streaming silver table to plain Parquet; return row and event counts per category.

    Copying the folder is not enough: its commit log references files by absolute path, and a copy
    without the log also exposes files from uncommitted writes.
    """
    require_disjoint_paths(spark, silver_path, export_path)
    return (
        replace_table(read_silver(spark, silver_path), export_path)
        .groupBy("category")
        .agg(
            F.count("*").alias("exported_rows"),
            F.sum("event_count").alias("total_events"),
        )
    )


def silver_backfill_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze in batch, and return the stored windows."""
    rebuilt = backfill(
        dataset.bronze(spark, data_dir), new_workspace(spark, "backfill")
    )
    return flatten_windows(rebuilt)


def silver_upsert_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze aggregates into silver, keeping older history, and return the whole table."""
    silver = dataset.silver(spark, data_dir)
    events = dataset.bronze(spark, data_dir)
    return flatten_windows(
        upsert_recount(silver, events, new_workspace(spark, "patched-silver"))
    )
