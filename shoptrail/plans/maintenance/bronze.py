"""Bronze maintenance: deduplication, merges from the topic, compaction and repair."""

import logging
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has
from shoptrail.functions.messages import decode_events
from shoptrail.functions.time import utc_date
from shoptrail.operators.expectations import DataQualityError
from shoptrail.operators.joins import lookup_join
from shoptrail.schemas import CATEGORIES, EVENT_SCHEMA, EVENT_FIELDS
from shoptrail.sources import dataset
from shoptrail.sources.files import Folder, require_disjoint_paths
from shoptrail.sources.tables import (
    create_table,
    read_table,
    replace_table,
    require_batch_table,
)
from shoptrail.sources.workspace import new_workspace, stage

log = logging.getLogger(__name__)

# Expected contents of the compacted copy, as DuckDB SQL. Its file count is not fixed.
ROWS_BY_DATE_SQL = """
SELECT timezone('UTC', event_time)::DATE AS event_date, count(*) AS stored_rows,
    count(DISTINCT event_id) AS event_ids, count(price) AS priced_rows,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM bronze_events
GROUP BY event_date
"""

DATE_PARTITION_COLUMNS = ["event_date"]

_EVENT_DETAILS = tuple(name for name in EVENT_FIELDS if name != "event_id")
_RECORD_ORDER = ("msg_time", "msg_partition", "msg_offset")


def get_partition_columns(spark: SparkSession, bronze_path: str) -> list[str]:
    """Return a bronze table's partition columns. Spark skips files outside partition folders."""
    folder = Folder(spark, bronze_path)
    if not folder.holds("*=*"):
        return []
    if not folder.holds("event_date=*") or folder.holds("event_date=*/*=*"):
        raise ValueError(f"{bronze_path} is divided by something other than event_date")
    return DATE_PARTITION_COLUMNS


def prepare_partitioned_write(
    events: DataFrame, partition_columns: list[str]
) -> DataFrame:
    """Add ``event_date`` and rebalance if the table is partitioned; see `get_partition_columns`."""
    if not partition_columns:
        return events
    return events.withColumn("event_date", utc_date("event_time")).hint(
        "rebalance", *partition_columns
    )


def deduplicate(events: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write one row per event id, with its number of ``copies``, and quarantine rows without an id.

    Keeps the earliest row. Ties are broken by the other columns in order, nulls last, so the
    result does not depend on input order or partitioning. Returns the stored deduplicated table.
    """
    sort_keys = (
        key
        for name in _EVENT_DETAILS
        for key in (F.isnull(name).alias(f"no_{name}"), name)
    )
    deduplicated = (
        events.filter(has("event_id"))
        .groupBy("event_id")
        .agg(F.min(F.struct(*sort_keys)).alias("first"), F.count("*").alias("copies"))
        .select("event_id", *(f"first.{name}" for name in _EVENT_DETAILS), "copies")
    )
    replace_table(events.filter(F.isnull("event_id")), quarantine_path)
    return replace_table(deduplicated, output_path)


@dataclass(frozen=True)
class MergeResult:
    """The events inserted by a merge, with record counts by outcome."""

    new_events: DataFrame
    inserted: int
    already_known: int
    without_id: int


def merge_new_events(records: DataFrame, bronze_path: str) -> MergeResult:
    """Append the first record of each event id that is not yet in the bronze table.

    Existing rows are not rewritten, and only their ids are read. The merge is idempotent: a retry
    skips whatever an earlier attempt appended. A compacted table keeps its date partitioning.
    """
    spark = records.sparkSession
    require_batch_table(spark, bronze_path)
    partition_columns = get_partition_columns(spark, bronze_path)

    existing_ids = (
        read_table(spark, bronze_path, EVENT_SCHEMA)
        .select("event_id")
        .dropna()
        .distinct()
    )
    first_record = F.min(F.struct(*_RECORD_ORDER, *_EVENT_DETAILS))
    unmatched = stage(
        decode_events(records, keep=_RECORD_ORDER)
        .groupBy("event_id")
        .agg(first_record.alias("first"), F.count("*").alias("records"))
        .join(existing_ids, "event_id", "anti")
        .select("event_id", "first.*", "records")
    )
    new_events = unmatched.filter(has("event_id")).select(
        *EVENT_FIELDS, "msg_partition", "msg_offset"
    )
    prepare_partitioned_write(
        new_events.select(*EVENT_FIELDS), partition_columns
    ).write.parquet(bronze_path, "append", partition_columns)

    inserted_count, null_id_count = unmatched.agg(
        F.count("event_id"),
        F.coalesce(F.sum(F.when(F.isnull("event_id"), F.col("records"))), F.lit(0)),
    ).first()
    duplicate_count = records.count() - inserted_count - null_id_count
    log.info(
        "%d records inserted, %d known, %d without id",
        inserted_count,
        duplicate_count,
        null_id_count,
    )
    return MergeResult(new_events, inserted_count, duplicate_count, null_id_count)


def compact_by_date(
    spark: SparkSession, bronze_path: str, output_path: str
) -> DataFrame:
    """Overwrite a copy of bronze partitioned by UTC event date, and return per-date statistics.

    Rebalancing writes a small partition as one file and splits a large one across tasks, targeting
    a file size of ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    require_disjoint_paths(spark, bronze_path, output_path)
    events = read_table(spark, bronze_path, EVENT_SCHEMA)
    compacted = replace_table(
        prepare_partitioned_write(events, DATE_PARTITION_COLUMNS),
        output_path,
        *DATE_PARTITION_COLUMNS,
    )

    expected_count = events.count()
    actual_count = compacted.count()
    if actual_count != expected_count:
        raise DataQualityError(
            f"{output_path} holds {actual_count} rows, but its source has {expected_count}"
        )
    date_stats = (
        compacted.groupBy("event_date", "_metadata.file_name")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count("price").alias("priced_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .groupBy("event_date")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("priced_rows").alias("priced_rows"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.count("*").alias("data_files"),
        )
    )
    id_counts = compacted.groupBy("event_date").agg(
        F.count_distinct("event_id").alias("event_ids")
    )
    count_columns = ("stored_rows", "event_ids", "priced_rows")
    return lookup_join(date_stats, id_counts, ["event_date"]).select(
        "event_date", *count_columns, "first_time", "last_time", "data_files"
    )


def _has_known_category() -> Column:
    return has("category") & F.col("category").isin(*CATEGORIES)


def get_most_frequent_categories(events: DataFrame) -> DataFrame:
    """Return each product's most frequent known category as ``usual_category``.

    Ties are broken alphabetically.
    """
    most_frequent = F.min(F.struct((-F.col("count")).alias("rank"), "category"))[
        "category"
    ]
    return (
        events.filter(has("product_id") & _has_known_category())
        .groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(most_frequent.alias("usual_category"))
    )


def repair_categories(events: DataFrame, output_path: str) -> DataFrame:
    """Write a copy of the events with missing and invalid categories repaired.

    Trims and lowercases the category, falling back to the product's most frequent one. A category
    that cannot be repaired is left unchanged. Returns one row per input row that needed repair.
    """
    normalized = F.translate(
        F.trim("category"), string.ascii_uppercase, string.ascii_lowercase
    )
    matched_category = F.when(normalized.isin(*CATEGORIES), normalized)
    method = F.when(matched_category.isNotNull(), "spelling").when(
        has("usual_category"), "product"
    )
    invalid_events = events.filter(~_has_known_category())
    repairs = stage(
        lookup_join(
            invalid_events, get_most_frequent_categories(events), ["product_id"], "left"
        ).select(
            *events.columns,
            F.coalesce(matched_category, "usual_category").alias("new_category"),
            method.otherwise("unresolved").alias("method"),
        )
    )
    repaired_events = repairs.withColumn(
        "category", F.coalesce("new_category", "category")
    )
    all_events = events.filter(_has_known_category()).unionByName(
        repaired_events.select(*events.columns)
    )
    replace_table(all_events, output_path)
    return repairs.select(
        "event_id",
        "product_id",
        F.col("category").alias("old_category"),
        "new_category",
        "method",
    )


def bronze_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of bronze without the duplicates from retries and replays."""
    root = new_workspace(spark, "deduplicated")
    return deduplicate(
        dataset.bronze(spark, data_dir), f"{root}/events", f"{root}/quarantine"
    )


def bronze_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new topic events into a working copy of bronze, and return the inserted events."""
    target_path = new_workspace(spark, "merged-bronze")
    create_table(dataset.bronze(spark, data_dir), target_path)
    return merge_new_events(dataset.topic(data_dir).read(spark), target_path).new_events


def bronze_compact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of bronze partitioned by date, and return per-date statistics."""
    return compact_by_date(
        spark, dataset.bronze_path(data_dir), new_workspace(spark, "compacted")
    )


def category_repair_from_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of bronze with missing and misspelt categories fixed, and return the repairs."""
    return repair_categories(
        dataset.bronze(spark, data_dir), new_workspace(spark, "repaired")
    )
