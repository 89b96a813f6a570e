"""Bronze retention policy: erase dormant users' identifiers but keep their events."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.maintenance.bronze import (
    prepare_partitioned_write,
    get_partition_columns,
)
from shoptrail.schemas import EVENT_SCHEMA, EVENT_FIELDS
from shoptrail.sources import dataset
from shoptrail.sources.tables import (
    create_table,
    read_table,
    replace_table,
    get_stored_columns,
    versions_folder,
)
from shoptrail.sources.workspace import ScratchSpace, new_workspace

log = logging.getLogger(__name__)

RETENTION_CUTOFF = datetime(2026, 2, 16, tzinfo=UTC)
IDENTIFIERS = ("event_id", "user_id", "session_id")


@dataclass(frozen=True)
class ErasureResult:
    """Counts of affected users and rows. Identifiers are deliberately omitted."""

    users: int
    rows: int


def erase_dormant_users(
    spark: SparkSession, bronze_path: str, cutoff: datetime
) -> ErasureResult:
    """Null the identifiers in the rows of users with no event at or after the cutoff.

    Also applies to anonymous rows that share a session with such a user. No rows are deleted, so
    silver and gold do not change. The table is swapped only once its rewrite is complete. The old
    files move to its `versions_folder`, so the erasure is final only once that has been expired.
    """
    partition_columns = get_partition_columns(spark, bronze_path)
    if unknown_columns := set(get_stored_columns(spark, bronze_path)) - {
        *EVENT_FIELDS,
        *partition_columns,
    }:
        raise ValueError(
            f"no retention rule covers the columns {sorted(unknown_columns)} of {bronze_path}"
        )
    events = read_table(spark, bronze_path, EVENT_SCHEMA)
    identified = events.filter(_is_non_empty("user_id"))
    anonymous = events.filter(~_is_non_empty("user_id"))
    erased_flag = F.lit(True).alias("erased")
    with ScratchSpace() as scratch:
        dormant_users = scratch.stage(
            identified.groupBy("user_id")
            .agg(F.count("*").alias("rows"), F.max("event_time").alias("last_seen"))
            .filter(F.isnull("last_seen") | (F.col("last_seen") < cutoff))
        )
        user_count, user_row_count = dormant_users.agg(
            F.count("*"), F.sum("rows")
        ).first()
        if not user_count:
            return ErasureResult(0, 0)
        identified = lookup_join(
            identified,
            dormant_users.select("user_id", erased_flag),
            ["user_id"],
            "left",
        )
        sessions = identified.filter(
            has("erased") & _is_non_empty("session_id")
        ).select("session_id", erased_flag)
        anonymous = lookup_join(
            anonymous, scratch.stage(sessions.distinct()), ["session_id"], "left"
        )
        result = ErasureResult(
            user_count, user_row_count + anonymous.filter("erased").count()
        )

        masked_ids = {
            name: F.when(F.isnull("erased"), F.col(name)) for name in IDENTIFIERS
        }
        masked_events = (
            identified.union(anonymous).withColumns(masked_ids).drop("erased")
        )
        replace_table(
            prepare_partitioned_write(masked_events, partition_columns),
            bronze_path,
            *partition_columns,
        )
    log.info("erased %d users in %d rows", result.users, result.rows)
    return result


def _is_non_empty(column: str) -> Column:
    return has(column) & (F.col(column) != "")


def bronze_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users last seen before 16 February 2026 in a copy of bronze, and return it."""
    copy_path = new_workspace(spark, "erased-bronze")
    create_table(dataset.bronze(spark, data_dir), copy_path)
    # This job just created the copy, so its old files are safe to delete.
    old_versions = versions_folder(spark, copy_path)
    old_versions.create_temporary()
    erase_dormant_users(spark, copy_path, RETENTION_CUTOFF)
    old_versions.remove_temporary()
    return read_table(spark, copy_path, EVENT_SCHEMA)
