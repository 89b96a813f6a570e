"""Skew-tolerant join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps the broadcast hash table under 100 MB for rows with a few fixed-width columns.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join against a lookup table with at most one row per join key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits skewed partitions. Skew handling only applies to a join with its own shuffles,
    which a plain equi-join lacks when adjacent to an aggregation on the same keys. Null-safe keys
    are partitioned differently from any aggregation, so this join always gets its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width keys if it is within ``max_rows``.

    AQE would only detect that the table is small after shuffling the other side of the join.
    """
    return F.broadcast(keys_df) if keys_df.count() <= max_rows else keys_df
