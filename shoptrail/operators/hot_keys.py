"""Detection and isolation of hot keys that have too many rows for a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_SHARE = 0.001
# Row counts at which a key, or one slice of a key, is worth distributing across multiple tasks.
HOT_KEY_ROWS = 20_000
SKEWED_SLICE_ROWS = 20_000
# Keys with more rows than this are never processed by a single task.
TASK_ROWS = 1_000_000
MOST_LISTED_KEYS = 1000


class KeySplit(NamedTuple):
    """Rows split into ordinary keys and hot keys. ``hot`` is None if there are no hot keys.

    ``crowded`` is true if at least one hot key would still be skewed across the proposed slices.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    crowded: bool


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], slice_expr: Column
) -> KeySplit:
    """Separate the rows of hot keys and check whether ``slice_expr`` distributes them evenly.

    Key sizes are estimated from a sample, which only affects the side a key is assigned to: every
    row appears on exactly one side, along with all other rows for its key. If there are too many
    oversized keys to collect, all rows are treated as hot.
    """
    key_hash = F.xxhash64(*keys)
    hot_key_stats = (
        rows.sample(SAMPLED_SHARE, seed=0)
        .groupBy(key_hash.alias("key"), slice_expr.alias("slice"))
        .agg((F.count("*") / SAMPLED_SHARE).alias("rows"))
        .groupBy("key")
        .agg(F.sum("rows").alias("size"), F.max("rows").alias("largest_slice"))
        .filter(F.col("size") >= HOT_KEY_ROWS)
        .orderBy(F.desc("size"))
        .limit(MOST_LISTED_KEYS)
        .collect()
    )
    if not hot_key_stats:
        return KeySplit(rows, None, False)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    has_skewed_slices = any(
        row.largest_slice >= max(SKEWED_SLICE_ROWS, row.size / num_partitions)
        for row in hot_key_stats
    )
    if len(hot_key_stats) == MOST_LISTED_KEYS and hot_key_stats[-1].size > TASK_ROWS:
        return KeySplit(rows.limit(0), rows, has_skewed_slices)
    is_hot = key_hash.isin([row.key for row in hot_key_stats])
    return KeySplit(rows.filter(~is_hot), rows.filter(is_hot), has_skewed_slices)
