"""Exact item co-occurrence counts, computed without exploding groups into pairs.

A bot session with a thousand products contains half a million pairs, so pairs are never exploded
into rows. Instead, the item-by-item matrix is partitioned into tiles. Each group contributes two
short lists of item indices to every tile it overlaps, tasks accumulate the counts in an array, and
each tile emits only the qualifying counts. Large groups span many tiles and popular items span many
shards of groups, so neither is concentrated in a single task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.tiles import (
    BLOCK_SIZE,
    PAIR_COUNTS_SCHEMA,
    PARTIAL_COUNTS_SCHEMA,
    make_tile_counter,
    make_tile_merger,
)
from shoptrail.functions.time import floor_div
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.sources.workspace import stage


def find_frequent_pairs(memberships_df: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs ``item`` < ``other_item`` that co-occur in at least ``min_support`` groups.

    ``shared`` counts their common groups; ``size`` and ``other_size`` count each item's own groups.
    ``memberships_df`` must contain distinct (``group``, ``item``) rows and is read twice.
    """
    pairs_df = _count_pairs(memberships_df, min_support, None)
    return pairs_df.select("item", "other_item", "shared", "size", "other_size")


def find_nearest_items(
    memberships_df: DataFrame, top_n: int, min_support: int
) -> DataFrame:
    """Return each item's ``top_n`` nearest neighbours by Jaccard ``similarity`` of their groups.

    Ties are broken by ``shared`` descending, then ``other_item`` ascending. ``place`` is 1-based.
    ``memberships_df`` must contain distinct (``group``, ``item``) rows and is read twice.
    """
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    candidates_df = _count_pairs(memberships_df, min_support, top_n).select(
        "item",
        "other_item",
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )
    order_by = [F.desc("similarity"), F.desc("shared"), "other_item"]
    return top_n_per_key(candidates_df, ["item"], order_by, top_n)


def _count_pairs(
    memberships_df: DataFrame, min_support: int, top_n: int | None
) -> DataFrame:
    # Codes increase in item order and start at a multiple of the block size in every partition.
    item_index_df = stage(
        memberships_df.groupBy("item")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_support)
        .orderBy("item")
        .withColumn("code", F.monotonically_increasing_id())
    )
    block = floor_div("code", BLOCK_SIZE).alias("block")
    blocks_df = item_index_df.groupBy(block).agg(
        F.array_sort(F.collect_list(F.struct("code", "size")))["size"].alias("sizes")
    )
    group_blocks_df = (
        lookup_join(memberships_df, item_index_df.drop("size"), ["item"])
        .groupBy("group", block)
        .agg(F.collect_list((F.col("code") % BLOCK_SIZE).cast("int")).alias("slots"))
    )

    num_shards = _shards_per_tile(item_index_df)
    shard = F.pmod(F.xxhash64("group"), F.lit(num_shards))
    has_pairs = (F.col("block") < F.col("other_block")) | (
        (F.col("block") == F.col("other_block")) & (F.size("slots") > 1)
    )
    partial_counts_df = (
        group_blocks_df.join(
            _add_other_prefix(group_blocks_df).withColumnRenamed(
                "other_group", "group"
            ),
            "group",
        )
        .filter(has_pairs)
        .select("block", "other_block", shard.alias("shard"), "slots", "other_slots")
        .groupBy("block", "other_block", "shard")
        .applyInArrow(
            make_tile_counter(min_support if num_shards == 1 else 1),
            PARTIAL_COUNTS_SCHEMA,
        )
    )
    pairs_df = (
        _enrich_pairs(partial_counts_df, blocks_df, "block")
        .groupBy("block", "other_block")
        .applyInArrow(make_tile_merger(min_support, top_n), PAIR_COUNTS_SCHEMA)
    )
    return _enrich_pairs(pairs_df, item_index_df, "code")


def _shards_per_tile(item_index_df: DataFrame) -> int:
    """Return the shard count that yields about two work units per shuffle partition."""
    num_blocks = max(1, math.ceil(item_index_df.count() / BLOCK_SIZE))
    num_partitions = int(
        item_index_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return math.ceil(2 * num_partitions / math.comb(num_blocks + 1, 2))


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _enrich_pairs(
    pairs_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    return lookup_join(
        lookup_join(pairs_df, lookup_df, [join_key]),
        _add_other_prefix(lookup_df),
        [f"other_{join_key}"],
    )
