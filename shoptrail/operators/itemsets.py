"""Frequent itemset mining that builds itemsets of any size one item at a time.

Frequent pairs are computed first. An itemset is then extended only with items from the same group
that form a frequent pair with each of its members, so the cost per group scales with the output
rather than the group size. Items are added from least to most frequent, which generates each
itemset once and leaves very popular items with almost no candidate extensions.

Each row of the search frontier counts the ``groups`` that contain ``items`` and could add any of
``extensions``. Groups with the same itemset and extensions are aggregated into one row.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.cooccurrence import find_frequent_pairs
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.workspace import stage

# Groups with more items than this are processed with joins to distribute the work across tasks.
LARGE_GROUP_ITEMS = 200


def find_frequent_itemsets(memberships_df: DataFrame, min_support: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support`` groups.

    Returns the sorted ``items`` and their support count in ``groups``.
    ``memberships_df`` must contain distinct (``group``, ``item``) rows and is read several times.
    """
    pairs_df = stage(find_frequent_pairs(memberships_df, min_support))
    candidates_df = stage(_get_extension_candidates(pairs_df))
    frontier_df = _extend_itemsets(
        _build_initial_frontier(memberships_df, candidates_df), candidates_df
    )

    itemset_dfs = [
        pairs_df.select(F.array("item", "other_item"), "shared").toDF("items", "groups")
    ]
    while True:
        extended_df = stage(
            _extend_itemsets(frontier_df, candidates_df)
            .groupBy("items", "extensions")
            .agg(F.sum("groups").alias("groups"))
        )
        support_df = extended_df.groupBy("items").agg(F.sum("groups").alias("groups"))
        itemset_dfs.append(support_df.filter(F.col("groups") >= min_support))
        extensible_df = extended_df.filter(F.size("extensions") > 0)
        if extensible_df.isEmpty():
            return reduce(DataFrame.unionByName, itemset_dfs).withColumn(
                "items", F.sort_array("items")
            )
        frontier_df = lookup_join(
            extensible_df, itemset_dfs[-1].select("items"), ["items"], "semi"
        )


def _get_extension_candidates(pairs_df: DataFrame) -> DataFrame:
    """For each item in a frequent pair, list the ``partners`` that follow it in frequency order."""
    in_frequency_order = F.col("size") <= F.col("other_size")
    pair_entries = F.array(
        F.struct(
            "item", F.when(in_frequency_order, F.col("other_item")).alias("later")
        ),
        F.struct(
            F.col("other_item").alias("item"),
            F.when(~in_frequency_order, F.col("item")).alias("later"),
        ),
    )
    exploded_df = pairs_df.select(F.inline(pair_entries))
    return exploded_df.groupBy("item").agg(F.collect_list("later").alias("partners"))


def _build_initial_frontier(
    memberships_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Build the initial frontier of single-item itemsets.

    Large groups are identified by row count and are never collected into a single array.
    """
    group_sizes_df = memberships_df.groupBy("group").count()
    large_groups_df = stage(
        group_sizes_df.filter(F.col("count") > LARGE_GROUP_ITEMS).select("group")
    )
    pruned_df = lookup_join(
        memberships_df, candidates_df.select("item"), ["item"], "semi"
    )
    small_groups_df = (
        lookup_join(pruned_df, large_groups_df, ["group"], "anti")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("item")).alias("extensions"))
        .filter(F.size("extensions") > 2)
        .withColumns({"items": F.slice("extensions", 1, 0), "groups": F.lit(1)})
    )
    frontier_df = _extend_itemsets(small_groups_df, candidates_df)
    if large_groups_df.isEmpty():
        return frontier_df

    large_group_items_df = stage(
        lookup_join(pruned_df, large_groups_df, ["group"], "semi")
    )
    extensions_df = lookup_join(large_group_items_df, candidates_df, ["item"]).select(
        "group", F.array("item").alias("items"), F.explode("partners").alias("item")
    )
    return frontier_df.unionByName(
        lookup_join(extensions_df, large_group_items_df, ["group", "item"], "semi")
        .groupBy("group", "items")
        .agg(
            F.sort_array(F.collect_list("item")).alias("extensions"),
            F.lit(1).alias("groups"),
        )
        .drop("group")
    )


def _extend_itemsets(frontier_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Extend itemsets by each possible item, pruning ``extensions`` to that item's ``partners``."""
    exploded_df = frontier_df.withColumn("item", F.explode("extensions"))
    return lookup_join(exploded_df, candidates_df, ["item"]).select(
        F.array_append("items", F.col("item")).alias("items"),
        F.array_intersect("extensions", "partners").alias("extensions"),
        "groups",
    )
