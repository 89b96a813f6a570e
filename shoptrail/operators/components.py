"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.workspace import ScratchSpace


def connected_components(
    edges_df: DataFrame, result_scratch: ScratchSpace | None = None
) -> DataFrame:
    """Find the connected components of undirected ``(node, other)`` edges, ignoring self-loops.

    Returns ``node``, the smallest node in its component as ``component``, and the component's
    ``size``. Each iteration merges every node into a nearby one chosen by a reseeded hash, which
    shrinks any graph by a constant factor on average. The number of iterations is therefore
    logarithmic even for a long chain, and each iteration is cheaper than the previous one.

    Only the table backing the result is retained after the call, in ``result_scratch`` if given.
    """
    with ScratchSpace() as scratch:
        label_mappings = []
        edges_df = scratch.stage(_normalize_edges(edges_df))
        while not edges_df.isEmpty():
            label_mappings.append(
                scratch.stage(_pick_labels(edges_df, seed=len(label_mappings)))
            )
            contracted_df = _relabel(
                _relabel(edges_df, "node", label_mappings[-1]),
                "other",
                label_mappings[-1],
            )
            previous_edges_df, edges_df = edges_df, scratch.stage(
                _normalize_edges(contracted_df)
            )
            scratch.release(previous_edges_df)
        labels_df = edges_df.limit(0).toDF("node", "label")
        if label_mappings:
            labels_df = label_mappings.pop()
            for mapping_df in reversed(label_mappings):
                labels_df = _relabel(mapping_df, "label", labels_df)
            labels_df = (result_scratch or ScratchSpace()).stage(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels_df, components_df, ["label"]).drop("label")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("node", "other")
    return (
        edges_df.filter(F.col("node") != F.col("other"))
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
        )
        .distinct()
    )


def _pick_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with its min-hash neighbour or that neighbour's own, whichever hashes lower.

    The first hop always leaves the node, so a star contracts in one iteration regardless of its
    centre's hash.
    """

    def hash_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("name")
        )

    bidirectional_df = edges_df.union(edges_df.select("other", "node"))
    one_hop_df = bidirectional_df.groupBy("node").agg(
        F.min(hash_sort_key("other"))["name"].alias("pick")
    )
    two_hop_df = lookup_join(one_hop_df, one_hop_df.toDF("pick", "next_pick"), ["pick"])
    label = F.least(hash_sort_key("pick"), hash_sort_key("next_pick"))["name"]
    return two_hop_df.select("node", label.alias("label"))


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("label").alias("_new")
    )
    joined_df = lookup_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_new", column)).drop("_new")
