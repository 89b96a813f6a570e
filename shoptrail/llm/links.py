"""Group similar rows from tiled comparisons without materializing pairs.

Rows with identical content form a class, which is compared through a single representative. A tile
compares two bounded blocks of representatives. For each row, it outputs the link count and the
minimum connected node within the tile, so its output is no larger than its input even if all rows
are linked.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import broadcast_if_small, lookup_join
from shoptrail.sources.workspace import ScratchSpace, stage

NODE_TYPE = "struct<id: long, content: long>"
TILE_SUMMARY_SCHEMA = f"node {NODE_TYPE}, links long, root {NODE_TYPE}"

_ARROW_NODE_TYPE = pa.struct({"id": pa.int64(), "content": pa.int64()})


def make_node_id(id_col: str, *content: Column | str) -> Column:
    """Build a node id that sorts by row id. A content hash distinguishes rows that share an id."""
    return F.struct(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(*content).alias("content")
    )


def exclude_nodes(df: DataFrame, node: Column, excluded: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``node`` with a materialized ``excluded`` table, keeping all columns."""
    keyed_rows = df.select(node.alias("node"), F.struct("*").alias("row"))
    return keyed_rows.join(
        broadcast_if_small(excluded.select("node")), "node", "anti"
    ).select("row.*")


def group_by_digest(members: DataFrame, *shared_cols: str) -> DataFrame:
    """Return the minimum ``node``, ``copies`` count and shared columns per non-null ``digest``."""
    return (
        members.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in shared_cols),
        )
    )


def replicate_to_tiles(df: DataFrame, other_blocks: Column | str) -> DataFrame:
    """Replicate each row to the tiles ``(low, high)`` pairing its block with ``other_blocks``."""
    exploded = df.withColumn("other", F.explode(other_blocks))
    block_cols = ("block", "other")
    return exploded.withColumns(
        {"low": F.least(*block_cols), "high": F.greatest(*block_cols)}
    ).drop("other")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair once."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    return left, right, (left[:, None] < right) | (low[0] != high[0])


def summarize_tile(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Build a tile's `TILE_SUMMARY_SCHEMA` table from its edges ``(src[i], dst[i])``."""
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    linked_idx = np.flatnonzero(link_counts)
    nodes = tile["node"].combine_chunks().cast(_ARROW_NODE_TYPE)
    order = np.lexsort([field.to_numpy() for field in reversed(nodes.flatten())])
    rank = np.argsort(order)
    roots = order[
        find_component_roots(len(tile), rank[src], rank[dst])[rank[linked_idx]]
    ]
    columns = (
        nodes.take(linked_idx),
        link_counts[linked_idx].astype(np.int64),
        nodes.take(roots),
    )
    return pa.table(columns, ["node", "links", "root"])


def resolve_duplicate_groups(
    members: DataFrame, classes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each member's ``node``, ``n_links`` and ``first``, its component's minimum node.

    Members of the same class are linked to each other. A member with a null digest is a singleton.
    Most groups fit within one tile, so connected components only runs on the roots of the rest. The
    result is staged.
    """
    nodes = summaries.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("least")
    )
    root_edges = lookup_join(summaries, nodes.drop("links"), ["node"]).select(
        "root", "least"
    )
    with ScratchSpace() as scratch:
        roots = connected_components(root_edges.toDF("node", "other"), scratch)
        node_roots = lookup_join(
            nodes, roots.withColumnRenamed("node", "least"), ["least"], "left"
        )
        groups = classes.join(node_roots, "node", "left").select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "least", "node").alias("first"),
        )
        return stage(
            lookup_join(
                members, groups.filter(F.col("n_links") > 0), ["digest"], "left"
            ).select(
                "node",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("first", "node").alias("first"),
            )
        )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's component, by union-find with path compression."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots
