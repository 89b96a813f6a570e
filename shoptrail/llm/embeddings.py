"""Embedding-based near-duplicate removal, following SemDeDup (Abbas et al., 2023).

Spherical k-means partitions the vectors into cells, and vectors are compared only within a cell,
using matrix products of bounded blocks. Each vector is assigned to several nearest cells to catch
pairs across cell boundaries; a pair is counted only in its lowest shared cell. Large groups of
near-duplicates attract many centroids, so near-duplicate centroids are merged into one cell.
Oversized cells are split into tiles that run in parallel. Identical vectors are compared only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays, links
from shoptrail.llm.kmeans import (
    fit_centroids,
    merge_similar_centroids,
    find_nearest_centroids,
    normalize_rows,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.workspace import ScratchSpace

# Maximum number of entries in the centroid matrix (64 MB), which every task holds in memory.
CENTROID_ENTRIES = 1 << 24


@dataclass(frozen=True)
class CosineDeduplicator:
    """Links same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    There are no false positives, and a similar pair is missed only if its vectors share none of
    their ``cells_per_vector`` cells. The target cell size is ``cell_rows`` rows. Centroids are
    fitted on ``sample_per_cell`` vectors per cell, and then all vectors are assigned. Cells whose
    centroid similarity reaches the threshold are merged, regardless of the resulting size.
    """

    threshold: float = 0.93
    cells_per_vector: int = 4
    cell_rows: int = 768
    block_rows: int = 1024
    sample_per_cell: int = 64
    iterations: int = 4

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Assign each ``(vec_id, embedding, label)`` row to a duplicate group.

        The output has ``vec_id``, ``n_links`` (the number of other directly linked rows, including
        duplicates), ``component_id`` (the lowest id in the connected component) and ``kept`` (true
        for rows with that id). A row is never linked if its id or label is null, or if its vector
        is null, empty, zero, or contains null or non-finite values. Vectors of different dimensions
        are never linked. Other columns are ignored. Empty input returns no rows.
        """
        with ScratchSpace() as scratch:
            vectors_df = _prepare_vectors(embeddings)
            distinct_df = scratch.stage(
                links.group_by_digest(vectors_df, "label", "vector")
            )
            assigned_df = scratch.stage(
                distinct_df.withColumn("cells", self._cells(distinct_df)).drop("digest")
            )
            summaries_df = scratch.stage(self._compared(assigned_df, scratch))
            groups_df = links.resolve_duplicate_groups(
                vectors_df.select("node", "digest"), distinct_df, summaries_df
            )
        vec_id = F.col("node.id")
        component_id = F.col("first.id")
        return groups_df.select(
            vec_id.alias("vec_id"),
            "n_links",
            component_id.alias("component_id"),
            vec_id.eqNullSafe(component_id).alias("kept"),
        )

    def _cells(self, distinct_df: DataFrame) -> Column:
        """Assign cells to each ``vector``. Those not of the most common dimension go to cell 0."""
        dim_counts_df = distinct_df.groupBy(F.size("vector").alias("length")).count()
        dim, count = dim_counts_df.orderBy(F.desc("count"), "length").first() or (1, 0)
        if not count:
            return F.array(F.lit(0))
        target_cells = count * self.cells_per_vector / self.cell_rows
        top_k = self.cells_per_vector
        num_cells = math.ceil(min(target_cells, CENTROID_ENTRIES / dim))
        common_dim_df = distinct_df.filter(F.size("vector") == dim)
        centroids = fit_centroids(
            common_dim_df, count, dim, num_cells, self.sample_per_cell, self.iterations
        )
        centroid_to_cell = merge_similar_centroids(centroids, self.threshold)

        def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                matches_dim = pc.list_value_length(vectors).to_numpy() == dim
                cell_ids = np.zeros(
                    (len(vectors), min(top_k, len(centroids))), np.int32
                )
                if matches_dim.any():
                    normalized = normalize_rows(
                        arrays.to_matrix(vectors.filter(matches_dim))
                    )
                    cell_ids[matches_dim] = centroid_to_cell[
                        find_nearest_centroids(normalized, centroids, top_k)
                    ]
                yield arrays.to_list_array(cell_ids)

        return F.arrow_udf(assign, "array<int>")("vector")

    def _compared(self, assigned_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        cell_keys = ["label", "length", "cell"]
        exploded_df = assigned_df.withColumns(
            {"length": F.size("vector"), "cell": F.explode(F.array_distinct("cells"))}
        )
        sizes_df = exploded_df.groupBy(*cell_keys).agg(
            F.ceil(F.count("*") / self.block_rows).alias("blocks")
        )
        num_blocks = F.coalesce("blocks", F.lit(1))
        oversized_df = scratch.stage(sizes_df.filter(F.col("blocks") > 1))
        blocked_df = lookup_join(exploded_df, oversized_df, cell_keys, "left")
        blocked_df = blocked_df.withColumn(
            "block", F.pmod(F.xxhash64("node"), num_blocks)
        )
        threshold = self.threshold
        return (
            links.replicate_to_tiles(blocked_df, F.sequence(F.lit(0), num_blocks - 1))
            .groupBy(*cell_keys, "low", "high")
            .applyInArrow(
                lambda tile: _compare_tile(tile, threshold), links.TILE_SUMMARY_SCHEMA
            )
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``node``, ``label``, ``vector`` and a 128-bit ``digest`` (null for invalid rows)."""
    vector = F.col("embedding")
    # NaN sorts above infinity, and array_max and array_min skip nulls.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = F.isnotnull(F.get(F.sort_array(vector), 0))
    is_valid = has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    hashes = (
        F.xxhash64(F.lit(salt), "label", vector).alias(f"half_{salt}")
        for salt in range(2)
    )
    digest = F.when(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_valid, F.struct(*hashes)
    )
    node = links.make_node_id("vec_id", "label", vector).alias("node")
    return embeddings.select(
        node, digest.alias("digest"), "label", vector.alias("vector")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    left, right, pair_mask = links.split_tile(tile)
    normalized = normalize_rows(arrays.to_matrix(tile["vector"]))
    left_idx, right_idx = np.nonzero(
        pair_mask & (normalized[left] @ normalized[right].T >= threshold)
    )
    src, dst = left[left_idx], right[right_idx]

    cells = arrays.to_matrix(tile["cells"]).T
    already_counted = np.zeros(len(src), bool)
    for src_cells in cells[:, src]:
        already_counted |= (src_cells < tile["cell"][0].as_py()) & (
            cells[:, dst] == src_cells
        ).any(axis=0)
    return links.summarize_tile(tile, src[~already_counted], dst[~already_counted])
