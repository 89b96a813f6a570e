"""Spherical k-means for partitioning vectors into cells by cosine similarity."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.links import find_component_roots
from shoptrail.sources.workspace import ScratchSpace

_PRODUCT_ENTRIES = 1 << 22
_MULTIPLICATIONS_PER_TASK = 1e11


def fit_centroids(
    vectors: DataFrame,
    num_rows: int,
    dim: int,
    num_cells: int,
    samples_per_cell: int,
    iterations: int,
) -> np.ndarray:
    """Fit up to ``num_cells`` unit centroids to ``(digest, vector)`` rows of dimension ``dim``.

    Lloyd's algorithm runs on a hash-based sample of the ``num_rows`` input rows, with about
    ``samples_per_cell`` rows per cell. Tasks sum their vectors per cell, so only the centroids are
    collected to the driver.
    """
    sample_key = F.pmod(F.xxhash64("digest"), num_rows)
    sample_size = min(num_rows, num_cells * samples_per_cell)
    num_partitions = math.ceil(
        sample_size * num_cells * dim / _MULTIPLICATIONS_PER_TASK
    )
    with ScratchSpace() as scratch:
        sample = scratch.stage(
            vectors.filter(sample_key < sample_size).select("digest", "vector")
        )
        seeds = sample.orderBy("digest").limit(num_cells).toArrow()
        if not len(seeds):
            return np.ones((1, dim), np.float32)
        centroids = normalize_rows(arrays.to_matrix(seeds["vector"])).astype(np.float32)
        for _ in range(iterations):
            sparse_sums = (
                sample.repartition(num_partitions)
                .mapInArrow(
                    partial(_sum_vectors_by_cell, centroids), "entry long, total long"
                )
                .groupBy("entry")
                .sum("total")
                .toArrow()
            )
            cell_sums = np.zeros(centroids.shape)
            cell_sums.flat[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
            non_zero = cell_sums.any(axis=1)
            centroids[non_zero] = normalize_rows(cell_sums[non_zero])
    return centroids


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return each unit vector's top ``k`` centroid indices by cosine similarity, nearest first."""
    nearest = np.empty((len(unit_vectors), min(k, len(centroids))), np.int32)
    batch_size = max(_PRODUCT_ENTRIES // len(centroids), 1)
    for start in range(0, len(unit_vectors), batch_size):
        similarities = (
            unit_vectors[start : start + batch_size].astype(np.float32) @ centroids.T
        )
        for centroid_idx in nearest[start : start + batch_size].T:
            centroid_idx[:] = similarities.argmax(axis=1)
            similarities[np.arange(len(similarities)), centroid_idx] = -np.inf
    return nearest


def merge_similar_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Map each centroid to the minimum index in its connected component.

    Two centroids are linked if their cosine similarity is at least ``threshold``.
    """
    roots = np.arange(len(centroids))
    batch_size = max(_PRODUCT_ENTRIES // len(centroids), 1)
    for start in range(0, len(centroids), batch_size):
        src, dst = np.nonzero(
            centroids[start : start + batch_size] @ centroids[start:].T >= threshold
        )
        roots = find_component_roots(
            len(roots), roots[start + src], roots[start + dst]
        )[roots]
    return roots


def _sum_vectors_by_cell(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sparse per-cell vector sums, in fixed point so that addition is order-independent."""
    sums = np.zeros(centroids.shape, np.int64)
    for batch in batches:
        unit_vectors = normalize_rows(arrays.to_matrix(batch["vector"]))
        np.add.at(
            sums,
            find_nearest_centroids(unit_vectors, centroids, 1)[:, 0],
            (unit_vectors * 2**30).astype(np.int64),
        )
    flat_idx = np.flatnonzero(sums)
    yield pa.record_batch({"entry": flat_idx, "total": sums.flat[flat_idx]})
