"""Arrow kernels that compute an item co-occurrence matrix, one square tile at a time.

An item is encoded as ``block * BLOCK_SIZE + slot``. A tile is indexed by a pair of blocks, and each
of its cells by a pair of slots. Each kernel streams its input and holds only its tile in memory.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BLOCK_SIZE = 1024
PARTIAL_COUNTS_SCHEMA = (
    "block long, other_block long, cells array<int>, counts array<long>"
)
PAIR_COUNTS_SCHEMA = "code long, other_code long, shared long"

_CELLS_PER_TILE = BLOCK_SIZE * BLOCK_SIZE
_INCREMENTS_PER_PASS = 1 << 21
_CELLS_PER_ROW = 1 << 16

GroupKey = tuple[pa.Scalar, ...]
Batches = Iterator[pa.RecordBatch]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_tile_counter(min_count: int) -> Callable[[GroupKey, Batches], Batches]:
    """Build a kernel that computes a tile's partial counts from ``slots`` and ``other_slots``.

    Counts below ``min_count`` are dropped, so it must be 1 unless the kernel receives all of the
    tile's groups.
    """

    def count_tile(key: GroupKey, batches: Batches) -> Batches:
        blocks = {"block": key[0].as_py(), "other_block": key[1].as_py()}
        tile = np.zeros(_CELLS_PER_TILE, dtype=np.int64)
        for batch in batches:
            for cells in _iter_cell_indices(batch["slots"], batch["other_slots"]):
                np.add.at(tile, cells, 1)

        frequent_cells = np.flatnonzero(tile >= min_count).astype(np.int32)
        if key[0] == key[1]:
            frequent_cells = frequent_cells[
                frequent_cells // BLOCK_SIZE < frequent_cells % BLOCK_SIZE
            ]
        for start in range(0, len(frequent_cells), _CELLS_PER_ROW):
            cells = frequent_cells[start : start + _CELLS_PER_ROW]
            yield pa.RecordBatch.from_pylist(
                [blocks | {"cells": cells, "counts": tile[cells]}]
            )

    return count_tile


def _iter_cell_indices(
    slots: pa.ListArray, other_slots: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield the flat cell indices to increment for a batch of groups, in chunks of bounded size."""
    rows = slots.flatten().to_numpy()
    columns = other_slots.flatten().to_numpy()
    heights = slots.value_lengths().to_numpy()
    widths = other_slots.value_lengths().to_numpy()
    row_widths = np.repeat(widths, heights)
    column_starts = np.repeat(np.cumsum(widths) - widths, heights)

    chunk_ids = np.cumsum(row_widths) // _INCREMENTS_PER_PASS
    for chunk in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(chunk_ids)) + 1):
        chunk_widths = row_widths[chunk]
        offsets = np.repeat(
            column_starts[chunk] - (np.cumsum(chunk_widths) - chunk_widths),
            chunk_widths,
        )
        yield np.repeat(rows[chunk] * BLOCK_SIZE, chunk_widths) + columns[
            offsets + np.arange(len(offsets))
        ]


def make_tile_merger(
    min_count: int, top_k: int | None
) -> Callable[[GroupKey, Batches], Batches]:
    """Build a kernel that sums a tile's partial counts and emits pairs reaching ``min_count``.

    If ``top_k`` is set, it emits only that many nearest neighbors for each item in either block.
    """

    def merge_tile(key: GroupKey, batches: Batches) -> Batches:
        tile = np.zeros(_CELLS_PER_TILE, dtype=np.int64)
        for batch in batches:
            cells, counts = (
                batch[name].flatten().to_numpy() for name in ("cells", "counts")
            )
            np.add.at(tile, cells, counts)
            sizes = [
                batch[name][0].values.to_numpy() for name in ("sizes", "other_sizes")
            ]
        tile[tile < min_count] = 0
        pair_counts = tile.reshape(BLOCK_SIZE, BLOCK_SIZE)[
            : len(sizes[0]), : len(sizes[1])
        ]
        offsets = [block.as_py() * BLOCK_SIZE for block in key]

        if top_k is None:
            yield _build_pair_batch(pair_counts, np.nonzero(pair_counts), *offsets)
            return
        if offsets[0] == offsets[1]:
            pair_counts = pair_counts + pair_counts.T
        else:
            yield _build_pair_batch(
                pair_counts.T,
                _top_k_similar(pair_counts.T, *sizes[::-1], top_k),
                *offsets[::-1]
            )
        yield _build_pair_batch(
            pair_counts, _top_k_similar(pair_counts, *sizes, top_k), *offsets
        )

    return merge_tile


def _top_k_similar(
    pair_counts: np.ndarray, row_sizes: np.ndarray, column_sizes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` cells by Jaccard similarity, then pair count, then column."""
    rows, columns = np.nonzero(pair_counts)
    intersection = pair_counts[rows, columns]
    similarity = intersection / (row_sizes[rows] + column_sizes[columns] - intersection)
    order = np.lexsort((-intersection, -similarity, rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices]


def _build_pair_batch(
    pair_counts: np.ndarray,
    cells: tuple[np.ndarray, ...],
    row_offset: int,
    column_offset: int,
) -> pa.RecordBatch:
    rows, columns = cells
    return pa.record_batch(
        {
            "code": rows + row_offset,
            "other_code": columns + column_offset,
            "shared": pair_counts[cells],
        }
    )
