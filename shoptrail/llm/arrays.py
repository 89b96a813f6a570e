"""Ragged arrays stored as flat values and ``offsets``: row i is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import get_unset_defaults

SLICE_BYTES = 2 << 20
# Each running task holds several off-heap copies of a batch, so Spark's 64 MB default is too large.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}

TextKernel = Callable[[pa.Array], pa.Array]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to offsets into a flat array."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def element_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def unpack_binary(array: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's flat values, and their offsets."""
    if not len(array):
        return np.empty(0, dtype), sizes_to_offsets([])
    is_large = array.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(
        offsets, "i8" if is_large else "i4", array.offset + len(array) + 1
    )
    offsets = offsets[array.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and offsets. This is the inverse of `unpack_binary`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a list array from flat values and offsets, or from a matrix if offsets are omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.reshape(-1))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def iter_slices(array: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array at row boundaries into slices of about ``target_bytes``.

    Processing by slice bounds a task's memory by its longest row, regardless of Spark's batch size.
    """
    _, offsets = unpack_binary(array)
    starts = np.flatnonzero(
        np.diff((offsets[:-1] + 64 * np.arange(len(array))) // target_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(array)])
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Return valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def prefer_small_batches(spark: SparkSession) -> None:
    """Configure the session to use small Arrow batches, unless a batch size is already set.

    Plans are evaluated lazily, so the setting cannot be restored. It does not affect results.
    """
    for key, value in get_unset_defaults(spark, _SMALL_BATCH_CONF).items():
        spark.conf.set(key, value)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers would otherwise retain it between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_kernel(
    text: Column | str, kernel_factory: Callable[[], TextKernel], result_type: str
) -> Column:
    """Compute one value per text with a kernel that is built once per task and applied by slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [kernel(texts[row_slice]) for row_slice in iter_slices(texts)]
            )
        release_memory()

    prefer_small_batches(SparkSession.active())
    return F.arrow_udf(apply, result_type)(sanitize_utf8(text))
