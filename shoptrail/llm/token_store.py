"""On-disk storage for a tokenized corpus, Huffman-encoded using corpus-wide token frequencies.

A store is a directory with two Parquet tables. ``documents`` is partitioned by ``part`` and sorted
by ascending ``doc_id``. Its columns are ``doc_id``, ``start`` (the token offset in the corpus),
``n_tokens``, the encoded ``bits``, their ``checkpoints`` and the ``checksum`` of the raw token ids.
``code`` has one row with each token's code length and the number of tokens per block, which is
enough to rebuild a `HuffmanCode`. It is written last, so its presence marks the store as complete.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.huffman import HuffmanCode, compute_code_lengths
from shoptrail.llm.tokens import Vocabulary, select_id_and_text
from shoptrail.sources.tables import create_literal_df
from shoptrail.sources.workspace import ScratchSpace

TOKENS_PER_BLOCK = 256
TOKENS_PER_PARTITION = 1 << 24
# Once this limit is reached, partitions grow in size rather than in number.
MAX_PARTITIONS = 200_000

_CODEBOOK_SCHEMA = "lengths array<int>, block_ids int"
_TOKENIZED_SCHEMA = "doc_id long, checksum long, sort_key binary, size long, ids binary"
_ENCODED_SCHEMA = "doc_id long, start long, n_tokens long, checksum long, checkpoints array<long>, bits binary"
# Unsigned and big-endian, so bytewise comparison sorts documents the same way in Spark and NumPy.
_SORT_KEY_DTYPE = np.dtype([("has_id", "u1"), ("doc_id", ">u8"), ("checksum", ">u4")])
_SORT_KEY_BYTES_DTYPE = f"S{_SORT_KEY_DTYPE.itemsize}"


class _PartitionBounds(NamedTuple):
    """The first sort key and the starting token offset of each partition."""

    first_keys: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the tokenized corpus stored in ``folder``."""

    folder: str

    def write(
        self,
        documents_df: DataFrame,
        vocabulary: Vocabulary,
        max_code_length: int | None = None,
        block_ids: int = TOKENS_PER_BLOCK,
        part_ids: int = TOKENS_PER_PARTITION,
    ) -> None:
        """Tokenize and write ``(doc_id, text)`` rows. The directory must not contain a store yet.

        ``max_code_length`` bounds the size of the decoding table and defaults to two bits more than
        a raw token id needs. Texts are tokenized once and shuffled only after encoding.

        A null or empty text is stored as just the end-of-document token. Rows with null ids sort
        first. Rows with duplicate ids are all kept, ordered deterministically by content, and may
        span multiple partitions. Other columns are ignored. Texts are never truncated, and empty
        input produces an empty store.
        """
        vocab_size = vocabulary.size()
        dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
        tokenize = partial(_tokenized, vocabulary, dtype)
        with ScratchSpace() as scratch:
            tokens_df = select_id_and_text(documents_df).mapInArrow(
                tokenize, _TOKENIZED_SCHEMA
            )
            tokens_df = scratch.stage(tokens_df, compression="zstd")
            counts = _count_token_ids(tokens_df, dtype, vocab_size)
            parts = _compute_partition_bounds(tokens_df, part_ids)
            lengths = compute_code_lengths(
                counts, max_code_length or vocab_size.bit_length() + 2
            )
            encode = partial(
                _encode_batches, HuffmanCode(lengths, block_ids), dtype, parts
            )
            window = Window.partitionBy("part").orderBy(
                "doc_id", "checksum", "n_tokens"
            )
            running_total = F.sum("n_tokens").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            (
                tokens_df.mapInArrow(encode, f"{_ENCODED_SCHEMA}, part int")
                .repartitionById(max(len(parts.starts), 1), "part")
                .withColumn("start", F.col("start") + running_total - F.col("n_tokens"))
                .write.partitionBy("part")
                .parquet(f"{self.folder}/documents", compression="none")
            )
        codebook_df = create_literal_df(
            documents_df.sparkSession, [(lengths.tolist(), block_ids)], _CODEBOOK_SCHEMA
        )
        codebook_df.write.parquet(f"{self.folder}/code")

    def read(
        self, spark: SparkSession, start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` (little-endian uint32) for each document.

        Only tokens at corpus offsets in ``[start, stop)`` are returned, and only the blocks that
        contain them are decoded. A document that is read in full raises an error if its checksum
        does not match.
        """
        stop = np.iinfo(np.int64).max if stop is None else stop
        codebook = (
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{self.folder}/code").first()
        )
        code = HuffmanCode(np.array(codebook.lengths), codebook.block_ids)
        overlap = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) > start
        return (
            spark.read.schema(_ENCODED_SCHEMA)
            .parquet(f"{self.folder}/documents")
            .filter((F.col("start") < stop) & overlap)
            .mapInArrow(
                partial(_decode_batches, code, start, stop),
                "doc_id long, start long, ids binary",
            )
        )


def _tokenized(
    vocabulary: Vocabulary, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in vocabulary.encode(batches):
        checksums = _compute_checksums(token_ids, offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "checksum": checksums,
                "sort_key": _build_sort_keys(doc_ids, checksums),
                "size": np.diff(offsets),
                "ids": arrays.pack_binary(token_ids.astype(dtype), offsets),
            }
        )


def _build_sort_keys(doc_ids: pa.Array, checksums: np.ndarray) -> pa.Array:
    keys = np.empty(len(doc_ids), _SORT_KEY_DTYPE)
    keys["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    keys["doc_id"] = doc_ids.fill_null(0).to_numpy().view(np.uint64) ^ np.uint64(
        1 << 63
    )
    keys["checksum"] = checksums
    return arrays.pack_binary(
        keys.view(_SORT_KEY_BYTES_DTYPE), np.arange(len(keys) + 1)
    )


def _count_token_ids(tokens_df: DataFrame, dtype: str, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in arrays.iter_slices(batch["ids"]):
                counts += np.bincount(
                    arrays.unpack_binary(batch["ids"][rows], dtype)[0],
                    minlength=vocab_size,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    token_ids, totals = partial_counts_df.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[token_ids.to_numpy()] = totals.to_numpy()
    return counts


def _compute_partition_bounds(tokens_df: DataFrame, part_ids: int) -> _PartitionBounds:
    """Compute bounds for range partitions of about ``part_ids`` tokens each.

    Keys and sizes are collected in a single pass so that they are consistent.
    """
    sizes_df = tokens_df.select("sort_key", "size")
    total_tokens = sizes_df.agg(F.sum("size")).first()[0] or 1
    partition_stats = sorted(
        sizes_df.repartitionByRange(
            min(math.ceil(total_tokens / part_ids), MAX_PARTITIONS), "sort_key"
        )
        .groupBy(F.spark_partition_id().alias("partition"))
        .agg(F.min("sort_key"), F.sum("size"))
        .drop("partition")
        .collect()
    )
    first_keys = np.array(
        [bytes(key) for key, _ in partition_stats], _SORT_KEY_BYTES_DTYPE
    )
    return _PartitionBounds(
        first_keys, arrays.sizes_to_offsets([size for _, size in partition_stats])[:-1]
    )


def _encode_batches(
    code: HuffmanCode,
    dtype: str,
    parts: _PartitionBounds,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Huffman-encode documents and assign each to a ``part``.

    ``start`` is the partition's offset; the caller adds the document's offset within it.
    """
    for batch in batches:
        for rows in arrays.iter_slices(batch["ids"], arrays.SLICE_BYTES // 4):
            keys, _ = arrays.unpack_binary(
                batch["sort_key"][rows], _SORT_KEY_BYTES_DTYPE
            )
            token_ids, offsets = arrays.unpack_binary(batch["ids"][rows], dtype)
            data, byte_offsets, checkpoints = code.encode(token_ids, offsets)
            partition_ids = np.searchsorted(parts.first_keys, keys, side="right") - 1
            sizes = np.diff(offsets)
            block_offsets = arrays.sizes_to_offsets(code.blocks(sizes))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "start": parts.starts[partition_ids],
                    "n_tokens": sizes,
                    "checksum": batch["checksum"][rows],
                    "checkpoints": arrays.to_list_array(checkpoints, block_offsets),
                    "bits": arrays.pack_binary(data, byte_offsets),
                    "part": partition_ids.astype(np.int32),
                }
            )


def _decode_batches(
    code: HuffmanCode, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.iter_slices(batch["bits"], arrays.SLICE_BYTES // 2):
            yield _decode_range(code, batch[rows], start, stop)


def _decode_range(
    code: HuffmanCode, batch: pa.RecordBatch, start: int, stop: int
) -> pa.RecordBatch:
    data, byte_offsets = arrays.unpack_binary(batch["bits"])
    doc_starts = batch["start"].to_numpy()
    doc_sizes = batch["n_tokens"].to_numpy()
    doc_idx, block_idx = arrays.element_indices(code.blocks(doc_sizes))
    bit_offsets = byte_offsets[doc_idx] * 8 + batch["checkpoints"].flatten().to_numpy()
    block_starts = doc_starts[doc_idx] + block_idx * code.block_ids
    block_sizes = np.minimum(
        doc_sizes[doc_idx] - block_idx * code.block_ids, code.block_ids
    )
    in_range = (block_starts < stop) & (block_starts + block_sizes > start)
    token_ids = code.decode(data, bit_offsets[in_range], block_sizes[in_range]).astype(
        "<u4", copy=False
    )

    output_sizes = np.minimum(doc_starts + doc_sizes, stop) - np.maximum(
        doc_starts, start
    )
    if output_sizes.sum() < len(token_ids):
        token_block_idx, offsets_in_block = arrays.element_indices(
            block_sizes[in_range]
        )
        positions = block_starts[in_range][token_block_idx] + offsets_in_block
        token_ids = token_ids[(start <= positions) & (positions < stop)]
    offsets = arrays.sizes_to_offsets(output_sizes)
    is_corrupt = (output_sizes == doc_sizes) & (
        _compute_checksums(token_ids, offsets) != batch["checksum"].to_numpy()
    )
    if is_corrupt.any():
        raise ValueError(
            f"the document at position {doc_starts[is_corrupt][0]} is damaged"
        )
    columns = {"doc_id": batch["doc_id"], "start": np.maximum(doc_starts, start)}
    return pa.record_batch({**columns, "ids": arrays.pack_binary(token_ids, offsets)})


def _compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ids_uint32 = token_ids.astype("<u4", copy=False)
    return np.array(
        [zlib.crc32(ids_uint32[low:high]) for low, high in pairwise(offsets)], np.int64
    )
