"""Canonical, length-limited Huffman coding of token ids, vectorized across documents."""

from functools import cached_property

import numpy as np

from shoptrail.llm import arrays

# A code must fit in a four-byte window regardless of its starting bit offset.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (JACM 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids].astype(np.int64)

    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used_ids))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codes ordered by length and then by token id.

    Each document is byte-aligned and written most significant bit first. Its checkpoints are the
    bit offsets of every ``block_ids``-th code, so each block can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths = lengths.astype(np.uint8)
        self.block_ids = block_ids
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_code_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Number of maximum-length bit patterns that have each code as a prefix.
        self._spans = 1 << self._longest - lengths[self._in_code_order].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each token id, left-aligned in 64 bits."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_code_order] = arrays.sizes_to_offsets(self._spans)[:-1]
        return codes << np.uint64(64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each maximum-length bit pattern to ``id << 5 | length``."""
        entries = self._in_code_order << 5 | self.lengths[self._in_code_order]
        return np.repeat(entries.astype(np.uint32), self._spans)

    def blocks(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each document, given its token count."""
        return -(-sizes // self.block_ids)

    def encode(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty documents, returning bytes, byte offsets and flattened checkpoints."""
        lengths = self.lengths[token_ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        lengths[offsets[1:] - 1] += (-arrays.row_sums(lengths, offsets) % 8).astype(
            np.uint8
        )
        bit_offsets = arrays.sizes_to_offsets(lengths)

        # Merge codes starting in the same 32-bit word in 64 bits, as they may overlap the next one.
        shifted = self._codes[token_ids] >> (bit_offsets[:-1] & 31).view(np.uint64)
        word_starts = np.flatnonzero(np.diff(bit_offsets[:-1] >> 5, prepend=-1))
        merged = np.bitwise_or.reduceat(shifted, word_starts)
        words = np.zeros(len(merged) + 1, np.uint32)
        words[:-1] = merged >> np.uint64(32)
        words[1:] |= merged.astype(np.uint32)

        doc_idx, block_idx = arrays.element_indices(self.blocks(np.diff(offsets)))
        checkpoints = (
            bit_offsets[offsets[doc_idx] + block_idx * self.block_ids]
            - bit_offsets[offsets[doc_idx]]
        )
        return (
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] >> 3,
            checkpoints,
        )

    def decode(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at ``bit_offsets``, with token counts ``sizes``, into a flat id array.

        All blocks are decoded in lockstep, with one table lookup per token.
        """
        padded = np.append(data, np.zeros(3, np.uint8))
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        longest_first = np.argsort(-sizes, kind="stable")
        bit_offsets = bit_offsets[longest_first]
        out_offsets = arrays.sizes_to_offsets(sizes)[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )

        token_ids = np.empty(sizes.sum(), np.uint32)
        for step, num_active in enumerate(active_counts.tolist()):
            cursors = bit_offsets[:num_active]
            # Corrupt input may point past the end; clipping yields wrong ids rather than an error.
            window = windows.take(cursors >> 3, mode="clip") << (cursors & 7).astype(
                np.uint32
            )
            entries = self._table.take(window >> 32 - self._longest, mode="clip")
            token_ids[out_offsets[:num_active] + step] = entries >> 5
            cursors += entries & 31
        return token_ids
