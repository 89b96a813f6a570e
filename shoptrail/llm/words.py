"""Batch word tokenization, dictionary-encoded so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.arrays import to_list_array, sizes_to_offsets

NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
# 2^64 divided by the golden ratio, an odd number with well-distributed bits.
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The flattened words of a batch of texts, stored as ``indices`` into a ``vocabulary``."""

    vocabulary: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash per lowercased word, truncated to ``prefix_length`` if given."""
        normalized_words = pc.utf8_lower(self.vocabulary)
        if prefix_length is not None:
            normalized_words = pc.utf8_slice_codeunits(
                normalized_words, 0, prefix_length
            )
        return hash_words(normalized_words)[self.indices]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize texts on whitespace, preserving punctuation."""
    words, offsets = _flatten(pc.utf8_split_whitespace(texts))
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def extract_alphanumeric_words(texts: pa.Array) -> Words:
    """Extract alphanumeric words, treating all other characters as delimiters."""
    tokens = split_on_whitespace(texts)
    vocabulary, offsets = _flatten(
        pc.split_pattern_regex(tokens.vocabulary, NON_WORD_PATTERN)
    )
    token_parts = to_list_array(
        np.arange(len(vocabulary), dtype=np.int32), offsets
    ).take(tokens.indices)
    token_offsets = token_parts.offsets.to_numpy().astype(np.int64)
    return Words(
        vocabulary, token_parts.flatten().to_numpy(), token_offsets[tokens.bounds]
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _NGRAM_HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return ngram_hashes


def _flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists, returning their non-empty strings and the adjusted list offsets."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    return (
        strings.filter(is_non_empty),
        sizes_to_offsets(is_non_empty)[lists.offsets.to_numpy()],
    )
