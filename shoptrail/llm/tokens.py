"""Text tokenization with the `tokenizers` library.

Most words in a corpus are repeats. If a tokenizer is known never to merge across word boundaries,
texts are split into words and each worker caches their token ids, encoding only cache misses.
"""

import json
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm import arrays
from shoptrail.llm.words import hash_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_CACHE_SIZE = 1_000_000

_MAX_CACHED_WORD_BYTES = 48
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 4096
# Tokenizer step types, mapped to the settings under which they process each word independently.
_WORD_LEVEL_STEPS = {
    "NFC": {},
    "Lowercase": {},
    "Replace": {"pattern": {"Regex": r"\s+"}, "content": " "},
    "ByteLevel": {"add_prefix_space": False},
    "Split": {
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
}
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id.

    The definition is serialized with each task, so executors do not need the tokenizer file.
    """

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def size(self) -> int:
        """Return the vocabulary size, defined as the highest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, flattened token ids and their offsets for each batch slice.

        Runs inside a task on the output of `select_id_and_text`. Each text is encoded in full
        without special tokens, then ``end_id`` is appended.
        """
        encoder = _get_worker_encoder(self)
        for batch in batches:
            for rows in arrays.iter_slices(batch["text"], _SLICE_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][rows])
                terminated_ids = np.insert(token_ids, offsets[1:], self.end_id)
                yield batch["doc_id"][rows], terminated_ids, offsets + np.arange(
                    len(offsets)
                )
            arrays.release_memory()


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    arrays.prefer_small_batches(documents_df.sparkSession)
    return documents_df.select(
        F.col("doc_id").cast("long"), arrays.sanitize_utf8("text").alias("text")
    )


class WordEncoder:
    """A tokenizer wrapper that caches up to ``capacity`` words without changing the output."""

    def __init__(self, definition: str, capacity: int = WORD_CACHE_SIZE) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.wordwise = _splits_at_word_boundaries(json.loads(definition))
        self._capacity = capacity if self.wordwise else 0
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        # Sorted word hashes, and the cache index of each corresponding word.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        data, offsets = arrays.unpack_binary(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self.wordwise
            else arrays.sorted_unique(offsets)
        )
        words = arrays.pack_binary(data, boundaries).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return token_ids.flatten().to_numpy(), token_offsets.astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, comparing bytes to rule out hash collisions."""
        hashes = hash_words(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        cache_idx = np.zeros(len(words), np.int32)
        is_cached = np.zeros(len(words), bool)
        if len(self._words):
            cache_idx = self._places.take(
                np.searchsorted(self._hashes, hashes), mode="clip"
            )
            is_cached = pc.equal(self._words.take(cache_idx), words).to_numpy(
                zero_copy_only=False
            )

        new_words = words.filter(~is_cached)
        new_ids = self._tokenized(new_words)
        token_ids = pa.concat_arrays([self._ids.take(cache_idx[is_cached]), new_ids])
        self._remember(new_words, hashes[~is_cached], new_ids)
        return token_ids.take(
            np.argsort(np.append(order[is_cached], order[~is_cached]))
        )

    def _tokenized(self, words: pa.Array) -> pa.Array:
        token_ids = [self._ids[:0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(token_ids)

    def _remember(
        self, words: pa.Array, hashes: np.ndarray, token_ids: pa.Array
    ) -> None:
        """Cache short words up to capacity, without eviction: frequent words tend to come first."""
        is_short = pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        to_cache = np.flatnonzero(is_short)[: self._capacity - len(self._words)]
        if len(to_cache):
            insert_idx = np.searchsorted(self._hashes, hashes[to_cache])
            self._hashes = np.insert(self._hashes, insert_idx, hashes[to_cache])
            self._places = np.insert(
                self._places, insert_idx, len(self._words) + np.arange(len(to_cache))
            )
            self._words = pa.concat_arrays(
                [self._words, words.take(to_cache)], pa.system_memory_pool()
            )
            self._ids = pa.concat_arrays(
                [self._ids, token_ids.take(to_cache)], pa.system_memory_pool()
            )


def _get_worker_encoder(vocabulary: Vocabulary) -> WordEncoder:
    """Return this worker's cached encoder, creating it if needed.

    This package is unpickled for every task, so the encoder is kept in a separate module.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    worker_state = sys.modules.setdefault(
        "shoptrail_worker", ModuleType("shoptrail_worker")
    )
    if getattr(worker_state, "definition", None) != vocabulary.definition:
        worker_state.encoder = WordEncoder(vocabulary.definition)
        worker_state.definition = vocabulary.definition
    return worker_state.encoder


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, starts of whitespace runs, and periods or commas after a letter."""
    candidates = np.flatnonzero((data <= ord(" ")) | (data | 2 == ord(".")))
    byte, prev_byte, prev2_byte = (
        data.take(candidates - lag, mode="clip") for lag in range(3)
    )
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    after_space = (prev_byte <= ord(" ")) | (prev_byte >= 0x80) & np.isin(
        prev2_byte, _UNICODE_SPACE_BYTES
    )
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_space & ~after_space | (byte > ord(" ")) & after_letter
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer encodes each `_find_word_boundaries` segment independently."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    normalizers = get_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        any(
            step["type"] == "Split" or step.get("use_regex")
            for step in pre_tokenizers[:1]
        )
        and all(
            step["type"] in _WORD_LEVEL_STEPS
            and _WORD_LEVEL_STEPS[step["type"]].items() <= step.items()
            for step in normalizers + pre_tokenizers
        )
        and not definition["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" \n.,")
            or any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            for token in definition["added_tokens"]
        )
    )
