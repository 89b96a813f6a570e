"""Benchmark decontamination by approximate string matching.

If an item is split into k + 1 segments, any passage within k edits contains one of them unchanged.
Segments are therefore matched exactly, and edit distance is computed only around the hits, using
the bit-parallel algorithm of Myers (JACM 1999). No match within the edit limit is missed.

An edit inserts, deletes or substitutes one word. Words are lowercased alphanumeric sequences, so
case, punctuation and whitespace are ignored. The items are shipped to the executors, so the
documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.words import extract_alphanumeric_words, hash_ngrams
from shoptrail.sources.workspace import ScratchSpace, stage

_MATCH_FIELDS = ("item_id", "item_words", "edits", "end_word")
_MATCHES_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
_FILTER_BITS = 20


@dataclass(frozen=True)
class EditMatcher:
    """Matches an n-word item to any passage within ``error_rate`` * n edits of it.

    Null items are skipped, as are items shorter than ``least_words`` words, which would match by
    chance. Items are deduplicated and searched in batches of about ``block_bytes``, with one pass
    over the documents per batch, so memory use is bounded for any benchmark size.
    """

    error_rate: float = 0.2
    least_words: int = 5
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not (0 <= self.error_rate < 1 and self.least_words >= 1):
            raise ValueError("need 0 <= error_rate < 1 and least_words >= 1")

    def matches(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per document ``(doc_id, text)`` and matching item ``(item_id, text)``.

        The output has ``doc_id``, ``item_id``, ``item_words``, ``edits`` (the minimum edit
        distance) and ``end_word`` (the exclusive end offset, in words, of the first best match).
        Null texts never match, null ids are passed through, and other columns are ignored. Texts
        are never truncated, duplicate documents are each reported, and the result is empty if
        either input is empty.
        """
        match_dfs = [
            stage(
                documents.select("doc_id", F.inline_outer(match_expr)).dropna(
                    subset="edits"
                )
            )
            for match_expr in self._searches(items)
        ]
        return reduce(DataFrame.union, match_dfs)

    def keep_clean(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item, preserving all columns."""
        scratch, previous_df = ScratchSpace(), documents
        for batch, match_expr in enumerate(self._searches(items)):
            if batch:
                documents = scratch.stage(documents)
                scratch.release(previous_df)
                previous_df = documents
            documents = documents.filter(F.size(match_expr) == 0)
        return documents

    def _searches(self, items: DataFrame) -> Iterator[Column]:
        """Yield one expression per item batch that finds its matches in a document's ``text``."""
        text = arrays.sanitize_utf8("text").alias("text")
        distinct_df = items.select(F.col("item_id").cast("long"), text).distinct()
        total_bytes = distinct_df.agg(F.sum(F.octet_length("text") + 8)).first()[0]
        num_batches = math.ceil((total_bytes or 1) / self.block_bytes)
        for batch in range(num_batches):
            table = distinct_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_batches) == batch
            ).toArrow()
            yield arrays.apply_text_kernel(
                "text", partial(_PieceIndex, self, table), _MATCHES_TYPE
            )


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage of ``text`` closest to ``pattern``.

    Each column of the edit distance matrix is stored as two bit vectors, marking its positive and
    negative vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    word_masks: dict[int, int] = defaultdict(int)
    for row, word in enumerate(pattern):
        word_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        best = min(best, (distance, end))
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return best


class _PieceIndex:
    """A hash index of the segments in a batch of items. Call it with texts to get their matches."""

    def __init__(self, matcher: EditMatcher, items: pa.Table) -> None:
        words = extract_alphanumeric_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._words = np.split(words.hashes(), words.bounds[1:-1])
        self._budgets = [
            math.floor(len(item) * matcher.error_rate + 1e-9) for item in self._words
        ]
        # Segment length -> segment hash -> list of (item index, word offset).
        self._pieces: dict[int, dict[int, list]] = defaultdict(
            lambda: defaultdict(list)
        )
        for item_idx, (hashes, max_edits) in enumerate(zip(self._words, self._budgets)):
            if len(hashes) >= matcher.least_words:
                offsets = (
                    len(hashes) * i // (max_edits + 1) for i in range(max_edits + 2)
                )
                for start, stop in pairwise(offsets):
                    segment_hash = hash_ngrams(hashes[start:stop], stop - start).item()
                    self._pieces[stop - start][segment_hash].append((item_idx, start))
        segment_hashes = [key for segments in self._pieces.values() for key in segments]
        self._known = np.sort(np.array(segment_hashes, np.uint64))
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._known >> np.uint64(64 - _FILTER_BITS)] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = extract_alphanumeric_words(texts)
        hashes = words.hashes()
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, hits in groupby(
            sorted(self._hits(hashes, words.bounds)), key=itemgetter(0)
        ):
            starts_by_item = defaultdict(set)
            for _, position, length, segment_hash in hits:
                for item_idx, offset in self._pieces[length].get(segment_hash, ()):
                    starts_by_item[item_idx].add(position - offset)
            text = hashes[words.bounds[row] : words.bounds[row + 1]]
            for item_idx, starts in starts_by_item.items():
                edits, end = self._verify(item_idx, text, sorted(starts))
                if edits <= self._budgets[item_idx]:
                    matches[row].append(
                        (self._ids[item_idx], len(self._words[item_idx]), edits, end)
                    )
        return pa.array(
            matches, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )

    def _hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, position, length, hash)`` for each word n-gram that matches a segment."""
        for length in self._pieces:
            ngrams = hash_ngrams(hashes, length)
            slots = (ngrams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
            candidates = np.flatnonzero(self._filter[slots])
            nearest = self._known.take(
                np.searchsorted(self._known, ngrams[candidates]), mode="clip"
            )
            hits = candidates[nearest == ngrams[candidates]]
            rows = np.searchsorted(offsets, hits, side="right") - 1
            columns = (
                rows,
                hits - offsets[rows],
                np.full(len(hits), length),
                ngrams[hits],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _verify(
        self, item_idx: int, text: np.ndarray, starts: list[int]
    ) -> tuple[int, int]:
        """Find the best match near the candidate starts, merging overlapping search windows."""
        pattern = self._words[item_idx].tolist()
        max_edits = self._budgets[item_idx]
        windows: list[list[int]] = []
        for start in starts:
            low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])
        passages = (
            find_closest_passage(pattern, text[low:high].tolist())
            for low, high in windows
        )
        return min(
            (edits, low + end) for (low, _), (edits, end) in zip(windows, passages)
        )
