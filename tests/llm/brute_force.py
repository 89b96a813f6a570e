"""Brute-force reference implementations of the corpus operators."""

import os
import re
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def groups(
    ids: Sequence[int | None], are_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's id, its link count, and the minimum id in its connected component."""
    link_counts = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(
        [row for row, row_id in enumerate(ids) if row_id is not None], 2
    ):
        if are_linked(i, j):
            link_counts[i] += 1
            link_counts[j] += 1
            if j not in components[i]:
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    return [
        (ids[row], link_counts[row], min(ids[r] for r in components[row]))
        for row in range(len(ids))
    ]


def jaccard_classes(
    rows: Sequence[tuple], ngram: int = 5, threshold: float = 0.8
) -> list[tuple]:
    def extract_ngrams(text: str | None) -> set[str]:
        words = (text or "").lower().split()
        starts = range(max(len(words) - ngram + 1, min(len(words), 1)))
        return {" ".join(words[start : start + ngram]) for start in starts}

    def are_linked(i: int, j: int) -> bool:
        smaller, larger = sorted((ngram_sets[i], ngram_sets[j]), key=len)
        overlap = (
            len(smaller & larger) if len(smaller) >= threshold * len(larger) - 1 else 0
        )
        return (
            overlap > 0
            and overlap / (len(smaller) + len(larger) - overlap) >= threshold
        )

    ngram_sets = [extract_ngrams(text) for _, text in rows]
    assignments = groups([doc_id for doc_id, _ in rows], are_linked)
    return [
        (doc_id, min_id, n_links, doc_id == min_id)
        for doc_id, n_links, min_id in assignments
    ]


def cosine_groups(rows: Sequence[tuple], threshold: float = 0.93) -> list[tuple]:
    def normalize(vector: list | None) -> np.ndarray | None:
        values = np.array(vector or [0], np.float32).astype(float)
        is_valid = np.isfinite(values).all() and values.any()
        return values / np.linalg.norm(values) if is_valid else None

    def are_linked(i: int, j: int) -> bool:
        if rows[i][2] is None or rows[i][2] != rows[j][2]:
            return False
        left, right = unit_vectors[i], unit_vectors[j]
        comparable = left is not None and right is not None and len(left) == len(right)
        return comparable and left @ right >= threshold

    unit_vectors = [normalize(vector) for _, vector, _ in rows]
    assignments = groups([row[0] for row in rows], are_linked)
    return [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, n_links, min_id in assignments
    ]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def closest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum of the edit distance matrix's last row and its first index."""
    columns = np.arange(len(text) + 1)
    word_hashes = np.array([hash(word) for word in text], np.int64)
    row = np.zeros(len(text) + 1, int)
    for prefix_length, word in enumerate(pattern, 1):
        row = np.append(
            prefix_length,
            np.minimum(row[1:] + 1, row[:-1] + (word_hashes != hash(word))),
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min()), int(row.argmin())


@cache
def tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def token_ids(filename: str, text: str | None) -> list[int]:
    """Return the token ids of the full text, followed by the EOS id (1)."""
    return [*tokenizer(filename).encode(text or "", add_special_tokens=False).ids, 1]
