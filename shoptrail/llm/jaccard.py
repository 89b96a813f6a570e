"""Jaccard similarity self-join of documents on their word n-grams, using MinHash LSH banding.

Documents that share a band hash are candidates, and every candidate pair is verified on its full
n-gram sets. Buckets are not capped and pairs are never materialized as rows: documents that share
buckets are grouped into bounded blocks, and each pair of blocks with a common bucket is verified as
one tile. A large cluster of near-duplicates is therefore spread over many tasks, and each set is
shuffled once per tile rather than once per pair or band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays, links
from shoptrail.llm.words import hash_ngrams, split_on_whitespace
from shoptrail.operators.joins import broadcast_if_small, lookup_join
from shoptrail.sources.workspace import ScratchSpace, stage

_SKETCH_SCHEMA = "digest binary, size long, bands array<long>"
# Above this many candidates per document, one matrix product is cheaper than pairwise intersection.
_SPARSE_CANDIDATES = 8
_MATRIX_COLUMNS = 2048
# After two propagation steps over shared buckets, nearly all documents in a group share one anchor.
_ANCHOR_STEPS = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Texts are lowercased and split on whitespace. A text with fewer than
    ``ngram`` words is treated as a single n-gram. Block sizes never affect the result.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    most_hashes: int = 192
    block_documents: int = 1024
    block_ngrams: int = 1_000_000

    def __post_init__(self) -> None:
        if not (self.ngram >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("need ngram >= 1, 0 < threshold <= 1 and 0 < recall < 1")

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that meet the recall with fewest false positives."""
        for rows in range(self.most_hashes, 0, -1):
            band_miss_prob = 1 - self.threshold**rows
            for bands in range(1, self.most_hashes // rows + 1):
                if 1 - band_miss_prob**bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.most_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Assign each ``(doc_id, text)`` row to a near-duplicate class.

        Returns ``doc_id``, ``class_id``, ``n_links`` and ``kept``. ``n_links`` counts the other
        rows that meet the threshold, including duplicate rows. ``class_id`` is the minimum id in
        the connected component, and ``kept`` flags the rows with that id. Rows with a null id or
        no words are never linked. Other columns are ignored. Texts are never truncated, and empty
        input returns no rows.
        """
        doc_id = F.col("node.id")
        class_id = F.col("first.id")
        return self._groups(documents).select(
            doc_id.alias("doc_id"),
            class_id.alias("class_id"),
            "n_links",
            doc_id.eqNullSafe(class_id).alias("kept"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row with the minimum id from each class, preserving all columns."""
        is_first = F.col("node") == F.col("first")
        duplicate_nodes = stage(
            self._groups(documents)
            .filter(F.col("n_links") > 0)
            .groupBy("node", is_first.alias("is_first"))
            .count()
            .filter(~F.col("is_first") | (F.col("count") > 1))
        )
        unique_rows = links.exclude_nodes(
            documents, _document_node_id(), duplicate_nodes
        )
        repeated_roots = duplicate_nodes.filter("is_first")
        if repeated_roots.isEmpty():
            return unique_rows
        keyed_rows = documents.select(_document_node_id(), F.struct("*").alias("row"))
        root_copies = keyed_rows.join(
            broadcast_if_small(repeated_roots), "node", "left_semi"
        )
        return unique_rows.union(root_copies.dropDuplicates(["node"]).select("row.*"))

    def _groups(self, documents: DataFrame) -> DataFrame:
        linkable_text = F.when(F.isnotnull("doc_id"), F.col("text"))
        texts = documents.select(_document_node_id(), linkable_text.alias("text"))
        kernel = partial(_compute_sketches, self.ngram, *self.banding())
        sketch = arrays.apply_text_kernel("text", lambda: kernel, _SKETCH_SCHEMA)
        with ScratchSpace() as scratch:
            sketches = texts.select("node", sketch.alias("sketch")).select(
                "node", "sketch.*"
            )
            members = scratch.stage(sketches)
            classes = links.group_by_digest(members, "size", "bands")
            classes = scratch.stage(classes.withColumn("rank", F.xxhash64("digest")))
            collisions = scratch.stage(_find_candidate_buckets(classes))
            candidates = scratch.stage(self._blocks(classes, collisions))
            summaries = scratch.stage(self._verified(texts, candidates, collisions))
            return links.resolve_duplicate_groups(members, classes, summaries)

    def _blocks(self, classes: DataFrame, collisions: DataFrame) -> DataFrame:
        """Assign each class that shares a bucket to a ``block`` containing its likely matches.

        Block assignment does not affect the links found; a good one only reduces the tile count.
        """
        anchors = collisions.groupBy("rank").agg(F.min("anchor").alias("anchor"))
        postings = collisions.drop("anchor")
        for _ in range(_ANCHOR_STEPS - 1):
            bucket_anchors = (
                postings.join(anchors, "rank").groupBy("bucket").min("anchor")
            )
            propagated = lookup_join(
                postings, bucket_anchors.toDF("bucket", "anchor"), ["bucket"]
            )
            anchors = propagated.groupBy("rank").agg(F.min("anchor").alias("anchor"))
        anchored = classes.join(anchors, "rank")
        load = F.greatest(
            F.count("*") / self.block_documents, F.sum("size") / self.block_ngrams
        )
        block_counts = anchored.groupBy("anchor").agg(F.ceil(load).alias("parts"))
        block = F.xxhash64("anchor", F.pmod("rank", "parts")).alias("block")
        return lookup_join(anchored, block_counts, ["anchor"]).select(
            "node", "rank", "copies", "bands", block
        )

    def _verified(
        self, texts: DataFrame, candidates: DataFrame, collisions: DataFrame
    ) -> DataFrame:
        """Replicate each n-gram set to the tiles where it has a candidate pair, and verify them."""
        postings = collisions.drop("anchor").join(
            candidates.select("rank", "block"), "rank"
        )
        bucket_blocks = postings.groupBy("bucket").agg(
            F.collect_set("block").alias("blocks")
        )
        candidate_blocks = (
            lookup_join(collisions, bucket_blocks, ["bucket"])
            .groupBy("rank")
            .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks"))
        )
        kernel = partial(_serialize_ngram_sets, self.ngram)
        candidate_ngrams = (
            texts.join(
                broadcast_if_small(candidates.select("node")), "node", "left_semi"
            )
            .dropDuplicates(["node"])
            .join(candidates.join(candidate_blocks, "rank"), "node")
            .withColumn(
                "ngrams", arrays.apply_text_kernel("text", lambda: kernel, "binary")
            )
        )
        threshold = self.threshold
        return (
            links.replicate_to_tiles(candidate_ngrams, "blocks")
            .drop("text", "rank", "blocks")
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _verify_tile(tile, threshold), links.TILE_SUMMARY_SCHEMA
            )
        )


def ngram_sets(texts: pa.Array, ngram: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct n-grams as sorted 64-bit hashes."""
    words = split_on_whitespace(texts)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, ngram)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= ngram:
            yield arrays.sorted_unique(ngram_hashes[start : stop - ngram + 1])
        else:
            yield hash_ngrams(word_hashes[start:stop], max(stop - start, 1))


def _document_node_id() -> Column:
    return links.make_node_id("doc_id", "text").alias("node")


def _find_candidate_buckets(classes: DataFrame) -> DataFrame:
    """Return a row per ``rank`` in each shared ``bucket``, with its minimum rank as ``anchor``."""
    postings = classes.select("rank", F.explode("bands").alias("bucket"))
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.min("rank").alias("anchor"), F.count("*").alias("classes"))
        .filter(F.col("classes") > 1)
    )
    return lookup_join(postings, shared_buckets.drop("classes"), ["bucket"])


def _compute_sketches(ngram: int, bands: int, rows: int, texts: pa.Array) -> pa.Array:
    """Compute the 128-bit digest (null if empty), size and band hashes of each n-gram set."""
    sets = list(ngram_sets(texts, ngram))
    sizes = np.array([len(ngrams) for ngrams in sets], np.int64)
    non_empty = sizes > 0
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = arrays.sizes_to_offsets(sizes)[:-1][non_empty]

    band_hashes = np.zeros((len(sets), bands), np.uint64)
    permuted = np.empty_like(values)
    for index in range(bands * rows):
        # Multiplying by an odd number permutes the hashes.
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", index) | 1), out=permuted
        )
        weight = np.uint64(xxhash.xxh64_intdigest(b"", index) | 1)
        band_hashes[non_empty, index // rows] += (
            np.minimum.reduceat(permuted, starts) * weight
        )

    digests = [
        xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None for ngrams in sets
    ]
    columns = (
        pa.array(digests, pa.binary()),
        sizes,
        arrays.to_list_array(band_hashes.view(np.int64)),
    )
    return pa.StructArray.from_arrays(columns, ["digest", "size", "bands"])


def _serialize_ngram_sets(ngram: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [ngrams.tobytes() for ngrams in ngram_sets(texts, ngram)], pa.binary()
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    left, right, pair_mask = links.split_tile(tile)
    ngrams, offsets = arrays.unpack_binary(tile["ngrams"].combine_chunks(), "u8")
    sizes = np.diff(offsets)

    band_match = np.zeros_like(pair_mask)
    for band in arrays.to_matrix(tile["bands"]).T:
        band_match |= band[left, None] == band[right]
    left_idx, right_idx = np.nonzero(pair_mask & band_match)
    src, dst = left[left_idx], right[right_idx]

    if len(src) <= _SPARSE_CANDIDATES * len(tile):
        sets = np.split(ngrams, offsets[1:-1])
        intersections = (
            np.intersect1d(sets[i], sets[j], assume_unique=True)
            for i, j in zip(src, dst)
        )
        overlaps = np.fromiter(map(len, intersections), np.int64, len(src))
    else:
        overlaps = _count_shared_ngrams(ngrams, sizes, left, right)[left_idx, right_idx]
    is_similar = overlaps / (sizes[src] + sizes[dst] - overlaps) >= threshold
    return links.summarize_tile(tile, src[is_similar], dst[is_similar])


def _count_shared_ngrams(
    ngrams: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared n-grams per left/right pair by matrix product. Not valid for self-pairs."""
    order = np.argsort(ngrams)
    is_repeat = np.diff(ngrams[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    row_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order[is_shared]]
    col_idx = np.cumsum(~equals_prev[is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_chunks = math.ceil((col_idx.max(initial=-1) + 1) / _MATRIX_COLUMNS)
    for start, stop in pairwise(
        np.searchsorted(col_idx, np.arange(num_chunks + 1) * _MATRIX_COLUMNS)
    ):
        incidence = np.zeros((len(sizes), _MATRIX_COLUMNS), np.float32)
        incidence[row_idx[start:stop], col_idx[start:stop] % _MATRIX_COLUMNS] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
