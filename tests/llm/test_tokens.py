"""Tests for tokenization, Huffman coding and lossless token store round trips."""

import heapq
import json
import random
from functools import cache
from itertools import accumulate, chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm import arrays, jobs
from shoptrail.llm.huffman import HuffmanCode, compute_code_lengths
from shoptrail.llm.token_store import TokenStore
from shoptrail.llm.tokens import Vocabulary, WordEncoder
from tests.comparison import assert_rows, to_tuples
from tests.llm import brute_force, samples
from tests.samples import read_file

TOKENIZER_FILE = jobs.STORAGE_TOKENIZER
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *"aZ7 \n\t\r.,'!<|\x00\x1c\x85\xa0\xe9\u0301\u03a3\u1680\u2003\u2028\u205f\u3000\u4e2d",
        *(
            "the",
            "'s",
            "'ll",
            "  ",
            " \n",
            "...",
            "<|endoftext|>",
            "<|startoftext|>",
            "\U0001f600",
        ),
    ]
)


@cache
def forgetful_encoder(file):
    return WordEncoder(Vocabulary.load(file, 1).definition, capacity=40)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("file", [jobs.PACKING_TOKENIZER, jobs.STORAGE_TOKENIZER])
@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    encoder = forgetful_encoder(file)
    assert encoder.wordwise
    assert encode_texts(encoder, texts) == [
        brute_force.token_ids(file, text)[:-1] for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Vocabulary.load(jobs.PACKING_TOKENIZER, 1).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition_json = json.dumps(definition)
    encoder = WordEncoder(definition_json)
    tokenizer = Tokenizer.from_str(definition_json)
    assert not encoder.wordwise
    assert encode_texts(encoder, ["a, b.\nc", ""]) == [
        tokenizer.encode("a, b.\nc").ids,
        [],
    ]


@settings(database=None, deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert (
        lengths @ counts == min_cost
        and lengths.max() <= max_bits
        and (0.5**lengths).sum() == 1
    )


def test_high_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(8).integers(0, 1000, 3000)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, 25) @ counts == cost
    with pytest.raises(ValueError, match="at most 11 bits"):
        compute_code_lengths(counts, 11)


def test_code_is_canonical_and_documents_are_byte_aligned():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2]), block_ids=2)
    encoded, offsets, checkpoints = code.encode(
        np.array([1, 4, 0, 3, 4]), np.array([0, 4, 5])
    )
    assert encoded[:3].tolist() == [0b0_10_110_11, 0b1_0000000, 0b10_000000]
    assert (offsets.tolist(), checkpoints.tolist()) == ([0, 2, 3], [0, 3, 0])
    assert code.decode(encoded, np.array([3]), np.array([2])).tolist() == [0, 3]


@pytest.mark.parametrize(("kinds", "most_bits"), [(1, 1), (40, 6), (40, 25)])
def test_blocks_decode_independently(kinds, most_bits):
    lengths = compute_code_lengths(2 ** np.arange(kinds), most_bits)
    assert lengths.max() == most_bits
    code = HuffmanCode(lengths, 10)
    ids = np.random.default_rng(9).integers(0, kinds, 1000)
    encoded, _, checkpoints = code.encode(ids, np.array([0, 1000]))
    decoded = code.decode(encoded, checkpoints[::-1], np.full(100, 10))
    assert np.array_equal(decoded.reshape(100, 10)[::-1].ravel(), ids)


def test_iter_slices_covers_all_rows_in_bounded_batches():
    rows = pa.array(["x" * size for size in (0, 900, 10, 5000, 0, 0, 300)])
    assert [(batch.start, batch.stop) for batch in arrays.iter_slices(rows, 1000)] == [
        (0, 2),
        (2, 4),
        (4, 7),
    ]


def sort_in_storage_order(documents):
    return sorted(
        documents,
        key=lambda row: (row[0] is not None, row[0] or 0, samples.checksum(row[1])),
    )


def assign_offsets(documents):
    offsets = accumulate((len(ids) for _, ids in documents), initial=0)
    return [
        (doc_id, start, samples.as_bytes(ids))
        for (doc_id, ids), start in zip(documents, offsets)
    ]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a multi-partition store written with task retries, and its expected documents in order."""
    rng = random.Random(10)
    rows = [
        (rng.randrange(-(2**62), 2**62), samples.random_prose(rng, n))
        for n in range(0, 900, 9)
    ]
    rows += samples.make_edge_case_documents(0)
    store = TokenStore(str(tmp_path_factory.mktemp("tokens")))
    input_df = samples.fail_first_attempt(samples.make_documents_df(spark, rows))
    store.write(
        input_df, Vocabulary.load(TOKENIZER_FILE, 1), 12, block_ids=32, part_ids=50_000
    )
    documents = [
        (doc_id, brute_force.token_ids(TOKENIZER_FILE, text)) for doc_id, text in rows
    ]
    return store, sort_in_storage_order(documents)


def test_store_round_trips_token_ids_in_document_order(spark, stored):
    store, documents = stored
    expected = assign_offsets(documents)
    assert_rows(store.read(spark), expected)

    files = sorted(Path(store.folder).glob("documents/part=*/*.parquet"))
    stored_offsets = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(files) > 2 and stored_offsets == [start for _, start, _ in expected]
    assert sum(file.stat().st_size for file in files) < 1.5 * sum(
        len(ids) for _, ids in documents
    )


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (1000, 1033), (5000, 150_000), (70, 70)]
)
def test_store_reads_arbitrary_token_ranges(spark, stored, start, stop):
    store, documents = stored
    expected_ids = list(chain.from_iterable(ids for _, ids in documents))[start:stop]
    chunks = sorted(to_tuples(store.read(spark, start, stop).drop("doc_id")))
    assert b"".join(ids for _, ids in chunks) == samples.as_bytes(expected_ids)


@pytest.mark.parametrize("crowded_id", [None, 0])
def test_skewed_doc_id_is_split_across_partitions_in_order(spark, tmp_path, crowded_id):
    rng = random.Random(16)
    doc_ids = [*[crowded_id] * 200, -(2**63), -1, 1, 256, 2**63 - 1]
    rows = [(doc_id, samples.random_prose(rng, 40)) for doc_id in doc_ids]
    store = TokenStore(str(tmp_path))
    store.write(
        samples.make_documents_df(spark, rows),
        Vocabulary.load(TOKENIZER_FILE, 1),
        part_ids=3000,
    )

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("documents/*/*.parquet")
    ]
    assert max(row_counts) < len(rows) / 3
    documents = [
        (doc_id, brute_force.token_ids(TOKENIZER_FILE, text)) for doc_id, text in rows
    ]
    assert_rows(store.read(spark), assign_offsets(sort_in_storage_order(documents)))


def test_read_detects_corruption(spark, stored, tmp_path):
    store, _ = stored
    spark.read.parquet(f"{store.folder}/code").write.parquet(f"{tmp_path}/code")
    # Deliberately corrupted: the first byte of every document is overwritten.
    corrupted_bits = F.overlay("bits", F.lit(b"\x00"), F.lit(1))
    corrupted_df = spark.read.parquet(f"{store.folder}/documents").withColumn(
        "bits", corrupted_bits
    )
    corrupted_df.write.parquet(f"{tmp_path}/documents")
    with pytest.raises(PySparkException, match="is damaged"):
        TokenStore(str(tmp_path)).read(spark).collect()


def test_empty_store_has_no_rows_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(str(tmp_path))
    empty_df = samples.make_documents_df(spark, [])
    store.write(empty_df, Vocabulary.load(TOKENIZER_FILE, 1))
    assert store.read(spark).count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(empty_df, Vocabulary.load(TOKENIZER_FILE, 1))


def test_store_round_trips_sample_corpus(spark, corpus_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_file(corpus_dir, "documents")
    )
    ids_per_doc = [brute_force.token_ids(TOKENIZER_FILE, text) for _, text in rows]
    documents = zip(rows, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc)
    expected = [
        (row[0], start, len(ids), samples.checksum(ids))
        for row, start, ids in documents
    ]
    assert_rows(jobs.stored_tokens(spark, corpus_dir), expected)
