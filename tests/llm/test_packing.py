"""Tests that sequence packing preserves every token, respects capacity, and limits padding."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from shoptrail.llm import jobs
from shoptrail.llm.packing import HarmonicPacker
from shoptrail.llm.tokens import Vocabulary
from shoptrail.sources.workspace import stage
from tests.llm import brute_force, samples
from tests.samples import read_file

TOKENIZER_FILE = jobs.PACKING_TOKENIZER


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, validating sequence ids, offsets and capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= capacity
    return sequences


@pytest.mark.parametrize(
    ("tokens", "lengths"),
    [
        (1, [1]),
        (1010, [1010]),
        (1025, [1024, 1]),
        (1500, [1024, 409, 67]),
        (2048, [2048]),
        (4097, [2048, 2048, 1]),
    ],
)
def test_document_is_split_only_to_avoid_overflow_or_excess_padding(tokens, lengths):
    assert HarmonicPacker().piece_lengths(tokens) == lengths


def test_padding_per_document_stays_within_budget():
    for n_tokens in range(1, 4200):
        lengths = HarmonicPacker().piece_lengths(n_tokens)
        assert sum(lengths) == n_tokens and len(lengths) <= n_tokens // 2048 + 4
        assert sum(2048 // (2048 // length) for length in lengths) <= 1.02 * n_tokens
        assert len(HarmonicPacker(padding=1).piece_lengths(n_tokens)) == -(
            -n_tokens // 2048
        )


def test_piece_count_of_full_sequences_matches_size_class(spark):
    lengths = [60] * 3 + [50] * 4 + [34] + [30] * 3000 + [9] * 12
    pieces_df = samples.table(spark, zip(lengths), "length long")
    sequences = validate_and_group_sequences(
        HarmonicPacker(100).place(pieces_df).collect(), 100
    ).values()
    layout_counts = Counter(
        tuple(100 // piece.length for piece in sequence_pieces)
        for sequence_pieces in sequences
    )
    assert layout_counts == {
        (1,): 3,
        (2, 2): 2,
        (3, 3, 3): 1000,
        (11,) * 11: 1,
        (2, 11): 1,
    }
    with pytest.raises(ValueError, match="from 1 to 50"):
        HarmonicPacker(50).place(pieces_df)


def test_assemble_preserves_edge_case_tokens_with_task_retries(spark):
    rng = random.Random(11)
    packer = HarmonicPacker(128)
    rows = [
        *((n, samples.random_prose(rng, n)) for n in range(150)),
        *samples.make_edge_case_documents(1000),
    ]
    documents_df = samples.fail_first_attempt(samples.make_documents_df(spark, rows))
    layout_df = stage(
        packer.place(packer.cut(documents_df, Vocabulary.load(TOKENIZER_FILE, 1)))
    )
    pieces = layout_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = brute_force.token_ids(TOKENIZER_FILE, text)
        lengths = packer.piece_lengths(len(ids))
        for start, length in zip(accumulate(lengths, initial=0), lengths):
            expected[
                doc_id, start, len(ids), samples.as_bytes(ids[start : start + length])
            ] += 1
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
        == expected
    )

    sequences = validate_and_group_sequences(pieces, 128)
    assembled = packer.assemble(layout_df, 7).collect()
    assert len(assembled) == len(sequences)
    for sequence in assembled:
        sequence_pieces = sequences[sequence.sequence_id]
        padding = samples.as_bytes([7] * (128 - sum(sequence.lengths)))
        assert (
            sequence.ids == b"".join(piece.ids for piece in sequence_pieces) + padding
        )
        assert sequence.doc_ids == [piece.doc_id for piece in sequence_pieces]


def test_empty_input_produces_no_pieces(spark):
    assert jobs.packing_layout(samples.make_documents_df(spark, [])).count() == 0


def test_sample_corpus_is_packed_losslessly_with_low_padding(spark, corpus_dir):
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()
    documents = read_file(corpus_dir, "documents")
    token_ids_by_doc = {
        row["doc_id"]: brute_force.token_ids(TOKENIZER_FILE, row["text"])
        for row in documents
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == samples.checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert packed_counts.total() > 0.97 * 2048 * len(
        validate_and_group_sequences(pieces, 2048)
    )
