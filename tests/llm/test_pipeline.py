"""Tests that each pipeline stage removes exactly the rows it is meant to filter out."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.types import StructType

import corpus_pipeline
from shoptrail.llm import corpus, jobs
from shoptrail.llm.packing import HarmonicPacker
from shoptrail.sources.workspace import stage
from tests.comparison import assert_rows
from tests.llm import brute_force, samples
from tests.samples import write_file


def write_corpus(folder, documents=(), labels=(), benchmark=()):
    extra_columns = ", ".join(
        f"{name} string" for name in samples.CONFLICTING_COLUMN_NAMES
    )
    tables = {
        "documents": (documents, f"doc_id long, text string, {extra_columns}"),
        "labels": (labels, "doc_id long, quality int, toxic int, text string"),
        "benchmark": (benchmark, "item_id long, text string, doc_id long"),
    }
    for name, (rows, ddl) in tables.items():
        schema = StructType.fromDDL(ddl)
        write_file(
            folder / f"{name}.parquet",
            (dict(zip(schema.names, r)) for r in rows),
            schema,
        )
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(15)

    def make_prose():
        return samples.random_prose(rng, rng.randrange(80, 300))

    benchmark_item = samples.random_prose(rng, 30)
    clean_rows = [
        *((n, make_prose()) for n in range(200)),
        (None, make_prose()),
        (200, None),
        (201, ""),
    ]
    rejected_by_stage = {
        "quality": [
            (n, samples.random_junk(rng, rng.randrange(80, 300)))
            for n in range(300, 360)
        ],
        "toxicity": [
            (n, samples.insert_insults(rng, make_prose())) for n in range(400, 480)
        ],
        "near_duplicates": [
            clean_rows[0],
            (500, clean_rows[1][1]),
            (501, clean_rows[2][1] + " One more."),
        ],
        "decontamination": [(600, f"{make_prose()} {benchmark_item} {make_prose()}")],
    }
    rows = [
        *clean_rows,
        *(row for rejected_rows in rejected_by_stage.values() for row in rejected_rows),
    ]
    labels = [(n, int(n // 100 != 3), int(n // 100 == 4)) for n in range(0, 480, 2)]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, benchmark_item)])

    documents_df = corpus.read_documents(spark, data_dir)
    remaining = Counter(rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filters:
        filtered_df = stage(apply_filter(spark, documents_df, data_dir))
        remaining -= Counter(rejected_by_stage[name])
        assert filtered_df.dtypes == documents_df.dtypes
        assert_rows(filtered_df.select("doc_id", "text"), remaining.elements())
        documents_df = filtered_df

    token_counts = [
        (n, len(brute_force.token_ids(jobs.PACKING_TOKENIZER, text)))
        for n, text in clean_rows
    ]
    assert_rows(
        pack(spark, documents_df, data_dir).groupBy("doc_id").sum("length"),
        token_counts,
    )


def test_output_preserves_all_tokens_and_assembles_into_sequences(spark, tmp_path):
    rng = random.Random(16)
    rows = [
        *enumerate(samples.random_prose(rng, count) for count in (5, 300, 700, 3000)),
        (4, None),
    ]
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    sequences = dict(
        HarmonicPacker().assemble(pieces_df).select("sequence_id", "ids").collect()
    )
    assert {len(ids) for ids in sequences.values()} == {4 * 2048}

    reconstructed = defaultdict(bytes)
    for piece in pieces_df.orderBy("start").collect():
        ids = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert (piece.ids, piece.ids_crc32) == (ids, zlib.crc32(ids))
        reconstructed[piece.doc_id] += ids
    token_ids_by_doc = {
        n: brute_force.token_ids(jobs.PACKING_TOKENIZER, text) for n, text in rows
    }
    assert reconstructed == {
        n: samples.as_bytes(ids) for n, ids in token_ids_by_doc.items()
    }


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert pieces_df.count() == 0 and {"doc_id", "sequence_id", "offset"} < set(
        pieces_df.columns
    )
