"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import jobs, links
from shoptrail.llm.jaccard import JaccardJoin
from tests.comparison import assert_rows, to_tuples
from tests.llm import brute_force, samples
from tests.samples import read_file


def make_duplicate_heavy_corpus() -> list[tuple]:
    """Return many near and exact duplicates, overlapping windows, and texts sharing a passage."""
    rng = random.Random(1)
    original, shared_passage, window_source = (
        samples.random_words(rng, count) for count in (150, 80, 400)
    )
    texts = [
        *(
            samples.apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(120)
        ),
        *[samples.random_words(rng, 30)] * 150,
        *(window_source[start : start + 100] for start in range(0, 300, 8)),
        *(shared_passage + samples.random_words(rng, 25) for _ in range(60)),
    ]
    rng.shuffle(texts)
    return [(doc_id - 50, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)]
)
def test_banding_maximizes_rows_per_band_for_target_recall(threshold, recall):
    bands, rows_per_band = JaccardJoin(threshold=threshold, recall=recall).banding()
    assert (
        bands * rows_per_band <= 192
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )
    assert (
        1 - (1 - threshold ** (rows_per_band + 1)) ** (192 // (rows_per_band + 1))
        < recall
    )


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.1, most_hashes=8).banding()


def test_dense_clusters_and_edge_cases_match_brute_force(spark):
    distinct_words = [f"w{i}" for i in range(15)]
    edge_cases = [
        (1000, " ".join(distinct_words[:12])),
        (1001, " ".join(distinct_words[:14])),
        (1002, " ".join(distinct_words[:15])),
        (1003, "Only  three\nWORDS"),
        (1004, "only three words"),
        (1005, "three only words"),
        (1006, ""),
    ]
    rows = [
        *make_duplicate_heavy_corpus(),
        *edge_cases,
        *samples.make_edge_case_documents(2000),
    ]
    classes_df = JaccardJoin(block_documents=48).classes(
        samples.make_documents_df(spark, rows)
    )
    assert_rows(classes_df, brute_force.jaccard_classes(rows))
    # 8/10 shared n-grams meets the threshold and 8/11 does not; 10/11 connects 1002 transitively.
    expected = [
        (1000, 1),
        (1000, 2),
        (1000, 1),
        (1003, 1),
        (1003, 1),
        (1005, 0),
        (1006, 0),
    ]
    edge_cases_df = classes_df.filter(F.col("doc_id").between(1000, 1006)).orderBy(
        "doc_id"
    )
    assert to_tuples(edge_cases_df.select("class_id", "n_links")) == expected


def test_deduplicate_keeps_one_row_per_class_with_task_retries(spark):
    rng = random.Random(2)
    text_a = samples.random_prose(rng, 200)
    text_b = samples.random_prose(rng, 200)
    expected = [(1, text_a), (7, text_b), (8, None), (9, None), (None, text_a)]
    rows = [
        *expected,
        (1, text_a),
        (2, text_a.upper()),
        (7, text_a + " more"),
        (3, "less " + text_a),
    ]
    documents_df = samples.make_documents_df(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(
        samples.fail_first_attempt(documents_df)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "node"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_produces_no_classes(spark):
    assert JaccardJoin().classes(samples.make_documents_df(spark, [])).count() == 0


def test_summarize_tile_emits_one_row_per_linked_node():
    nodes = [{"id": row_id, "content": 0} for row_id in (9, 4, 7, 1, 5)]
    tile = pa.table({"node": nodes, "copies": [1, 10, 1, 1, 1]})
    summary = links.summarize_tile(tile, np.array([0, 0, 1, 2]), np.array([1, 2, 2, 4]))
    actual = [
        (node["id"], count, root["id"]) for node, count, root in to_tuples(summary)
    ]
    assert actual == [(9, 11, 4), (4, 2, 4), (7, 12, 4), (5, 1, 4)]


def test_sample_corpus_classes_match_brute_force(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_file(corpus_dir, "documents")]
    expected = brute_force.jaccard_classes(rows)
    assert len({text for _, text in rows}) > sum(
        is_representative for *_, is_representative in expected
    )
    assert_rows(jobs.near_duplicate_classes(spark, corpus_dir), expected)
