"""Tests for benchmark decontamination against a brute-force edit distance reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import jobs
from shoptrail.llm.decontamination import EditMatcher, find_closest_passage
from tests.comparison import assert_rows, get_final_plan, to_tuples
from tests.llm import brute_force, samples
from tests.samples import read_file


def make_benchmark_df(spark, rows):
    return samples.table(spark, rows, "item_id long, text string")


def expected_matches(documents, items):
    for doc_id, text in documents:
        words = brute_force.tokenize_words(text)
        for item_id, item in dict.fromkeys(items):
            pattern = brute_force.tokenize_words(item)
            edits, end = brute_force.closest_passage(pattern, words)
            if len(pattern) >= 5 and edits <= len(pattern) // 5:
                yield doc_id, item_id, len(pattern), edits, end


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 4))
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert find_closest_passage(pattern, text) == brute_force.closest_passage(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_fuzzy_matching_agrees_with_brute_force(spark, block_bytes):
    rng = random.Random(7)
    originals = [
        samples.random_words(rng, count) for count in (5, 9, 10, 14, 20, 33, 70, 130)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(originals)]
    items += [
        items[0],
        (None, items[1][1]),
        (20, None),
        (21, ""),
        (22, "x"),
        (23, "ha " * 10),
    ]

    rows = samples.make_edge_case_documents(1000)
    for doc_id in range(120):
        item = rng.choice(originals)
        passage = samples.apply_random_edits(
            rng, item, rng.randrange(len(item) // 3 + 1)
        )
        prefix, suffix = (
            samples.random_words(rng, rng.choice([0, 1, 40])) for _ in range(2)
        )
        rows.append(
            (doc_id, rng.choice([" ", ",\n"]).join(prefix + passage + suffix).title())
        )
    fragments = " ".join(originals[4][:10]), " ".join(originals[4][10:])
    rows += [
        (200, "ha " * 5000),
        (201, fragments[0]),
        (202, fragments[1]),
        (None, items[2][1]),
    ]

    matcher = EditMatcher(block_bytes=block_bytes)
    documents_df = samples.make_documents_df(spark, rows)
    expected = list(expected_matches(rows, items))
    assert 40 < len({doc_id for doc_id, *_ in expected}) < 110
    assert_rows(
        matcher.matches(documents_df, make_benchmark_df(spark, items)), expected
    )

    clean_df = matcher.keep_clean(documents_df, make_benchmark_df(spark, items))
    assert clean_df.columns == documents_df.columns
    unmatched = [row for row in rows if not any(expected_matches([row], items))]
    assert_rows(clean_df.select("doc_id", "text"), unmatched)


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, "one two three four five")]
    assert (
        EditMatcher()
        .matches(samples.make_documents_df(spark, []), make_benchmark_df(spark, rows))
        .count()
        == 0
    )
    clean_df = EditMatcher().keep_clean(
        samples.make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert clean_df.count() == 1


def test_filtering_does_not_shuffle_documents(spark, corpus_dir):
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    clean_df = EditMatcher().keep_clean(
        documents_df, make_benchmark_df(spark, [(1, "one two three four five")])
    )
    assert "Exchange" not in get_final_plan(clean_df)


def test_detects_exact_matches_in_sample_corpus(spark, corpus_dir):
    def normalize_text(row):
        return f" {' '.join(brute_force.tokenize_words(row['text']))} "

    items = list(map(normalize_text, read_file(corpus_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_file(corpus_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = to_tuples(jobs.benchmark_contamination(spark, corpus_dir))
    assert sorted(row[0] for row in actual) == sorted(texts)
    assert (
        exact_match_ids
        and {doc_id for doc_id, _, _, edits in actual if edits == 0} == exact_match_ids
    )
    assert sum(contaminated for _, contaminated, *_ in actual) <= 1.1 * len(
        exact_match_ids
    )
