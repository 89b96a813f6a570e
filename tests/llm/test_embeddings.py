"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math

import numpy as np

from shoptrail.llm import jobs
from shoptrail.llm.embeddings import CosineDeduplicator
from tests.comparison import assert_rows, to_tuples
from tests.llm import brute_force, samples
from tests.samples import read_file


def make_embeddings_df(spark, rows):
    return samples.table(spark, rows, "vec_id long, embedding array<float>, label int")


def random_vector_at_cosine(rng, unit_vector, cosine):
    """Return a random vector with exactly the given cosine similarity to `unit_vector`."""
    orthogonal = rng.normal(size=len(unit_vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def random_unit_vectors(rng, count, dimensions):
    vectors = rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_dense_clusters_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroid, duplicate, anchor, *unrelated = random_unit_vectors(rng, 60, 16)
    vectors = [
        *(
            random_vector_at_cosine(rng, centroid, 0.97) * rng.uniform(0.1, 9)
            for _ in range(90)
        ),
        *[duplicate] * 80,
        *(
            anchor,
            random_vector_at_cosine(rng, anchor, 0.9301),
            random_vector_at_cosine(rng, anchor, 0.9299),
            -anchor,
        ),
        *(duplicate * 1e-30, duplicate * 1e30),
        *unrelated,
    ]
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *([value] + [1.0] * 15 for value in (None, math.nan, -math.inf)),
    ]
    rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 1000)
    ]
    duplicate_values = duplicate.tolist()
    rows += [
        (-1, duplicate_values, 2),
        (-2, duplicate_values, None),
        (-3, duplicate_values, None),
        (None, duplicate_values, 1),
        rows[0],
    ]
    rows += [(2000, [1.0, 2.0], 1), (2001, [1.0, 2.1], 1), (2002, [1.0, 2.0, 0.0], 1)]

    deduplicator = CosineDeduplicator(cell_rows=100, block_rows=32, iterations=1)
    assert_rows(
        deduplicator.groups(make_embeddings_df(spark, rows)),
        brute_force.cosine_groups(rows),
    )


def test_recall_near_threshold_is_at_least_90_percent_with_many_cells(spark):
    rng = np.random.default_rng(2)
    pairs = [
        (vector, random_vector_at_cosine(rng, vector, 0.931))
        for vector in random_unit_vectors(rng, 1500, 64)
    ]
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(np.concatenate(pairs))
    ]
    actual = to_tuples(
        CosineDeduplicator(cell_rows=48).groups(make_embeddings_df(spark, rows))
    )
    linked = [
        (vec_id, n_links, component)
        for vec_id, n_links, component, _ in actual
        if n_links
    ]
    assert len(actual) == len(rows) and len(linked) >= 0.9 * len(rows)
    assert all(
        (n_links, component) == (1, vec_id // 2 * 2)
        for vec_id, n_links, component in linked
    )


def test_finds_all_links_in_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(3)
    centroid, *unrelated = random_unit_vectors(rng, 20_001, 64)
    near_duplicates = np.array(
        [random_vector_at_cosine(rng, centroid, 0.9875) for _ in range(10_000)]
    )
    link_counts = np.concatenate(
        [
            (chunk @ near_duplicates.T >= 0.93).sum(1) - 1
            for chunk in np.split(near_duplicates, 10)
        ]
    )
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate([*near_duplicates, *unrelated])
    ]
    groups_df = CosineDeduplicator().groups(make_embeddings_df(spark, rows))

    expected = [
        (vec_id, count, 0, vec_id == 0)
        for vec_id, count in enumerate(link_counts.tolist())
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(len(near_duplicates), len(rows))
    ]
    assert_rows(groups_df, expected)


def test_empty_input_produces_no_groups(spark):
    assert CosineDeduplicator().groups(make_embeddings_df(spark, [])).count() == 0


def test_sample_embedding_groups_match_brute_force(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_file(corpus_dir, "embeddings")]
    assert_rows(
        jobs.embedding_duplicates(spark, corpus_dir), brute_force.cosine_groups(rows)
    )
