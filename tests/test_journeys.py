"""Tests comparing product random walks with direct solutions of their linear systems."""

from collections import Counter
from itertools import pairwise

import numpy as np

from shoptrail.plans.analytics.journeys import (
    product_conversion_chance,
    product_pagerank,
)
from tests.comparison import assert_rows, to_tuples, run_sql


def count_transitions(data_dir, event_types):
    """Count transitions from each viewed product to a product, purchase (True) or exit (None)."""
    sql = f"""
        SELECT list(if(event_type = 'view', product_id, NULL)
            ORDER BY event_time, event_type DESC, event_id, product_id)
        FROM (SELECT DISTINCT * FROM bronze_events)
        WHERE event_type IN {event_types} AND session_id IS NOT NULL
            AND product_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY session_id
    """
    edges = Counter()
    for (session,) in to_tuples(run_sql(sql, data_dir)):
        states = [True if product is None else product for product in session]
        edges.update(edge for edge in pairwise([*states, None]) if edge[0] is not True)
    products = sorted({source for source, _ in edges})
    counts = [
        [edges[source, target] for target in (*products, True, None)]
        for source in products
    ]
    return products, np.array(counts, dtype=int).reshape(
        len(products), len(products) + 2
    )


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    products, counts = count_transitions(data_dir, ["view"])
    n, adjacency = len(products), counts[:, :-2]
    np.fill_diagonal(adjacency, 0)
    out_weight = adjacency.sum(axis=1)
    weights = np.where(out_weight[:, None] > 0, adjacency, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15) / max(n, 1)
    )
    assert_rows(
        product_pagerank(spark, data_dir), zip(products, out_weight.tolist(), scores)
    )


def test_conversion_chance_matches_purchase_absorption_probability(spark, data_dir):
    products, counts = count_transitions(data_dir, ["view", "purchase"])
    views = counts.sum(axis=1)
    purchases = counts[:, -2]
    probabilities = np.linalg.solve(np.diag(views) - counts[:, :-2], purchases)
    expected = zip(products, views.tolist(), purchases.tolist(), probabilities)
    assert_rows(product_conversion_chance(spark, data_dir), expected)
