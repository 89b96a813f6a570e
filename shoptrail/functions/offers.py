"""Score a product block for a user bucket without materializing a row per user and item pair."""

import sys
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

OUTPUT_SCHEMA = "user_id string, product_id string, popularity double, score double"

_ARROW_SCHEMA = pa.schema(
    {
        "user_id": "string",
        "product_id": "string",
        "popularity": "double",
        "score": "double",
    }
)
_ROWS_PER_BATCH = 10_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_unmet(places: int, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the union of each user's top ``places`` unseen products by score and by popularity.

    ``rows`` must be sorted by ``user_id`` and ``product_id``. Rows with a null user come first and
    form the model. Only the model is held in memory; interactions and results stream in batches.

    A model row either sets the ``popularity`` of a product in the block, or adds ``weights`` to
    the scores of ``targets`` for users who interacted with its product. Targets are zero-based
    indices into the block's products in ascending order. Ties are broken by lowest product id.
    """
    model_batches = []
    for batch in rows:
        num_model_rows = batch["user_id"].null_count
        model_batches.append(batch.slice(0, num_model_rows))
        if num_model_rows < batch.num_rows:
            yield from _score_offers(
                pa.Table.from_batches(model_batches),
                places,
                chain([batch.slice(num_model_rows)], rows),
            )
            return


def _score_offers(
    model: pa.Table, places: int, interactions: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    catalog = model.select(["product_id", "popularity"]).drop_null()
    product_ids = catalog["product_id"].combine_chunks()
    popularity = catalog["popularity"].to_numpy()
    source_ids = pc.if_else(
        model["popularity"].is_null(), model["product_id"], None
    ).combine_chunks()
    offsets = np.append(0, pc.list_value_length(model["targets"]).fill_null(0)).cumsum()
    targets, weights = (
        pc.list_flatten(model[name]).to_numpy() for name in ("targets", "weights")
    )
    popularity_order = np.argsort(-popularity, kind="stable")

    def index_interactions(batch: pa.RecordBatch) -> Iterator[tuple]:
        indices = (
            pc.index_in(batch["product_id"], ids).to_pylist()
            for ids in (source_ids, product_ids)
        )
        return zip(batch["user_id"].to_pylist(), *indices)

    def recommend_for_user(user_id: str, history: Iterator[tuple]) -> Iterator[tuple]:
        scores, num_excluded = popularity.copy(), 0
        for _, source_idx, product_idx in history:
            if source_idx is not None:
                target_slice = slice(offsets[source_idx], offsets[source_idx + 1])
                np.add.at(scores, targets[target_slice], weights[target_slice])
            if product_idx is not None:
                scores[product_idx] = -np.inf
                num_excluded += 1
        popular_indices = popularity_order[: places + num_excluded]
        for product_idx in {
            *_top_k_indices(scores, places),
            *popular_indices[scores[popular_indices] >= 0][:places],
        }:
            yield user_id, product_idx, popularity[product_idx], scores[product_idx]

    histories = groupby(
        chain.from_iterable(map(index_interactions, interactions)), itemgetter(0)
    )
    rows = chain.from_iterable(
        recommend_for_user(user_id, history) for user_id, history in histories
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        user_ids, product_indices, *metrics = zip(*chunk)
        yield pa.record_batch(
            [user_ids, product_ids.take(np.array(product_indices)), *metrics],
            schema=_ARROW_SCHEMA,
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` non-negative scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else 0
    candidates = np.flatnonzero(scores >= max(threshold, 0))
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
