"""Document quality scoring with a Bradley-Terry ranking model.

A document's raw score (``merit``) is a weighted sum of its text features, and the probability that
one document is preferred to another is the logistic function of their raw score difference.
Pairwise comparisons do not determine an intercept, so the decision threshold is set at a quantile
of the raw scores of the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.calibration import ScoreHistogram, sample_by_label
from shoptrail.llm.links import make_node_id, exclude_nodes
from shoptrail.llm.words import hash_ngrams, split_on_whitespace
from shoptrail.sources.workspace import stage

# The fraction of a text's words matching each pattern is used as a feature.
WORD_SHAPE_PATTERNS = {
    "plain": r"^\pL\p{Ll}*[.,;:?!]?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "numeric": r"\pN",
    "only symbols": r"^[^\pL\pN]+$",
    "ends in symbols": r"[^\pL\pN]{2}$",
    "ends a sentence": r"[\pL\pN][.?!]$",
    "overlong": r"^.{25}",
}
# Word n-gram sizes used to measure repetition.
REPETITION_NGRAM_SIZES = (1, 2, 5)
# Each ratio is clipped at each of these limits, so that its effect can be non-linear.
RATIO_LIMITS = (0.05, 0.15, 0.4, 1.0)
NUM_FEATURES = (len(WORD_SHAPE_PATTERNS) + len(REPETITION_NGRAM_SIZES) + 1) * len(
    RATIO_LIMITS
) + 3

SAMPLE_PER_LABEL = 10_000
MAX_PAIRS = 100_000
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model over the features from `extract_text_features`."""

    weights: tuple[float, ...] = (0.0,) * NUM_FEATURES

    @classmethod
    def from_preferences(
        cls, documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
    ) -> "QualityRanker":
        """Fit a ranker on at most ``max_pairs`` distinct ``(better_id, worse_id)`` pairs.

        Pairs that reference a missing document are ignored. With no pairs, all raw scores are 0.
        """
        id_cols = ("better_id", "worse_id")
        sample = preferences.select(*id_cols).dropna().distinct()
        sample = sample.orderBy(F.xxhash64(*id_cols)).limit(max_pairs)
        sampled_ids = F.broadcast(
            sample.select(F.explode(F.array(*id_cols)).alias("doc_id"))
        )
        ids, features = _collect_features(
            documents.join(sampled_ids, "doc_id", "left_semi"), "doc_id"
        )
        pairs = np.array(sample.collect(), np.int64).reshape(-1, 2)
        better_idx, worse_idx = np.searchsorted(
            ids, pairs[np.isin(pairs, ids).all(axis=1)]
        ).T
        return cls(tuple(fit_bradley_terry(features[better_idx] - features[worse_idx])))

    @classmethod
    def from_labels(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_per_label: int = SAMPLE_PER_LABEL,
        max_pairs: int = MAX_PAIRS,
    ) -> "QualityRanker":
        """Fit a ranker on random pairs that prefer a document labelled 1 to one labelled 0.

        Pairs are sampled from at most ``max_per_label`` documents of each label.
        """
        sample = sample_by_label(documents, labels, max_per_label)
        targets, features = _collect_features(sample, "label")
        positives = features[targets == 1]
        negatives = features[targets == 0]
        num_pairs = min(max_pairs, len(positives) * len(negatives))
        rng = np.random.default_rng(0)
        return cls(
            tuple(
                fit_bradley_terry(
                    rng.choice(positives, num_pairs) - rng.choice(negatives, num_pairs)
                )
            )
        )

    def merit(self, text: Column | str) -> Column:
        """Compute the raw score of each full text, treating null as empty."""
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array((extract_text_features(texts) * weights).sum(axis=1))

        return arrays.apply_text_kernel(text, lambda: score_batch, "double")


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    ranker: QualityRanker | None = None,
    rejection_rate: float | None = None,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Score and classify the quality of each ``(doc_id, text)`` row.

    Returns ``doc_id``, ``merit``, ``score``, ``predicted`` and the pass-through ``carry`` columns.

    The threshold is the ``rejection_rate`` quantile of all raw scores. It defaults to the quantile
    that best matches ``labels`` ``(doc_id, label)``, which are also used to fit the ranker if none
    is given. ``score`` is the probability of being preferred to a document at the threshold, and
    ``predicted`` is 1 when ``score`` is at least 0.5.

    Null text is treated as empty. Identical texts get identical scores, and duplicate rows are
    preserved. Null and conflicting labels are ignored; unless both classes are present, nothing is
    rejected. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    ranker = ranker or QualityRanker.from_labels(documents, labels)
    scored = stage(
        documents.select("doc_id", ranker.merit("text").alias("merit"), *carry)
    )
    histogram = ScoreHistogram.of(scored, "merit", labels)
    rate = (
        histogram.best_share(otherwise=0.0)
        if rejection_rate is None
        else rejection_rate
    )
    score = 1 / (1 + F.exp(histogram.quantile(rate) - F.col("merit")))
    return scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def filter_high_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that `classify_quality` accepts, preserving all columns."""
    node = make_node_id("doc_id", "text")
    predictions = classify_quality(documents, labels, carry=[node.alias("node")])
    return exclude_nodes(documents, node, predictions.filter(F.col("predicted") == 0))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract `NUM_FEATURES` word shape, repetition and length features per text."""
    words = split_on_whitespace(texts)
    word_hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    spans = list(pairwise(words.bounds.tolist()))

    def average_over_words(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[words.indices]
        return arrays.row_sums(values, words.bounds) / np.maximum(word_counts, 1)

    def count_repeated_ngrams(n: int) -> np.ndarray:
        ngram_hashes = hash_ngrams(word_hashes, n)
        text_ngrams = (
            ngram_hashes[start : max(stop - n + 1, start)] for start, stop in spans
        )
        return np.array(
            [len(ngrams) - len(arrays.sorted_unique(ngrams)) for ngrams in text_ngrams]
        )

    equals_prev = np.append(False, word_hashes[1:] == word_hashes[:-1])
    equals_prev[words.bounds[:-1][word_counts > 0]] = False
    repeat_counts = [
        arrays.row_sums(equals_prev, words.bounds),
        *map(count_repeated_ngrams, REPETITION_NGRAM_SIZES),
    ]
    ratios = [
        *(
            average_over_words(pc.match_substring_regex(words.vocabulary, pattern))
            for pattern in WORD_SHAPE_PATTERNS.values()
        ),
        *(count / np.maximum(word_counts, 1) for count in repeat_counts),
    ]
    return np.column_stack(
        [
            *(
                np.minimum(ratio / limit, 1)
                for ratio in ratios
                for limit in RATIO_LIMITS
            ),
            np.log1p(average_over_words(pc.utf8_length(words.vocabulary))),
            word_counts / (word_counts + 10),
            word_counts / (word_counts + 1000),
        ]
    )


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights that minimize logistic loss on feature differences (better minus worse).

    A small ridge penalty keeps the weights finite when the pairs are perfectly separable.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + penalty * weights @ weights / 2
        )

    penalty = max(_RIDGE_PENALTY * len(differences), _RIDGE_PENALTY)
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_prob @ differences
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if np.abs(step).max() < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _collect_features(
    sample: DataFrame, value_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``value_col`` and features for a bounded sample, one row per id, sorted by id."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(extract_text_features(texts))

    features = arrays.apply_text_kernel(
        "text", lambda: featurize_batch, "array<double>"
    )
    table = (
        sample.select(
            "doc_id", F.col(value_col).alias("value"), features.alias("features")
        )
        .groupBy("doc_id", "value")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = (
        arrays.to_matrix(table["features"])
        if len(table)
        else np.empty((0, NUM_FEATURES))
    )
    return table["value"].to_numpy(), matrix
