"""Shared text classifier utilities: label cleaning, bounded training samples and thresholds."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join

# Bin width is 0.002 near zero and 0.2% of the score far from zero.
_BINS_PER_UNIT = 512


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` row per document whose 0/1 labels all agree."""
    return (
        labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def sample_by_label(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_per_label`` ids per label.

    Sampling is hash-based, so it does not depend on partitioning. Labels of missing documents,
    such as those dropped by an upstream filter, do not count towards the limit.
    """
    doc_ids_df = documents.select("doc_id").distinct()
    valid_df = get_consistent_labels(labels).join(doc_ids_df, "doc_id", "left_semi")
    label_samples = (
        valid_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    sample_df = F.broadcast(reduce(DataFrame.union, label_samples))
    return documents.select("doc_id", "text").join(sample_df, "doc_id")


@dataclass(frozen=True)
class ScoreHistogram:
    """A fine-grained score histogram with exact counts of all rows and of labels 0 and 1."""

    bins: np.ndarray
    rows: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(
        cls, scores: DataFrame, score_col: str, labels: DataFrame
    ) -> "ScoreHistogram":
        """Build a histogram from ``scores``, which needs ``doc_id`` and a finite ``score_col``."""
        counts = (
            lookup_join(
                scores.select("doc_id", score_col),
                get_consistent_labels(labels),
                ["doc_id"],
                "left",
            )
            .groupBy(F.floor(F.asinh(score_col) * _BINS_PER_UNIT))
            .agg(
                F.count("*"), *(F.count_if(F.col("label") == label) for label in (0, 1))
            )
            .collect()
        )
        return cls(*np.array(sorted(counts), np.int64).reshape(-1, 4).T)

    def quantile(self, fraction: float) -> float:
        """Return a threshold with ``fraction`` of the rows below it, as closely as the bins allow.

        Tied scores always fall on the same side. An empty histogram returns 0.
        """
        low, high = self._gaps()
        return float((low + high)[np.argmin(np.abs(self._shares() - fraction))] / 2)

    def best_share(self, otherwise: float) -> float:
        """Return the fraction of rows below the threshold that best puts 0s below and 1s above.

        Ties go to the threshold nearest the midpoint of the tied range. If either class is missing,
        there is nothing to separate and ``otherwise`` is returned.
        """
        if not (self.zeros.any() and self.ones.any()):
            return otherwise
        errors = np.append(0, np.cumsum(self.ones - self.zeros))
        best = np.flatnonzero(errors == errors.min())
        low, high = (edges[best] for edges in self._gaps())
        midpoint = (low[0] + high[-1]) / 2
        return float(
            self._shares()[best[np.argmin(np.abs(midpoint.clip(low, high) - midpoint))]]
        )

    def _shares(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.rows)) / max(self.rows.sum(), 1)

    def _gaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the empty intervals below, between and above the populated bins."""
        if not len(self.bins):
            return np.zeros(1), np.zeros(1)
        starts, ends = (
            np.sinh(edge / _BINS_PER_UNIT) for edge in (self.bins, self.bins + 1)
        )
        return np.append(starts[0] - 2, ends), np.append(starts, ends[-1] + 2)
