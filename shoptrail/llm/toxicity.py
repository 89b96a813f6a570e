"""Toxicity classification by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on non-toxic text. Each window of a
text is compressed with both, and the score is based on the bytes saved by the toxic dictionary.

On raw bytes, noise from random substring matches outweighs the few bytes saved by a toxic word.
Text is therefore first encoded as fixed-width codes, one for each word and one for its stem, so
that only whole stems and words can match. For the same reason, training is contrastive: both
dictionaries contain the words common to all text, and each adds its class's discriminative words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.calibration import ScoreHistogram, sample_by_label
from shoptrail.llm.links import make_node_id, exclude_nodes
from shoptrail.llm.words import extract_alphanumeric_words, hash_ngrams
from shoptrail.sources.workspace import ScratchSpace, stage

SAMPLE_PER_LABEL = 5_000
WINDOW_WORDS = 32
STEM_LETTERS = 5
MAX_COMMON_CODES = 1024
MAX_DISCRIMINATIVE_CODES = 8192
# A code is discriminative for a class if it is at least this many times as frequent in that class
# and a G-test on its counts is significant at p = 0.0001.
MIN_DISCRIMINATIVE_RATIO = 20
MIN_G_STATISTIC = 15.1
# Smaller differences between a window's two compressed sizes are noise from byte padding.
MIN_COMPRESSION_SAVING = 2
# A text is scored by its most toxic run of this many windows, regardless of its total length.
ROLLING_MEAN_WINDOWS = 16
# Smoothing term added to the window count, so that a single word cannot flag a short text.
PRIOR_WINDOWS = 8

_CODE_DTYPE = np.dtype("<i8")
_SHINGLE_SIZE = 5
_MIN_THRESHOLD = 1e-3


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        max_per_label: int = SAMPLE_PER_LABEL,
    ) -> "Dictionaries":
        """Train on at most ``max_per_label`` documents per label (1 is toxic, 0 is non-toxic).

        Near-duplicates are counted once, so rare words in a heavily duplicated text are not learned
        as toxic. A word counts once per text, and a stem once per distinct word that shares it.
        """
        profile = arrays.apply_text_kernel(
            "text", lambda: _build_text_profiles, "family long, codes array<long>"
        )
        with ScratchSpace() as scratch:
            sample_df = scratch.stage(
                sample_by_label(documents_df, labels_df, max_per_label)
                .select("label", profile.alias("profile"))
                .groupBy("label", "profile.family")
                .agg(F.min("profile.codes").alias("codes"))
            )
            label_counts = dict(sample_df.groupBy("label").count().collect())
            if len(label_counts) < 2:
                return cls(b"", b"")
            counts_df = scratch.stage(
                sample_df.select("label", F.explode("codes").alias("code"))
                .groupBy("code")
                .agg(
                    *(
                        F.count_if(F.col("label") == label).alias(f"in_{label}")
                        for label in label_counts
                    )
                )
            )
            min_rate = F.least(
                *(F.col(f"in_{label}") / size for label, size in label_counts.items())
            )
            common = _select_top_codes(counts_df, min_rate, MAX_COMMON_CODES)
            # Put the common codes last, where a match costs the same in both dictionaries.
            return cls(
                _select_top_codes(
                    counts_df, _g_statistic(1, label_counts), MAX_DISCRIMINATIVE_CODES
                )
                + common,
                _select_top_codes(
                    counts_df, _g_statistic(0, label_counts), MAX_DISCRIMINATIVE_CODES
                )
                + common,
            )

    def evidence(self, text: Column | str) -> Column:
        """Return a struct of ``saving``, ``toxic_windows`` and ``windows`` for each full text.

        ``saving`` is the bytes saved per window by the toxic dictionary over the most toxic run of
        windows, ignoring savings below `MIN_COMPRESSION_SAVING`. A text with no words has no
        windows and a saving of 0.
        """
        schema = "saving double, toxic_windows long, windows long"
        return arrays.apply_text_kernel(text, self._prepare, schema)

    def _prepare(self) -> arrays.TextKernel:
        toxic = _build_compressor(self.toxic)
        non_toxic = _build_compressor(self.ordinary)

        def compute_savings(texts: pa.Array) -> pa.Array:
            codes, offsets = _encode_words(texts)
            window_counts = -(-np.diff(offsets) // WINDOW_WORDS)
            text_idx, window_idx = arrays.element_indices(window_counts)
            starts = np.append(
                offsets[text_idx] + window_idx * WINDOW_WORDS, len(codes)
            )
            windows = arrays.pack_binary(codes.reshape(-1), starts * 2).to_numpy(
                zero_copy_only=False
            )
            savings = _compressed_sizes(non_toxic, windows) - _compressed_sizes(
                toxic, windows
            )
            savings[savings < MIN_COMPRESSION_SAVING] = 0
            window_offsets = arrays.sizes_to_offsets(window_counts)
            columns = {
                "saving": _max_rolling_savings(savings, window_counts),
                "toxic_windows": arrays.row_sums(savings > 0, window_offsets),
                "windows": window_counts,
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        return compute_savings


def classify_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    dictionaries: Dictionaries | None = None,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Score and classify each ``(doc_id, text)`` row for toxicity.

    Returns ``doc_id``, the `Dictionaries.evidence` fields, ``score``, ``predicted`` and the
    passthrough columns in ``carry``.

    The threshold is the saving that best separates all rows labelled in ``labels_df``
    ``(doc_id, label)``. The labels are also used to train the dictionaries if none are given.
    ``score`` is 0 with no saving, 0.5 at the threshold, and approaches 1 as the saving grows.
    ``predicted`` is 1 when ``score`` is at least 0.5.

    Null and empty texts score 0. Identical texts get identical scores, and duplicate rows are kept.
    Null and conflicting labels are ignored; if either class has no labels, nothing is flagged.
    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    dictionaries = dictionaries or Dictionaries.train(documents_df, labels_df)
    savings_df = documents_df.select(
        "doc_id", dictionaries.evidence("text").alias("evidence"), *carry
    )
    savings_df = stage(savings_df.select("*", "evidence.*").drop("evidence"))
    histogram = ScoreHistogram.of(savings_df, "saving", labels_df)
    threshold = max(
        histogram.quantile(histogram.best_share(otherwise=1.0)), _MIN_THRESHOLD
    )
    score = F.col("saving") / (F.col("saving") + threshold)
    return savings_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def filter_non_toxic(documents_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Drop the rows that `classify_toxicity` flags as toxic, preserving all columns."""
    node_id = make_node_id("doc_id", "text")
    classified_df = classify_toxicity(
        documents_df, labels_df, carry=[node_id.alias("node")]
    )
    return exclude_nodes(
        documents_df, node_id, classified_df.filter(F.col("predicted") == 1)
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one (stem code, word code) row per word, and the per-text offsets."""
    words = extract_alphanumeric_words(texts)
    # Invert the stem hash so it does not collide with a word that has the same spelling.
    return (
        np.column_stack([~words.hashes(STEM_LETTERS), words.hashes()]).view(
            _CODE_DTYPE
        ),
        words.bounds,
    )


def _max_rolling_savings(savings: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Return each text's maximum smoothed rolling mean over `ROLLING_MEAN_WINDOWS` windows."""
    text_idx, window_idx = arrays.element_indices(window_counts)
    prefix_sums = arrays.sizes_to_offsets(savings)
    ends = np.arange(1, len(savings) + 1)
    max_sums = np.zeros(len(window_counts), np.int64)
    starts = ends - np.minimum(window_idx + 1, ROLLING_MEAN_WINDOWS)
    np.maximum.at(max_sums, text_idx, prefix_sums[ends] - prefix_sums[starts])
    return max_sums / (np.minimum(window_counts, ROLLING_MEAN_WINDOWS) + PRIOR_WINDOWS)


def _build_text_profiles(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash (shared by most near-duplicates) and its distinct words' codes."""
    codes, offsets = _encode_words(texts)
    minhashes, code_sets = [], []
    for start, stop in pairwise(offsets.tolist()):
        word_hashes = codes[start:stop, 1].view(np.uint64)
        shingle_hashes = hash_ngrams(
            word_hashes, max(min(_SHINGLE_SIZE, len(word_hashes)), 1)
        )
        minhashes.append(shingle_hashes.max(initial=0))
        code_sets.append(
            codes[start + np.unique(word_hashes, return_index=True)[1]].reshape(-1)
        )
    code_lists = arrays.to_list_array(
        np.concatenate(code_sets), arrays.sizes_to_offsets(list(map(len, code_sets)))
    )
    columns = np.array(minhashes, np.uint64).view(np.int64), code_lists
    return pa.StructArray.from_arrays(columns, ["family", "codes"])


def _g_statistic(label: int, texts: dict[int, int]) -> Column:
    """Return the G statistic for codes that are discriminative for ``label``, or null otherwise.

    ``texts`` maps each label to its document count.
    """
    label_count = F.col(f"in_{label}")
    other_count = F.col(f"in_{1 - label}")

    def g_term(observed: Column, class_size: int) -> Column:
        expected = (label_count + other_count) * class_size / sum(texts.values())
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    statistic = g_term(label_count, texts[label]) + g_term(
        other_count, texts[1 - label]
    )
    meets_ratio = (
        label_count * texts[1 - label]
        >= MIN_DISCRIMINATIVE_RATIO * other_count * texts[label]
    )
    return F.when(meets_ratio & (statistic >= MIN_G_STATISTIC), statistic)


def _select_top_codes(counts_df: DataFrame, score: Column, max_codes: int) -> bytes:
    """Return the top codes with a positive score, placing the best last where matches cost least."""
    top_rows = (
        counts_df.filter(score > 0)
        .orderBy(score.desc(), "code")
        .limit(max_codes)
        .collect()
    )
    return np.array([row.code for row in reversed(top_rows)], _CODE_DTYPE).tobytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Greedy search with hash chains finds every code; the faster strategies can miss matches.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=6,
        target_length=1,
    )
    padded = bytes(_CODE_DTYPE.itemsize) + content
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, windows: np.ndarray
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )
