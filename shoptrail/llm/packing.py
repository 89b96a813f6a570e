"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, JACM 1985).

A piece is in size class k if k such pieces fit in a sequence and k + 1 do not. Sequences hold
exactly k pieces of class k, so a piece's row number within its class determines its sequence, and
workers only need to share counts.

On its own, this can leave up to half of a sequence as padding. A piece that would leave much of its
slot empty is therefore split to fill a slot of the next class exactly, and the small remainder is
packed the same way.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.numbering import add_group_row_numbers
from shoptrail.llm.tokens import Vocabulary, select_id_and_text
from shoptrail.sources.tables import create_literal_df
from shoptrail.sources.workspace import stage

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_LAYOUT_SCHEMA = (
    "per_sequence long, first_sequence long, full_sequences long, last_sequence long"
)


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents into sequences of ``capacity`` tokens.

    A document is split until its unused space is at most ``padding`` times its token count. With a
    ``padding`` of 1 or more, only documents longer than a sequence are split.
    """

    capacity: int = 2048
    padding: float = 0.02

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.padding < 0:
            raise ValueError("need capacity >= 1 and padding >= 0")

    def piece_lengths(self, num_tokens: int) -> list[int]:
        """Return the lengths of a document's pieces, in order."""
        num_full, remaining = divmod(num_tokens, self.capacity)
        lengths = [self.capacity] * num_full
        while remaining:
            size_class = self.capacity // remaining
            within_budget = (
                self.capacity // size_class - remaining <= self.padding * num_tokens
            )
            lengths.append(
                remaining if within_budget else self.capacity // (size_class + 1)
            )
            remaining -= lengths[-1]
        return lengths

    def cut(self, documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Tokenize ``(doc_id, text)`` rows and split them so each token is in exactly one piece.

        A piece has ``doc_id``, ``start``, ``length``, ``doc_tokens``, and its token ``ids`` as
        little-endian unsigned 32-bit integers. Null or empty text yields only the end token.
        Duplicate rows and rows with a null id are packed like any other; other columns are ignored.
        A long text spans as many sequences as it needs, and empty input returns no pieces.
        """

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, token_ids, doc_offsets in vocabulary.encode(batches):
                sizes = np.diff(doc_offsets)
                lengths = [self.piece_lengths(size) for size in sizes.tolist()]
                doc_idx = np.repeat(np.arange(len(sizes)), list(map(len, lengths)))
                piece_offsets = arrays.sizes_to_offsets(np.concatenate(lengths))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_idx),
                        "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                        "length": np.diff(piece_offsets),
                        "doc_tokens": sizes[doc_idx],
                        "ids": arrays.pack_binary(
                            token_ids.astype("<u4", copy=False), piece_offsets
                        ),
                    }
                )

        return select_id_and_text(documents).mapInArrow(split_batches, _PIECE_SCHEMA)

    def place(self, pieces: DataFrame) -> DataFrame:
        """Add zero-based, contiguous ``sequence_id`` and ``offset`` to rows with a ``length``.

        All columns go through two shuffles, so drop ``ids`` if only the layout is needed.
        """
        pieces = pieces.drop("sequence_id", "offset")
        size_class = F.floor(self.capacity / F.col("length")).alias("per_sequence")
        classified = stage(pieces.select(size_class, F.struct("*").alias("piece")))
        counts = dict(classified.groupBy("per_sequence").count().collect())
        if not all(k is not None and k > 0 for k in counts):
            raise ValueError(f"every length must be from 1 to {self.capacity}")
        # Safe to broadcast: there are fewer than 2 * sqrt(capacity) size classes.
        layout = F.broadcast(
            create_literal_df(pieces.sparkSession, self._layout(counts), _LAYOUT_SCHEMA)
        )

        sequence_in_class = F.expr("number div per_sequence")
        sequence_id = F.when(
            sequence_in_class < F.col("full_sequences"),
            F.col("first_sequence") + sequence_in_class,
        ).otherwise(F.col("last_sequence"))
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            "per_sequence", "number"
        )
        offset = F.sum("piece.length").over(sequence_window) - F.col("piece.length")
        return (
            add_group_row_numbers(
                classified, "per_sequence", max(len(counts), 1), "number"
            )
            .join(layout, "per_sequence")
            .withColumn("sequence_id", sequence_id)
            .select("piece.*", "sequence_id", offset.alias("offset"))
        )

    def assemble(self, placed_pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return ``ids`` padded to capacity, ``doc_ids`` and ``lengths`` per ``sequence_id``."""
        piece = F.struct("offset", "doc_id", "length", "ids")
        pieces = F.array_sort(F.collect_list(piece)).alias("pieces")
        token_ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        padded_ids = F.rpad(
            token_ids, 4 * self.capacity, F.lit(pad_id.to_bytes(4, "little"))
        )
        return (
            placed_pieces.groupBy("sequence_id")
            .agg(pieces)
            .select(
                "sequence_id",
                padded_ids.alias("ids"),
                F.col("pieces.doc_id").alias("doc_ids"),
                F.col("pieces.length").alias("lengths"),
            )
        )

    def _layout(self, counts: Mapping[int, int]) -> list[tuple[int, int, int, int]]:
        """Assign ids to each class's full sequences, then pack remainders first-fit decreasing."""
        num_full = sum(count // k for k, count in counts.items())
        remainders = {
            k: count % k * (self.capacity // k) for k, count in counts.items()
        }
        free_space = [self.capacity] * len(counts)
        layout, first_sequence = [], 0
        for k in sorted(counts, key=lambda k: (-remainders[k], k)):
            bin_idx = next(
                index for index, free in enumerate(free_space) if free >= remainders[k]
            )
            free_space[bin_idx] -= remainders[k]
            layout.append((k, first_sequence, counts[k] // k, num_full + bin_idx))
            first_sequence += counts[k] // k
        return layout
