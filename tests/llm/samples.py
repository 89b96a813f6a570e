"""Small test corpora. All texts, insults, addresses and corrupted bytes are synthetic."""

import random
import struct
import zlib
from collections.abc import Iterable, Sequence

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.tables import create_literal_df

INSULTS = ("dimwit", "nitwit", "blockhead", "numbskull", "oaf")
ODD_TEXTS = (
    None,
    "",
    " \n\t ",
    "x",
    "caf\u00e9 cafe\u0301 \u0130 \u03a3\u039f\u03a3.",
    "\U0001d400\U0001f600 \u4e2d\u6587\u3000\u00a0 tail\u2003 \n",
    "nul\x00byte, <|endoftext|>  <|endoftext|> it's 3.14,15 ..., 'tis\r\n\r\nend ",
)
# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "node",
        "digest",
        "label",
        "score",
        "predicted",
        "merit",
        "saving",
        "evidence",
    ),
    *(
        "size",
        "rank",
        "block",
        "shard",
        "start",
        "length",
        "ids",
        "host",
        "rule",
        "verdict",
    ),
    *(
        "payload",
        "head",
        "first",
        "count",
        "kept",
        "n_links",
        "item_id",
        "edits",
        "held_out",
    ),
)

_SYLLABLES = [onset + vowel for onset in "bdfghklmprstvz" for vowel in "aeiou"]
_WORDS = [first + second for first in _SYLLABLES[:40] for second in _SYLLABLES]
_WEIGHTS = [1 / rank for rank in range(3, len(_WORDS) + 3)]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Sample synthetic words from a Zipf-like distribution."""
    return rng.choices(_WORDS, _WEIGHTS, k=n_words)


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text in sentences of up to twelve words."""
    words = random_words(rng, n_words)
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def random_junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: all caps, a pipe-delimited menu, or a single repeated word."""
    words = random_words(rng, n_words)
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * n_words]
    )


def insert_insults(rng: random.Random, text: str) -> str:
    """Insert one insult per thirty words at random positions, with a minimum of three."""
    words = text.split()
    for _ in range(max(3, len(words) // 30)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` random insertions, deletions or substitutions."""
    result = list(words)
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(result)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        result[index : index + n_deleted] = random_words(rng, n_inserted)
    return result


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_literal_df(spark, list(rows), schema).repartition(3)
    extra_columns = (
        f"'extra' AS {name}"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, label int").withColumn(
        "text", F.lit("extra")
    )


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Return rows covering unusual and very long texts, duplicate rows and ids, and null ids."""
    rng = random.Random(first_id)
    rows = list(
        enumerate(
            [*ODD_TEXTS, random_prose(rng, 60_000), random_prose(rng, 40)], first_id
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_prose(rng, 40)),
        (None, random_prose(rng, 40)),
        (None, None),
    ]


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through, failing each task's first attempt midway to simulate executor loss."""

    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up failure")

    return df.mapInArrow(fail_once, df.schema)


def as_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(as_bytes(ids))
