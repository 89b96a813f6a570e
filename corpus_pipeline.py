"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to shared storage
and read back, so losing an executor recomputes at most part of one stage. All stages except the
last only filter ``documents``, leaving the rows and any extra columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import corpus
from shoptrail.llm.decontamination import EditMatcher
from shoptrail.llm.jaccard import JaccardJoin
from shoptrail.llm.jobs import packed_tokens
from shoptrail.llm.quality import filter_high_quality
from shoptrail.llm.toxicity import filter_non_toxic
from shoptrail.sources.workspace import ScratchSpace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Keep all if either label class is missing.

    Null text is scored as empty text, and duplicate rows are kept or dropped together.
    """
    return filter_high_quality(docs, corpus.read_labels(spark, sf_dir, "quality"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Keep all if either label class is missing.

    Rows with null or empty text are kept, and duplicate rows are kept or dropped together.
    """
    return filter_non_toxic(docs, corpus.read_labels(spark, sf_dir, "toxic"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Rows with no id or no words are not clustered and are always kept.
    """
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy benchmark match. Null and empty text is kept."""
    return EditMatcher().keep_clean(docs, corpus.read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's token ids, in chunks, into sequences of 2,048 tokens.

    Null or empty text produces only the end-of-document token.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory. Empty input gives an empty result."""
    scratch = ScratchSpace()
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        result = scratch.stage(stage_fn(spark, docs, sf_dir))
        scratch.release(docs)
        docs = result
    return docs
