"""Readers for the corpus tables, each a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text`` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``quality`` or ``toxic`` for the labelled documents: ``doc_id``, ``label``."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id``, ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url``, ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id``, ``embedding``, ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
