"""Paths and readers for the shop's tables, each a Parquet file or folder in one data folder.

A lakehouse has the same layout, so every job that reads a data folder also runs on live data.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import EVENT_SCHEMA, REVIEW_SCHEMA, WIRE_EVENT_SCHEMA
from shoptrail.sources.tables import read_silver, read_table
from shoptrail.sources.topic import FolderTopic


def bronze_path(data_dir: str) -> str:
    """Return the path of the bronze table of decoded events."""
    return f"{data_dir}/bronze_events.parquet"


def silver_path(data_dir: str) -> str:
    """Return the path of the silver table of category windows."""
    return f"{data_dir}/silver_windows.parquet"


def gold_path(data_dir: str) -> str:
    """Return the path of the gold table of category totals."""
    return f"{data_dir}/gold_totals.parquet"


def topic(data_dir: str) -> FolderTopic:
    """Return the archived topic."""
    return FolderTopic(f"{data_dir}/topic_records.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded events as ingested."""
    return read_table(spark, bronze_path(data_dir), EVENT_SCHEMA)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five-minute category windows."""
    return read_silver(spark, silver_path(data_dir))


def producer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events waiting to be published."""
    return read_table(spark, f"{data_dir}/producer_events.parquet", WIRE_EVENT_SCHEMA)


def read_screened_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded events of sessions selected for review."""
    return read_table(spark, f"{data_dir}/screened_events.parquet", EVENT_SCHEMA)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analysts' reviews of the screened sessions."""
    return read_table(spark, f"{data_dir}/session_reviews.parquet", REVIEW_SCHEMA)
