"""Ranking operators: top N rows per key and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.timeline import SlicedTimeline, running_sum


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per key, with a 1-based rank in ``place``.

    Spark applies the limit in each map task before the shuffle, so a hot key sends at most
    ``top_n`` rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    candidates_df = df if keys else df.orderBy(*order_by).limit(top_n)
    return candidates_df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def add_global_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` using a distributed sort. ``order_by`` must not produce ties."""
    sorted_df = df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    timeline = SlicedTimeline([], ["_id"], F.shiftright("_id", 20))
    return timeline.with_running(sorted_df, position=running_sum(F.lit(1))).drop("_id")
