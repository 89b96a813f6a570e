"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
MERGE_SHARDS = 256


def merge_shard() -> Column:
    """Return a shard key for merging sketches in a two-stage aggregation.

    Each input task produces one sketch per group. Without this key, one task would have to merge
    them all, which takes longer than the scan once the input has many thousands of files.
    """
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_SHARDS)).alias("shard")


def hash_for_sketch(column: str) -> Column:
    """Hash non-null ids to 64 bits. Sketches otherwise skip empty strings, which are valid ids."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(hash_for_sketch(column), SKETCH_LOG_SIZE)
