"""Row numbering within a few large groups, salted so that no group runs in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Divided among all groups, which bounds the size of the bucket counts table.
NUM_SALT_BUCKETS = 1 << 16


def add_group_row_numbers(
    df: DataFrame, group_col: str, num_groups: int, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered deterministically by row content.

    ``num_groups`` is an upper bound on the cardinality of ``group_col``. Each group is hashed into
    salt buckets that are numbered independently, and only the bucket sizes are exchanged. The input
    is read twice, so it should be materialized.
    """
    hashed = df.withColumn("_order", F.xxhash64(*df.columns))
    salted = hashed.withColumn(
        "_lane", F.pmod("_order", max(NUM_SALT_BUCKETS // num_groups, 1))
    )
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy(group_col, "_lane")
        .count()
        .select(group_col, "_lane", offset.alias("_earlier"))
    )
    local_idx = (
        F.row_number().over(Window.partitionBy(group_col, "_lane").orderBy("_order"))
        - 1
    )
    return salted.join(F.broadcast(bucket_offsets), [group_col, "_lane"]).select(
        *df.columns, (F.col("_earlier") + local_idx).alias(output_col)
    )
