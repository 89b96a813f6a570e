"""State store sizing. The checkpoint fixes the state partition count when a query first starts."""

import math

from pyspark.sql import SparkSession

from shoptrail.session import Settings

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_SMALL_STORE = 4


def get_small_state_settings(spark: SparkSession) -> Settings:
    """Return settings with fewer shuffle partitions, for state that does not grow with traffic.

    Intended for state with one row per window or category. Each state store writes checkpoint files
    and an output file in every batch, regardless of its size. Decoding and partial aggregation
    still run at the input's parallelism.
    """
    num_partitions = math.ceil(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)) / _PARTITIONS_PER_SMALL_STORE
    )
    return {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}
