"""Exact quantiles per key, computed without collecting a key's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join

# Each bucket spans about 0.4% of its values' magnitude; all 64-bit integers fit in 23,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per key using the nearest-rank method.

    ``histogram_df`` has one row per key and finite value, with its frequency in ``count``. The
    result contains the keys, their total row count in ``count``, and one column per name in
    ``percentiles``.

    Values are first counted in logarithmic buckets to locate each target rank, so only the
    buckets containing those ranks need to be sorted.
    """
    signed_log = F.signum(value_col) * F.log1p(F.abs(F.col(value_col).cast("double")))
    bucketed_df = histogram_df.withColumn(
        "_band", F.floor(signed_log * _BUCKETS_PER_LOG_UNIT)
    )

    key_window = Window.partitionBy(*keys)
    bucket_counts_df = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumn("_through", F.sum("_size").over(key_window.orderBy("_band")))
        .withColumn("_total", F.sum("_size").over(key_window))
    )
    preceding_count = F.col("_through") - F.col("_size")
    cumulative_count = F.col("_through")
    total = F.col("_total")
    contains_target_rank = F.exists(
        F.lit(list(percentiles.values())),
        lambda percentile: (preceding_count * 100 < total * percentile)
        & (total * percentile <= cumulative_count * 100),
    )

    rank = preceding_count + F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    ranked_df = lookup_join(
        bucketed_df, bucket_counts_df.filter(contains_target_rank), [*keys, "_band"]
    ).withColumn("_rank", rank)
    return ranked_df.groupBy(*keys).agg(
        F.max(total).alias("count"),
        *(
            F.min(
                F.when(F.col("_rank") * 100 >= total * percentile, F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
