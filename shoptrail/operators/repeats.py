"""Deduplication of identical rows without shuffling unused columns.

Rows are duplicates only if all columns match, so a plain ``distinct`` shuffles entire events, whose
size is dominated by three random IDs. A row fingerprint replaces the columns the job does not read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_COLUMN = "fingerprint"


def null_safe_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike Spark's built-in, depends on which columns are null."""
    hash_inputs = (part for name in columns for part in (F.isnull(name), name))
    return F.xxhash64(F.lit(seed), *hash_inputs)


def select_with_fingerprint(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and add a 128-bit hash of the full row as `FINGERPRINT_COLUMN`.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    hash_halves = (
        null_safe_hash(*df.columns, seed=seed).alias(f"half_{seed}")
        for seed in range(2)
    )
    return df.select(*columns, F.struct(*hash_halves).alias(FINGERPRINT_COLUMN))


def drop_exact_duplicates(
    df: DataFrame, *columns: Column | str, keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows on all input columns and return only ``columns``.

    ``keys`` are the selected columns that the next step groups by. They do not affect the result,
    but let both steps share one sort when Spark uses sort-based aggregation.
    """
    fingerprinted_df = select_with_fingerprint(df, *columns)
    deduplicated_df = (
        fingerprinted_df.dropDuplicates([*keys, FINGERPRINT_COLUMN])
        if keys
        else fingerprinted_df.distinct()
    )
    return deduplicated_df.drop(FINGERPRINT_COLUMN)
