"""A lookup join that stays eligible for adaptive query execution (AQE) skew handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per join key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup table just aggregated by the same keys
    breaks the first condition, and a downstream aggregation breaks the second. Adding a hash of the
    keys to the join restores both, and gives the sort an integer to compare first. Spark can still
    broadcast a small lookup table.
    """
    key_hash = F.hash(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )
