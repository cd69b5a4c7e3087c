"""Top-N selection and deduplication per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark pushes limits of up to 1000 down to the map tasks, so a hot key shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row by ``version_cols``. Nulls count as oldest."""
    return top_per_key(
        df, keys, [desc(name) for name in version_cols], 1, "_place"
    ).drop("_place")
