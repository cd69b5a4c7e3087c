"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    lit,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from tillwatch.session import unless_set
from tillwatch.sources.workspace import Materializer, scratch

# Arrow batches are held off-heap in both the JVM and Python, and that memory is rarely released.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Without this, shuffle files remain until garbage collection and disk usage grows with each step.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def wrap(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with helper columns."""
    return df.select(struct("*").alias("row"), *alias_columns(**helper_columns))


def unwrap(wrapped_df: DataFrame, *kept: str, **computed: Column) -> DataFrame:
    """Select the original columns, then the ``kept`` helper columns and the ``computed`` ones."""
    added_names = {name.lower() for name in (*kept, *computed)}
    original_names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return wrapped_df.select(
        *(col("row")[name].alias(name) for name in original_names),
        *kept,
        *alias_columns(**computed)
    )


def row_hash(wrapped_df: DataFrame, salt: int) -> Column:
    """Return a 64-bit hash of the columns nested by :func:`wrap`. Salts give independent hashes."""
    hash_inputs = []
    for field in wrapped_df.schema["row"].dataType:
        value = col("row")[field.name]
        data_type = field.dataType
        is_primitive = isinstance(data_type, AtomicType) and not isinstance(
            data_type, VariantType
        )
        # Spark's hash skips nulls, including nested ones, and does not support maps.
        hash_inputs += [
            value.isNull(),
            value if is_primitive else to_json(array(value), _TIMESTAMP_OPTIONS),
        ]
    return xxhash64(lit(salt), *hash_inputs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(array(value), lambda x: body(x))[0]


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not re-evaluate them."""
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a step to shared storage and frees its shuffle files.

    Losing an executor then recomputes at most part of one step. Checkpoints are deleted on exit.
    """
    with unless_set(spark, SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF), scratch(
        spark
    ) as checkpoint:
        yield checkpoint
