"""SparkSession creation and recommended configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static settings that cannot be changed after Spark starts.
STARTUP_SETTINGS = {
    "spark.app.name": "tillwatch",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, the consumers exceed Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# These do not affect results. They display timestamps in UTC and enable Parquet min/max pruning
# on timestamp columns.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Session settings are shared across threads.
_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override all defaults."""
    conf = SparkConf().setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    _apply_missing_settings(spark, SQL_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        applied_keys = _apply_missing_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


@contextmanager
def partitions_at_least(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to at least ``partitions``."""
    with _SETTINGS_LOCK:
        original = spark.conf.get(_SHUFFLE_PARTITIONS)
        with unless_set(spark, {_SHUFFLE_PARTITIONS: original}):
            spark.conf.set(_SHUFFLE_PARTITIONS, max(partitions, int(original)))
            try:
                yield
            finally:
                spark.conf.set(_SHUFFLE_PARTITIONS, original)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
