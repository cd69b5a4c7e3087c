"""Scratch space on shared storage for results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import is_local, unless_set
from tillwatch.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Let AQE coalesce cached plans. Otherwise even a tiny cache uses one task per shuffle partition.
_CACHED_PLAN_COALESCE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Writes a DataFrame and reads it back to truncate its lineage.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared directory. Only local sessions fall back to a temp directory."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once."""
    return _written(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose intermediate output is deleted on exit."""
    with Location(spark, get_shared_root(spark)).draft() as temp_dir:
        yield lambda rows: _written(rows, f"{temp_dir}/{uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` across multiple actions. Lineage is kept, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with unless_set(rows.sparkSession, _CACHED_PLAN_COALESCE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
