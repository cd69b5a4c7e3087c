"""Shared Spark session and snapshot fixtures."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.builders import add_file, split_rows
from tillwatch.catalog import QUERIES
from tillwatch.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        # The remaining settings only speed up running many small jobs on local disk.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


class LazySnapshots(dict[str, Path]):
    """Snapshot path mapping that resolves the realistic datasets only when a test requests them."""

    def __missing__(self, name: str) -> Path:
        return Path(
            os.environ["TEST_DATA_DIR"], {"typical": "sf0.01", "large": "sf0.1"}[name]
        )


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> dict[str, Path]:
    """Provide the paths of the realistic, edge-case and empty snapshots."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, rows in awkward.tables().items():
        add_file(empty_dir, table, [])
        for chunk in split_rows(rows):
            add_file(edge_case_dir, table, chunk)
    return LazySnapshots(awkward=edge_case_dir, empty=empty_dir)


class QueryResultCache:
    """Cache that computes each named query once per snapshot.

    Small queries leave most cores idle, so results known to be needed are prefetched in the
    background.
    """

    def __init__(self, spark: SparkSession, snapshots: dict[str, Path]) -> None:
        self._spark, self._snapshots = spark, snapshots
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._known: dict[tuple[str, str], Future] = {}

    def prepare(self, name: str, snapshot: str) -> None:
        """Submit a query for background execution ahead of the test that needs it."""
        self._known[name, snapshot] = self._pool.submit(self._compute, name, snapshot)

    def __call__(self, name: str, snapshot: str) -> pa.Table:
        """Return the result, running the query synchronously unless it has already started."""
        future = self._known.get((name, snapshot))
        if future is None or future.cancel():
            future = Future()
            future.set_result(self._compute(name, snapshot))
            self._known[name, snapshot] = future
        return future.result()

    def close(self) -> None:
        """Cancel pending queries and wait for running ones to finish."""
        self._pool.shutdown(cancel_futures=True)

    def _compute(self, name: str, snapshot: str) -> pa.Table:
        return QUERIES[name](self._spark, str(self._snapshots[snapshot])).toArrow()


@pytest.fixture(scope="session")
def results(request, spark, snapshots) -> Iterator[QueryResultCache]:
    with closing(QueryResultCache(spark, snapshots)) as cache:
        for test in request.session.items:
            if test.get_closest_marker("prepared"):
                cache.prepare(**test.callspec.params)
        yield cache
