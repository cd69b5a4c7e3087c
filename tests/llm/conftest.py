"""Fixtures for testing the operators against a realistic corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def data_dir(snapshots) -> str:
    return str(snapshots["typical"])


@pytest.fixture(scope="session")
def documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
