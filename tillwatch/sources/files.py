"""Directory operations on any Spark-accessible storage, using the Hadoop FileSystem API.

Committed data is never deleted. Replaced data is archived in a hidden sibling ``_replaced``
directory, from which it can be restored. Retention is left to the storage operator.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from datetime import UTC, datetime
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

# Holds a fully written dataset while the previous version is archived.
_STAGING_DIR = "_incoming"


class Location:
    """A file or directory. ``location / name`` returns a child, ``str(location)`` the path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._text = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(self._text)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        child = copy(self)
        child._text = f"{self}/{name}"
        child._path = self._hadoop_path(child._text)
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._store.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def folders_holding(self, name: str) -> list[str]:
        """Return the sorted names of subdirectories that contain an entry called ``name``."""
        matches = self._store.globStatus((self / f"*/{name}")._path)
        return sorted(entry.getPath().getParent().getName() for entry in matches)

    def make_folder(self) -> None:
        """Create the directory and its parents if the path does not exist."""
        if not self.exists():
            self._store.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._store.createNewFile(self._path)

    def move_to(self, target: Self) -> None:
        """Rename to ``target``. The target must not exist, but its parent directory must."""
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def retire(self, name: str) -> None:
        """Archive the entry ``name`` under ``_replaced/<timestamp>`` if it exists."""
        if (self / name).exists():
            archive_dir = self / f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            archive_dir.make_folder()
            (self / name).move_to(archive_dir / name.rpartition("/")[2])

    @contextmanager
    def draft(self) -> Iterator[Self]:
        """Yield a hidden temporary path in this directory and delete anything left there on exit."""
        temp_dir = self / f"_draft-{uuid4().hex}"
        try:
            yield temp_dir
        finally:
            temp_dir.discard()

    def discard(self) -> None:
        """Recursively delete a temporary directory. Use only on one the caller just created."""
        self._store.delete(self._path, True)


class IncompleteWriteError(OSError):
    """A dataset replacement is in progress or was interrupted. The next write completes it."""


def write_dataset(writer: DataFrameWriter, directory: Location, name: str) -> None:
    """Write the Parquet dataset ``name``, replacing any previous version only once fully written.

    The swap takes two renames, during which :func:`require_no_pending_writes` raises.
    """
    commit_pending_writes(directory)
    with directory.draft() as temp_dir:
        writer.parquet(str(temp_dir))
        if not (directory / name).exists():
            temp_dir.move_to(directory / name)
            return
        (directory / _STAGING_DIR).make_folder()
        temp_dir.move_to(directory / _STAGING_DIR / name)
    commit_pending_writes(directory)


def commit_pending_writes(directory: Location) -> None:
    """Move staged datasets into place, archiving the versions they replace."""
    for name in (directory / _STAGING_DIR).names():
        directory.retire(name)
        (directory / _STAGING_DIR / name).move_to(directory / name)


def require_no_pending_writes(directory: Location) -> None:
    """Raise if the directory has staged writes, since a dataset may be temporarily missing."""
    if pending := (directory / _STAGING_DIR).names():
        raise IncompleteWriteError(
            f"{directory}/{pending[0]} is being replaced; retry, or rerun its writer"
        )


def require_safe_name(name: str) -> str:
    """Validate that ``name`` is safe as a single non-hidden path component, and return it."""
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name) is None:
        raise ValueError(f"{name!r} must consist of letters, digits, '_', '.' and '-'")
    return name
