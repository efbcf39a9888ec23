"""Versioned output directories that become visible only once they are committed.

Each write creates a new version directory and never overwrites or deletes data, so a job that
fails midway leaves the last committed version intact and is safe to retry. Concurrent writers
to the same path are not supported.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from plantseries.workspace import hadoop_path

COMMIT_MARKER = "_FINISHED"


@dataclass(frozen=True, order=True)
class Version:
    """The sequence number and directory of a single write."""

    number: int
    folder: str


class VersionedDirectory:
    """Manages the versions under one path, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._files, self._root = hadoop_path(spark, self.path)

    @contextmanager
    def writing(self, note: Any = None) -> Iterator[str]:
        """Yield the next version's directory and commit it on success, storing ``note`` as JSON metadata."""
        next_number = max((version.number for version in self.started()), default=0) + 1
        version_dir = f"{self.path}/{next_number:06d}"
        yield version_dir
        write_json(self._files, self._marker_of(version_dir), note)

    def finished(self) -> Iterator[Version]:
        """Return the committed versions, newest first."""
        return filter(self.is_finished, self.started())

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.finished(), None)

    def note(self, version: Version) -> Any:
        """Read the metadata stored with a committed version."""
        return read_json(self._files, self._marker_of(version.folder))

    def started(self) -> list[Version]:
        """List all versions, including uncommitted ones, newest first."""
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )
        names = filter(str.isdecimal, (entry.getPath().getName() for entry in entries))
        return sorted(
            (Version(int(name), f"{self.path}/{name}") for name in names), reverse=True
        )

    def is_finished(self, version: Version) -> bool:
        """Return whether the version has a commit marker."""
        return self._files.exists(self._marker_of(version.folder))

    def _marker_of(self, version_dir: str) -> JavaObject:
        return self._root.suffix(
            f"{version_dir.removeprefix(self.path)}/{COMMIT_MARKER}"
        )


def write_json(fs: JavaObject, path: JavaObject, content: Any) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    temp_path = path.suffix(f".{uuid.uuid4().hex[:12]}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise OSError(f"Could not create {path}; is there another writer?")


def read_json(fs: JavaObject, path: JavaObject) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
