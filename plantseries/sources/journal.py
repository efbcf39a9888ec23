"""A table's commit log, in which the latest entry is a full snapshot of the table's metadata.

Entries are small, immutable, consecutively numbered JSON files. The latest is found by exponential search
from the last one seen, so an update takes a constant number of filesystem calls regardless of log length.
"""

from typing import Any
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from plantseries.sources.versions import read_json, write_json
from plantseries.workspace import hadoop_path


class Journal:
    """A commit log stored in ``<path>/_journal``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files, self._root = hadoop_path(spark, f"{path}/_journal")
        self._count, self._newest = 0, None

    def newest(self) -> dict[str, Any] | None:
        """Return the latest entry, including its ``label``, or None if the journal is empty."""
        count, step = self._count, 1
        while self._files.exists(self._entry(count + step)):
            count, step = count + step, 2 * step
        while step := step // 2:
            count += step * self._files.exists(self._entry(count + step))
        if count > self._count:
            self._count, self._newest = count, read_json(
                self._files, self._entry(count)
            )
        return self._newest

    def add(self, entry: dict[str, Any], label: str) -> None:
        """Append an entry atomically."""
        latest_entry = self.newest()
        if label and not (latest_entry and latest_entry["label"] == label):
            self._files.mkdirs(self._claims(label).suffix(f"/{self._count + 1}"))
        write_json(self._files, self._entry(self._count + 1), {**entry, "label": label})

    def has(self, label: str) -> bool:
        """Return whether any entry has this label.

        Writers update the label index before committing the entry, so each index hit is verified against its entry.
        """
        index_dir = self._claims(label)
        if not self._files.exists(index_dir):
            return False
        entry_numbers = [
            int(status.getPath().getName())
            for status in self._files.listStatus(index_dir)
        ]
        entry_paths = filter(self._files.exists, map(self._entry, entry_numbers))
        return any(
            read_json(self._files, path)["label"] == label for path in entry_paths
        )

    def _entry(self, entry_number: int) -> JavaObject:
        return self._root.suffix(f"/{entry_number:09d}.json")

    def _claims(self, label: str) -> JavaObject:
        return self._root.suffix(f"/labels/={quote(label, safe='')}")
