"""Log-structured Parquet tables whose write cost is proportional to the size of the update.

Overwriting partitions in place would rewrite their unchanged rows, and lose those rows if the job
failed midway. Instead, each update is written to a numbered directory (a layer) and is committed once
the table's journal lists it.
"""

import math
import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from plantseries.errors import DataError
from plantseries.functions.times import DAY
from plantseries.sources.journal import Journal
from plantseries.sources.versions import VersionedDirectory
from plantseries.workspace import COMPACT_PARQUET, hadoop_path

MAX_LAYERS = 32
# Retention period for layers superseded by compaction, so in-flight queries can finish reading them.
GRACE_SECONDS = DAY

# Per table, the layers written by this process and when each was superseded. Only these are ever deleted.
_own_layers: dict[str, dict[int, float]] = defaultdict(dict)


@dataclass(frozen=True)
class Layer:
    """A table's data directory: its sequence number, size in bytes and the metadata needed to read it."""

    number: int
    size: int
    facts: dict[str, Any]


class LayeredTable(ABC):
    """A table stored as layers, oldest first. Smaller layers are compacted once ``max_layers`` is exceeded."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        max_layers: int = MAX_LAYERS,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files, self._root = hadoop_path(spark, self.path)
        self._journal = Journal(spark, self.path)
        self._max_layers = max_layers

    def exists(self) -> bool:
        """Return whether the table has any committed layers."""
        return bool(self._layers())

    def has(self, label: str) -> bool:
        """Return whether an update with this label has been committed."""
        return self._journal.has(label)

    def last_label(self) -> str | None:
        """Return the label of the latest update."""
        latest_entry = self._journal.newest()
        return latest_entry and latest_entry["label"]

    def superseded(self) -> list[str]:
        """List directories left by compaction or incomplete writes. They can be deleted once no query reads them."""
        active = [layer.number for layer in self._layers()]
        versions = VersionedDirectory(self.spark, self.path).started()
        return [
            v.folder
            for v in versions
            if v.number < max(active, default=0) and v.number not in active
        ]

    def remove_superseded(self, grace_seconds: float = 0) -> None:
        """Delete layers that this process wrote and then compacted at least ``grace_seconds`` ago."""
        owned_layers = _own_layers[self.path]
        for number in [
            number
            for number, ts in owned_layers.items()
            if ts <= time.monotonic() - grace_seconds
        ]:
            self._files.delete(self._root.suffix(f"/{number:06d}"), True)
            del owned_layers[number]

    @abstractmethod
    def _merged(self, layers: Sequence[Layer]) -> Layer:
        """Compact consecutive layers into a single equivalent layer."""

    def _layers(self) -> list[Layer]:
        if latest_entry := self._journal.newest():
            return [Layer(**layer) for layer in latest_entry["layers"]]
        if VersionedDirectory(self.spark, self.path).latest():
            raise DataError(
                f"{self.path} was written without a journal, as by version 0.1; load it into a new folder"
            )
        return []

    def _write(self, writer: DataFrameWriter, **metadata: Any) -> Layer:
        """Write a new layer without committing it."""
        number = max((layer.number for layer in self._layers()), default=0) + 1
        while self._files.exists(layer_dir := self._root.suffix(f"/{number:06d}")):
            number += 1
        writer.options(**COMPACT_PARQUET).parquet(self._folder(number))
        _own_layers[self.path][number] = math.inf
        return Layer(
            number, self._files.getContentSummary(layer_dir).getLength(), metadata
        )

    def _add(self, layer: Layer, label: str) -> None:
        layers = [*self._layers(), layer]
        self._journal.add({"layers": list(map(vars, layers))}, label)
        if len(layers) > self._max_layers:
            # Skip leading layers that are larger than all newer ones combined, to limit write amplification.
            sizes = [layer.size for layer in layers]
            start = next(
                (i for i in range(len(layers) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
                len(layers) - 2,
            )
            self._substitute(layers[start:], self._merged(layers[start:]))
            self.remove_superseded(GRACE_SECONDS)

    def _substitute(self, old: Sequence[Layer], new: Layer) -> None:
        layers = [
            new if layer == old[0] else layer
            for layer in self._layers()
            if layer not in old[1:]
        ]
        self._journal.add({"layers": list(map(vars, layers))}, self.last_label())
        owned_layers = _own_layers[self.path]
        owned_layers.update(
            (layer.number, time.monotonic())
            for layer in old
            if layer.number in owned_layers
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{number:06d}"

    def _scan(self, layer: Layer, extra_columns_ddl: str) -> DataFrame:
        schema = StructType([*self.schema, *StructType.fromDDL(extra_columns_ddl)])
        return self.spark.read.schema(schema).parquet(self._folder(layer.number))

    def _no_rows(self) -> DataFrame:
        return (
            self.spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in self.schema))
            .limit(0)
        )
