"""Size-balanced sharding using a fixed number of virtual slots.

Each document's text hashes to one of thousands of slots, and a small, versioned map assigns each slot to a
shard. Rebalancing updates the map, so only documents in reassigned slots change shards. Identical texts are
co-located unless they cause too much skew to balance the shards.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from plantseries.llm.common.scratch import PARQUET_OPTIONS
from plantseries.sources.versions import VersionedDirectory

DEFAULT_NUM_SLOTS = 8192
# Maximum fraction by which a shard's size in bytes may exceed the mean.
DEFAULT_TOLERANCE = 0.01

_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards.

    Attributes:
        scattered: Skewed slots whose documents are redistributed by salting the hash with ``doc_id``.
    """

    n_shards: int
    shard_of_slot: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment differs from a previous version."""
        return np.flatnonzero(
            np.not_equal(self.shard_of_slot, previous.shard_of_slot)
        ).tolist()


class SlotMapStore:
    """Append-only store of slot map versions, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = VersionedDirectory(spark, path)

    def save(self, slot_map: SlotMap) -> int:
        """Save a new version and return its number."""
        with self._versions.writing(note=vars(slot_map)):
            pass
        return self._versions.latest().number

    def load(self, version_number: int | None = None) -> SlotMap | None:
        """Load the given version (the latest by default), or return ``None`` if it does not exist."""
        for version in self._versions.finished():
            if version_number in (None, version.number):
                metadata = self._versions.note(version)
                return SlotMap(
                    metadata["n_shards"],
                    tuple(metadata["shard_of_slot"]),
                    tuple(metadata["scattered"]),
                )
        return None


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 ``text`` plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def plan_shards(
    documents: DataFrame,
    n_shards: int,
    n_slots: int = DEFAULT_NUM_SLOTS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> SlotMap:
    """Build the initial slot map for the documents. The number of slots is fixed for all later versions."""
    return rebalance(
        documents, SlotMap(n_shards, (_UNASSIGNED,) * n_slots), n_shards, tolerance
    )


def rebalance(
    documents: DataFrame,
    slot_map: SlotMap,
    n_shards: int,
    tolerance: float = DEFAULT_TOLERANCE,
) -> SlotMap:
    """Edit a map for changed documents or another number of shards, moving little more than is needed.

    A map that is within the ``tolerance`` comes back unchanged. The tolerance is missed only where
    single documents, or rows equal in both id and text, are too large for it.
    """
    if not 1 <= n_shards <= len(slot_map.shard_of_slot):
        raise ValueError(
            f"The number of shards must lie between 1 and the {len(slot_map.shard_of_slot)} slots"
        )
    slot_sizes, splittable_sizes = _compute_slot_sizes(documents, slot_map)
    balanced_map = _balance_slots(slot_map, slot_sizes, n_shards, tolerance)
    target_size = slot_sizes.sum() / n_shards
    max_size = _max_shard_size(balanced_map, slot_sizes)
    skewed_slots = np.flatnonzero(splittable_sizes > tolerance * target_size).tolist()
    if max_size <= (1 + tolerance) * target_size or not skewed_slots:
        return balanced_map

    slot_map = replace(
        slot_map, scattered=tuple(sorted({*slot_map.scattered, *skewed_slots}))
    )
    slot_sizes, _ = _compute_slot_sizes(documents, slot_map)
    salted_map = _balance_slots(slot_map, slot_sizes, n_shards, tolerance)
    return (
        salted_map
        if _max_shard_size(salted_map, slot_sizes) < max_size
        else balanced_map
    )


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle.

    All rows are kept. Null and empty texts count as one byte and are assigned like any other text. Rows
    with the same ``doc_id`` and ``text`` always share a slot. Empty input produces empty output.
    """
    shards = np.array(slot_map.shard_of_slot, np.int32)
    lookup = pa.table(
        {"virtual_slot": np.arange(len(shards), dtype=np.int32), "shard": shards}
    )
    with_slots = documents.drop("shard").withColumn(
        "virtual_slot", _compute_slot(slot_map)
    )
    return with_slots.join(
        broadcast(documents.sparkSession.createDataFrame(lookup)), "virtual_slot"
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, path: str) -> DataFrame:
    """Write a new Parquet dataset with one ``shard=<n>`` partition per shard, and return the rows read back.

    Each shard is written by multiple tasks. Files cover slot ranges, so moving a slot affects few files.
    """
    sort_keys = ["shard", "virtual_slot", "doc_id"]
    assigned = assign_shards(documents, slot_map)
    ordered = assigned.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered.write.options(**PARQUET_OPTIONS).partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(assigned.schema).parquet(path)


def _compute_slot(slot_map: SlotMap) -> Column:
    n_slots = lit(len(slot_map.shard_of_slot))
    text_slot = pmod(xxhash64("text"), n_slots)
    salted_slot = pmod(xxhash64(col("doc_id").cast("long"), "text"), n_slots)
    return (
        when(text_slot.isin(*slot_map.scattered), salted_slot)
        .otherwise(text_slot)
        .cast("int")
    )


def _compute_slot_sizes(documents: DataFrame, slot_map: SlotMap) -> np.ndarray:
    """Return each slot's size in bytes, both in total and excluding its largest document."""
    slot_stats = documents.groupBy(_compute_slot(slot_map)).agg(
        F.sum(document_size()), F.max(document_size())
    )
    sizes = np.zeros((2, len(slot_map.shard_of_slot)), np.int64)
    for slot, total, largest in slot_stats.collect():
        sizes[:, slot] = total, total - largest
    return sizes


def _max_shard_size(slot_map: SlotMap, slot_sizes: np.ndarray) -> float:
    return np.bincount(slot_map.shard_of_slot, slot_sizes).max()


def _balance_slots(
    slot_map: SlotMap, slot_sizes: np.ndarray, n_shards: int, tolerance: float
) -> SlotMap:
    """Keep each shard's largest slots up to the target size and reassign the rest to the least-loaded shards."""
    shards = np.array(slot_map.shard_of_slot)
    target_size = slot_sizes.sum() / n_shards
    is_complete = n_shards == slot_map.n_shards and shards.min() != _UNASSIGNED
    if (
        is_complete
        and _max_shard_size(slot_map, slot_sizes) <= (1 + tolerance) * target_size
    ):
        return slot_map

    loads = np.zeros(n_shards, np.int64)
    unassigned_slots = []
    for slot in np.argsort(-slot_sizes, kind="stable"):
        if 0 <= shards[slot] < n_shards and loads[shards[slot]] + slot_sizes[
            slot
        ] <= max(target_size, slot_sizes[slot]):
            loads[shards[slot]] += slot_sizes[slot]
        else:
            unassigned_slots.append(slot)
    for slot in unassigned_slots:
        # Assign empty slots round-robin so that future documents are distributed evenly.
        shards[slot] = loads.argmin() if slot_sizes[slot] else slot % n_shards
        loads[shards[slot]] += slot_sizes[slot]

    # Assigning a large slot may have overloaded a shard, so move smaller slots off it.
    while loads.max() > (1 + tolerance) * target_size:
        source_shard = loads.argmax()
        dest_shard = loads.argmin()
        imbalance = loads[source_shard] - loads[dest_shard]
        movable_slots = np.flatnonzero(
            (shards == source_shard) & (slot_sizes > 0) & (slot_sizes < imbalance)
        )
        if not len(movable_slots):
            break
        slot = movable_slots[np.abs(2 * slot_sizes[movable_slots] - imbalance).argmin()]
        shards[slot] = dest_shard
        loads[[source_shard, dest_shard]] += -slot_sizes[slot], slot_sizes[slot]
    return replace(slot_map, n_shards=n_shards, shard_of_slot=tuple(shards.tolist()))
