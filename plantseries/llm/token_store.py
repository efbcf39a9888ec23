"""Binary token store: flat token id arrays with an Elias-Fano encoded index of document boundaries.

Each write adds a version directory under the store's path, which becomes visible once committed. It contains:

* ``shards/<name>.ids``: only the token ids of consecutive documents, so the file can be memory-mapped.
  Ids are little-endian, 16-bit if the vocabulary fits and 32-bit otherwise.
* ``shards/<name>.idx``: a header, followed by the document boundaries and document ids as two
  :class:`EliasFano` sequences. Documents with a null id come first and are omitted from the second sequence.
* ``manifest``: a Parquet table of the shards, with each shard's global token offset as ``start``.

Every task attempt uses unique file names, and Spark commits only the manifest rows of the successful
attempt. Orphaned files from a lost executor are therefore never read.
"""

import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from plantseries.llm.common.ragged import Ragged, find_run_starts
from plantseries.llm.common.scratch import ScratchSpace
from plantseries.llm.common.tasks import SLICE_BYTES, Columns, map_partitions
from plantseries.llm.common.tokens import TOKEN_TYPE, DocumentEncoder
from plantseries.llm.common.words import text_or_empty
from plantseries.llm.elias_fano import EliasFano
from plantseries.sources.versions import VersionedDirectory
from plantseries.workspace import arrow_uri

_MAGIC = b"EFTOKEN1"
# Magic bytes, followed by the number of bytes per token id.
_HEADER = struct.Struct("<8sB")
_SHARD_SCHEMA = "part INT, before BIGINT, name STRING, n_docs BIGINT, n_tokens BIGINT, first_id BIGINT, last_id BIGINT"
_DOCUMENTS_PER_READ = 1 << 14


@dataclass(frozen=True)
class ShardIndex:
    """Document offsets in a shard: document ``i`` spans tokens ``boundaries[i]`` up to ``boundaries[i + 1]``."""

    id_bytes: int
    boundaries: EliasFano
    doc_ids: EliasFano

    @classmethod
    def read(cls, stream: BinaryIO) -> "ShardIndex":
        """Read an ``.idx`` file."""
        magic, id_bytes = _HEADER.unpack(stream.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError("This is not the index of a token shard")
        return cls(id_bytes, EliasFano.read(stream), EliasFano.read(stream))

    def to_bytes(self) -> bytes:
        """Serialize the index to the ``.idx`` file format."""
        return (
            _HEADER.pack(_MAGIC, self.id_bytes)
            + self.boundaries.to_bytes()
            + self.doc_ids.to_bytes()
        )

    @property
    def unnamed(self) -> int:
        """Number of leading documents with a null ``doc_id``."""
        return len(self.boundaries) - 1 - len(self.doc_ids)

    def numbers(self, id_range: tuple[int, int] | None) -> range:
        """Return the positions of documents in the inclusive ``id_range``, or of all documents if ``None``."""
        if id_range is None:
            return range(len(self.boundaries) - 1)
        min_id, max_id = id_range
        return range(
            self.unnamed + bisect_left(self.doc_ids, min_id),
            self.unnamed + bisect_right(self.doc_ids, max_id),
        )

    def names(self, positions: range) -> pa.Array:
        """Return the document ids at the given positions."""
        non_null_ids = self.doc_ids.decode(
            max(positions.start - self.unnamed, 0),
            max(positions.stop - self.unnamed, 0),
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(positions) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    shard_tokens: int = 1 << 26,
) -> str:
    """Tokenize each ``text`` in full, write in ascending ``doc_id`` order, and return the new version directory.

    A null or empty text is stored as just the end-of-document token. Rows with a null id come first, and
    rows with duplicate ids are all stored, ordered by text hash. Other columns are ignored. Empty input
    produces a store with no shards.

    Args:
        shard_tokens: Roll over to a new shard after reaching this many tokens. Documents are never split.
    """
    spark = documents.sparkSession
    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4

    with VersionedDirectory(spark, path).writing() as version_dir, ScratchSpace(
        spark
    ) as scratch:
        write_partition = partial(
            _write_shards,
            arrow_uri(spark, f"{version_dir}/shards"),
            encoder,
            id_bytes,
            shard_tokens,
        )
        shards = scratch.keep(map_partitions(ordered, write_partition, _SHARD_SCHEMA))
        # The unpartitioned window is safe because it processes only one row per task.
        totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        partition_offsets = totals.select(
            "part",
            (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("start"),
        )
        manifest = shards.join(partition_offsets, "part").withColumn(
            "start", col("start") + col("before")
        )
        manifest.drop("part", "before").write.parquet(f"{version_dir}/manifest")
    return version_dir


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the latest committed version as ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    If an inclusive ``id_range`` is given, only the bytes of the matching documents are read.
    """
    version = VersionedDirectory(spark, path).latest()
    if version is None:
        raise FileNotFoundError(f"{path} holds no finished token store")
    manifest = spark.read.parquet(f"{version.folder}/manifest")
    if id_range is not None:
        manifest = manifest.where(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    shards = manifest.select("name", "start").repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    read_partition = partial(
        _read_shards, arrow_uri(spark, f"{version.folder}/shards"), id_range
    )
    return map_partitions(
        shards, read_partition, "doc_id BIGINT, start BIGINT, token_ids BINARY"
    )


def _write_shards(
    uri: str,
    encoder: DocumentEncoder,
    id_bytes: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, shard_dir = FileSystem.from_uri(uri)
    fs.create_dir(shard_dir)
    partition_id, shard_offset = TaskContext.get().partitionId(), 0
    for first_batch in batches:
        name = f"{partition_id:06d}-{shard_offset:012d}-{uuid.uuid4().hex[:12]}"
        doc_ids, boundaries, n_tokens = [], [[0]], 0
        with fs.open_output_stream(f"{shard_dir}/{name}.ids") as stream:
            for batch in chain([first_batch], batches):
                token_ids = encoder.encode(batch["text"])
                stream.write(token_ids.values.astype(f"<u{id_bytes}"))
                doc_ids.append(batch["doc_id"].drop_null().to_numpy())
                boundaries.append(n_tokens + token_ids.offsets[1:])
                n_tokens += len(token_ids.values)
                if n_tokens >= shard_tokens:
                    break
        index = ShardIndex(
            id_bytes,
            *(
                EliasFano.encode(np.concatenate(values))
                for values in (boundaries, doc_ids)
            ),
        )
        with fs.open_output_stream(f"{shard_dir}/{name}.idx") as stream:
            stream.write(index.to_bytes())

        non_null_ids = index.doc_ids
        id_range = (
            (non_null_ids[0], non_null_ids[len(non_null_ids) - 1])
            if len(non_null_ids)
            else (None, None)
        )
        yield [
            [value]
            for value in (
                partition_id,
                shard_offset,
                name,
                len(index.boundaries) - 1,
                n_tokens,
                *id_range,
            )
        ]
        shard_offset += n_tokens


def _read_shards(
    uri: str, id_range: tuple[int, int] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    fs, shard_dir = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_stream(f"{shard_dir}/{shard['name']}.idx") as stream:
            index = ShardIndex.read(stream)
        with fs.open_input_file(f"{shard_dir}/{shard['name']}.ids") as token_file:
            if (
                token_file.size()
                != index.boundaries[len(index.boundaries) - 1] * index.id_bytes
            ):
                raise OSError(
                    f"{shard_dir}/{shard['name']}.ids does not have the length that its index gives"
                )
            for positions, offsets in _plan_reads(index, index.numbers(id_range)):
                data = token_file.read_at(
                    (offsets[-1] - offsets[0]) * index.id_bytes,
                    offsets[0] * index.id_bytes,
                )
                token_ids = Ragged(
                    np.frombuffer(data, f"<u{index.id_bytes}").astype(TOKEN_TYPE),
                    offsets - offsets[0],
                )
                yield index.names(positions), shard["start"] + offsets[
                    :-1
                ], token_ids.to_binary()


def _plan_reads(
    index: ShardIndex, positions: range
) -> Iterator[tuple[range, np.ndarray]]:
    """Split a range of documents into size-bounded reads, yielding the positions and token offsets of each."""
    for start in positions[::_DOCUMENTS_PER_READ]:
        stop = min(start + _DOCUMENTS_PER_READ, positions.stop)
        offsets = index.boundaries.decode(start, stop + 1)
        for low, high in pairwise(
            [
                *find_run_starts(offsets[:-1] * TOKEN_TYPE.itemsize // SLICE_BYTES),
                stop - start,
            ]
        ):
            yield range(start + low, start + high), offsets[low : high + 1]
