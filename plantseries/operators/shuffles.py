"""Reduce shuffle size on disk and keep partitions small regardless of input size."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from plantseries.workspace import hadoop_path

# About half a million readings.
FILE_BYTES_PER_PARTITION = 4 << 20

_FILE_SAMPLE_SIZE = 64


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate a partition count from the input file size of ``df``, or return None if one per core is enough.

    For long file lists, the total size is extrapolated from a sample.
    """
    spark = df.sparkSession
    paths = sorted(df.inputFiles(), key=lambda path: path[::-1])
    sampled_files = [
        hadoop_path(spark, spark._jvm.java.net.URI(path))
        for path in paths[:_FILE_SAMPLE_SIZE]
    ]
    total_bytes = (
        sum(fs.getFileStatus(path).getLen() for fs, path in sampled_files)
        * len(paths)
        / max(len(sampled_files), 1)
    )
    n_partitions = math.ceil(total_bytes / FILE_BYTES_PER_PARTITION)
    return (
        n_partitions if n_partitions > spark.sparkContext.defaultParallelism else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, letting Spark choose the partition count if ``n_partitions`` is None."""
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )


def pack_rows_into_arrays(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group rows by ``keys`` within each Arrow batch and collect the other columns into arrays, without a shuffle.

    Time series are highly repetitive, so they compress far better by column than by row. A packed row
    never spans more than one Arrow batch, and a key may have any number of packed rows.
    """
    keys, column_names = list(keys), df.columns

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each batch. Nested so that it is pickled by value and executors do not need this package."""
        for batch in filter(len, batches):
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_place": np.arange(len(batch))}
            )
            groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "list")]
            )
            row_indices = groups["_place_list"].combine_chunks()
            columns = [
                (
                    groups[name].combine_chunks()
                    if name in keys
                    else pa.ListArray.from_arrays(
                        row_indices.offsets, batch[name].take(row_indices.values)
                    )
                )
                for name in column_names
            ]
            yield pa.record_batch(columns, column_names)

    fields = [
        StructField(f.name, f.dataType if f.name in keys else ArrayType(f.dataType))
        for f in df.schema
    ]
    return df.mapInArrow(pack_batches, StructType(fields).toNullable())
