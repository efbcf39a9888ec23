"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import plantseries
from plantseries.llm.common.ragged import find_run_starts
from plantseries.workspace import hadoop_path, scratch_folder

SLICE_BYTES = 4 << 20

# The columns of an output batch, in schema order.
type Columns = Sequence[Sequence]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` in batches of at most ``SLICE_BYTES``, or of one oversized row."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _iter_slices(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_to_slices, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Transform each size-limited batch of rows with ``func``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple[int, ...], Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group by the integer columns ``keys`` and stream each group through ``func``, sorted by ``order``."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[name].to_numpy() for name in keys]
            for start, end in pairwise([*find_run_starts(*key_arrays), len(batch)]):
                yield tuple(int(values[start]) for values in key_arrays), batch[
                    start:end
                ]

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key, map(itemgetter(1), group))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        apply_to_groups,
        schema,
    )


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
) -> Column:
    """Apply ``func`` to size-limited slices of ``column`` as an Arrow UDF. Other columns stay in the JVM."""
    _ship_package(spark)

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(chunk) for array in arrays for chunk in _iter_slices(array))

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in each expression that uses its result.
    return arrow_udf(apply_to_slices, data_type).asNondeterministic()(column)


def _iter_slices[T: (pa.Array, pa.RecordBatch)](data: T) -> Iterator[T]:
    if len(data) > 1 and data.nbytes > SLICE_BYTES:
        yield from _iter_slices(data[: len(data) // 2])
        yield from _iter_slices(data[len(data) // 2 :])
    elif len(data):
        yield data


@cache
def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors so they can import it even if it is installed only on the driver."""
    package_dir = Path(plantseries.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs, path = hadoop_path(spark, scratch_folder(spark, package_dir.name) + ".zip")
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(path)
    spark.sparkContext.addPyFile(path.toString())
