"""Intermediate tables on shared storage that survive executor loss and are deleted as early as possible."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from plantseries.workspace import hadoop_path, scratch_folder

# A row can be several megabytes, so the writer must check the row group size more often than by default.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 2,
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Context manager that stores an operator's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            fs, path = hadoop_path(self._spark, folder)
            fs.delete(path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` to scratch storage and return a DataFrame that reads them back."""
        self._folders.append(scratch_folder(self._spark, "step"))
        return _write_and_read_back(rows, self._folders[-1])


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like :meth:`ScratchSpace.keep`, but retain the files until the application exits."""
    folder = scratch_folder(rows.sparkSession, "result")
    materialised_df = _write_and_read_back(rows, folder)
    fs, path = hadoop_path(rows.sparkSession, folder)
    fs.deleteOnExit(path)
    return materialised_df


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.options(**PARQUET_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
