"""Parquet and CSV output helpers. Writers never overwrite an existing directory."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StringType, StructType

from plantseries.errors import DataError, raise_if_not_empty
from plantseries.functions.columns import column
from plantseries.sources.versions import VersionedDirectory
from plantseries.workspace import checkpoint, output_folder

# Use standard CSV quoting and preserve whitespace so strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_output_version(
    spark: SparkSession, output_dir: str | None, name: str
) -> AbstractContextManager[str]:
    """Return a context manager for the next version directory in ``<output_dir>/<name>``, committed on success."""
    return VersionedDirectory(
        spark, f"{output_folder(spark, output_dir)}/{name}"
    ).writing()


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back to avoid recomputation."""
    df.write.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(column, df.columns))
    )


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV with a header. Timestamps use ``yyyy-MM-dd HH:mm:ss``, plus fractional seconds if nonzero."""
    timestamp_columns = {
        name: column(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamp_columns).write.options(sep=separator, **_CSV_OPTIONS).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read CSV with a header, matching columns by position and failing on malformed rows."""
    reader = spark.read.schema(schema).options(
        sep=separator, mode="FAILFAST", **_CSV_OPTIONS
    )
    if any(isinstance(field.dataType, StringType) for field in schema):
        # Quoted strings may contain newlines, and "" is an empty string while an empty field is null.
        reader = reader.options(multiLine=True, nullValue="\0")
    return reader.csv(path)


def write_report(
    findings: DataFrame, output_dir: str | None, name: str, strict: bool = False
) -> None:
    """Write findings as a new version of the CSV report ``name``. In ``strict`` mode, then raise if any exist."""
    with create_output_version(findings.sparkSession, output_dir, name) as version_dir:
        write_csv(findings, version_dir)
    if strict:
        raise_if_not_empty(
            findings, f"Found {name.replace('_', ' ')} (listed in {version_dir})"
        )


def export(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Write sorted copies to ``<path>/parquet`` and ``<path>/csv``, and return the Parquet copy.

    Rows are globally sorted across part files in filename order, so large exports are still written in parallel.
    """
    return export_sorted(checkpoint(df.orderBy(*order_by)), path)


def export_sorted(sorted_df: DataFrame, path: str) -> DataFrame:
    """Export a DataFrame that is already sorted and checkpointed. See :func:`export`."""
    write_csv(sorted_df, f"{path}/csv")
    return write_parquet(sorted_df, f"{path}/parquet")


def verify_export(parquet_df: DataFrame, path: str) -> None:
    """Raise ``DataError`` if the CSV copy of an :func:`export` does not match the checksum of ``parquet_df``."""
    csv_df = read_csv(parquet_df.sparkSession, f"{path}/csv", parquet_df.schema)
    if _compute_checksum(parquet_df) != _compute_checksum(csv_df):
        raise DataError(f"The Parquet and CSV copies in {path} differ")


def _compute_checksum(df: DataFrame) -> Row:
    columns = [column(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(col.isNull() for col in columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()
