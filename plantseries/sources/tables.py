"""Readers that load the input tables with their declared schemas."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plantseries import schemas
from plantseries.functions.numbers import nullify_non_finite
from plantseries.functions.times import calendar_date, timestamp_ntz_literal
from plantseries.sources.stores import readings_store
from plantseries.workspace import hadoop_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived wide frames, replacing non-finite measurements with null as frame operators expect."""
    return nullify_non_finite(
        read_table(spark, data_dir, "unit_frames"), schemas.MEASUREMENTS
    )


def current_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: tuple[date, date] | None = None,
    lab_prefix: str | None = None,
) -> DataFrame:
    """Read each point's post-ingest readings from a ``readings`` store, falling back to the input table.

    The store in ``output_dir`` takes precedence over one in ``data_dir``. The table is optional if a store exists.

    Args:
        days: The inclusive date range that the caller needs. Only the stores are filtered by it.
        lab_prefix: Exclude stored points with this prefix, for callers that add the current lab samples themselves.
    """
    stores = [
        readings_store(spark, folder)
        for folder in dict.fromkeys([data_dir, output_dir or data_dir])
    ]
    stores = [store for store in stores if store.exists()]
    fs, table_path = hadoop_path(spark, f"{data_dir}/readings.parquet")
    use_table = fs.exists(table_path) or not stores
    readings = (
        read_table(spark, data_dir, "readings").drop("arrived_at")
        if use_table
        else None
    )
    for store in stores:
        stored_df = store.read(days=days)
        if lab_prefix is not None:
            stored_df = stored_df.where(~col("point").startswith(lab_prefix))
        readings = (
            stored_df
            if readings is None
            else store.others_in(readings).union(stored_df)
        )
    return readings


def read_arrivals(spark: SparkSession, data_dir: str, since: datetime) -> DataFrame:
    """Return the readings that arrived at or after ``since``.

    Filters on ``arrived_at`` cannot be pushed down to Parquet. If the table is partitioned or sorted by
    an ``arrival_day`` date column, earlier days are pruned from the scan.
    """
    arrival_day = col("arrival_day")
    return (
        spark.read.schema(f"{schemas.TABLES['readings']}, arrival_day DATE")
        .parquet(f"{data_dir}/readings.parquet")
        .where(arrival_day.isNull() | (arrival_day >= calendar_date(since.date())))
        .where(col("arrived_at") >= timestamp_ntz_literal(since))
        .drop("arrival_day")
    )
