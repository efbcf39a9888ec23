"""Incrementally upsert new and late-arriving readings into a table of bucket means."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide

from plantseries import schemas
from plantseries.operators.resample import group_by_bucket, clean_readings
from plantseries.settings import Settings
from plantseries.sources.stores import UpsertTable
from plantseries.workspace import checkpoint, checkpoint_to_parquet

_MERGE_KEYS = ["point", "date"]
_AGGREGATE_COLUMNS = ("n_readings", "n_values", "total")


def get_series_upsert_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of bucket means, their totals, and the increments that created and last updated them."""
    schema = f"{schemas.RESAMPLED_SERIES}, n_values BIGINT, total DOUBLE, made_by STRING, changed_by STRING"
    return UpsertTable(spark, path, schema, _MERGE_KEYS, time="date")


def merge_increment(
    table: UpsertTable, readings: DataFrame, step_seconds: int, label: str
) -> bool:
    """Merge cleaned ``readings`` into their buckets, unless the increment ``label`` was already merged.

    Reads only the increment's points, each from its earliest day in the increment, and writes only affected buckets.

    Returns:
        True if the increment was new, False if it was skipped.
    """
    if table.has(label):
        return False
    buckets = group_by_bucket(readings, step_seconds).agg(
        count("*").alias("n_readings"),
        count("value").alias("n_values"),
        coalesce(F.sum("value"), lit(0.0)).alias("total"),
        lit(label).alias("made_by"),
    )
    if table.exists():
        buckets = checkpoint(buckets)
        existing = table.read_from(buckets, "date").select(
            *_MERGE_KEYS, struct(*_AGGREGATE_COLUMNS, "made_by").alias("stored")
        )
        merged_totals = {
            name: col(name) + coalesce(f"stored.{name}", lit(0))
            for name in _AGGREGATE_COLUMNS
        }
        made_by = coalesce("stored.made_by", "made_by")
        buckets = buckets.join(existing, _MERGE_KEYS, "left").withColumns(
            {**merged_totals, "made_by": made_by}
        )
    table.upsert(
        buckets.withColumns(
            {"value": try_divide("total", "n_values"), "changed_by": lit(label)}
        ),
        label,
    )
    return True


def merge_arrivals(
    table: UpsertTable,
    new_readings: DataFrame,
    point_bounds: DataFrame,
    settings: Settings,
) -> None:
    """Merge raw readings that have arrived since :func:`get_high_watermark`, scanning the source once.

    The increment is labelled with the timestamp just after its last arrival, so the table itself
    stores the watermark for the next increment.
    """
    new_readings = checkpoint_to_parquet(
        new_readings.select("point", "date", "value", "arrived_at")
    )
    if last_arrival := new_readings.agg(F.max("arrived_at")).first()[0]:
        label = format_arrival_label(last_arrival + timedelta.resolution)
        merge_increment(
            table,
            clean_readings(new_readings, point_bounds, settings),
            settings.step_seconds,
            label,
        )


def get_high_watermark(table: UpsertTable) -> datetime:
    """Return the arrival time before which all readings are merged. The table must already have been written."""
    return datetime.fromisoformat(table.last_label())


def format_arrival_label(watermark: datetime) -> str:
    """Format the label of the increment ending at arrival time ``watermark``. Labels sort chronologically."""
    return (
        watermark.isoformat(timespec="microseconds").replace("-", "").replace(":", "")
    )
