"""Resample irregular readings into regular time buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from plantseries.functions.numbers import finite_or_null
from plantseries.functions.times import (
    DAY,
    HOUR,
    bucket_start,
    calendar_day,
    timestamp_ntz_literal,
    epoch_seconds,
)
from plantseries.operators.bounds import (
    apply_bounds,
    blanked,
    is_out_of_bounds,
    clamped,
    get_tightest_bounds,
    with_bounds,
    apply_joined_bounds,
)
from plantseries.operators.lookup import SALT, lookup_by_bucket
from plantseries.operators.ordered import full_partition_frame
from plantseries.operators.shuffles import estimate_num_partitions, repartition_by_keys
from plantseries.settings import DEFAULTS, Settings

# Number of consecutive steps kept in the same partition when the bounds join requires a shuffle.
_STEPS_PER_JOIN_BUCKET = 45


def in_time_range(settings: Settings = DEFAULTS) -> Column:
    """Return whether ``date`` is within the configured time range, inclusive of both ends."""
    return col("date").between(
        timestamp_ntz_literal(settings.start), timestamp_ntz_literal(settings.end)
    )


def is_valid_reading(settings: Settings = DEFAULTS) -> Column:
    """Return whether a reading is within the time range and has a finite value."""
    return in_time_range(settings) & finite_or_null("value").isNotNull()


def clean_readings(
    readings: DataFrame, point_bounds: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter readings to the time range and apply their physical bounds."""
    return apply_bounds(
        readings.where(in_time_range(settings)), point_bounds, settings.bounds_mode
    )


def group_by_bucket(
    readings: DataFrame, step_seconds: int, *extra_keys: str
) -> GroupedData:
    """Group by point and time bucket, replacing ``date`` with the bucket start."""
    return readings.withColumn("date", bucket_start("date", step_seconds)).groupBy(
        "point", "date", *extra_keys
    )


def compute_bucket_means(
    readings: DataFrame, step_seconds: int, *extra_keys: str
) -> DataFrame:
    """Compute the mean ``value`` and ``n_readings`` for each non-empty bucket."""
    buckets = group_by_bucket(readings, step_seconds, *extra_keys)
    return buckets.agg(avg("value").alias("value"), count("*").alias("n_readings"))


def clean_series(
    readings: DataFrame,
    point_bounds: DataFrame,
    settings: Settings = DEFAULTS,
    n_partitions: int | None = None,
) -> DataFrame:
    """Clean readings and average them per grid step. Bounds are applied to raw values before averaging."""
    return compute_bounded_means(
        readings, get_tightest_bounds(point_bounds), "left", settings, n_partitions
    )


def compute_bounded_means(
    readings: DataFrame,
    bounds: DataFrame,
    how: str,
    settings: Settings,
    n_partitions: int | None = None,
) -> DataFrame:
    """Resample as in :func:`clean_series` using ``lo`` and ``hi`` from ``bounds``, passing its other columns through.

    The readings are shuffled once, whether or not ``bounds`` is small enough to broadcast. If ``n_partitions``
    is set, aggregation happens only after the shuffle, so no task holds the buckets of an entire input file.
    """
    in_range = readings.where(in_time_range(settings)).select(
        "point", "date", finite_or_null("value").alias("value")
    )
    bucket_id = floor(
        epoch_seconds("date") / (settings.step_seconds * _STEPS_PER_JOIN_BUCKET)
    )
    joined = lookup_by_bucket(
        in_range, bounds, ["point"], how, bucket_id, n_partitions=n_partitions
    )
    bounded = apply_joined_bounds(joined, settings.bounds_mode)
    passthrough_cols = [
        name for name in bounded.columns if name not in in_range.columns
    ]
    return compute_bucket_means(bounded, settings.step_seconds, *passthrough_cols).drop(
        SALT
    )


def compute_exact_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact median ``value`` per key. Input values must be non-null.

    Spark's ``median`` holds a group's values in memory. Using cumulative value counts instead
    shuffles less data and can spill to disk, regardless of the sensor's sampling rate.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    cumulative_count = F.sum("count").over(window)
    midpoint = F.sum("count").over(full_partition_frame(window)) / 2
    return (
        df.groupBy(*keys, "value")
        .count()
        .withColumn(
            "in_middle",
            midpoint.between(cumulative_count - col("count"), cumulative_count),
        )
        .where("in_middle")
        .groupBy(*keys)
        .agg(avg("value").alias("value"))
    )


def compute_bucket_medians(readings: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """Compute the median per point and bucket using :func:`compute_exact_medians`."""
    return compute_exact_medians(
        readings.withColumn("date", bucket_start("date", step_seconds)),
        ["point", "date"],
    )


def compare_bounds_modes(
    readings: DataFrame, point_bounds: DataFrame, step_seconds: int
) -> DataFrame:
    """Compare bucket means across bounds modes for each point with out-of-bounds readings.

    Returns:
        Counts of all buckets (``n_buckets``), those with an out-of-bounds reading (``n_affected``), and
        those with no values left after blanking or dropping (``n_emptied``). For the remaining affected
        buckets, ``mean_shift`` and ``max_shift`` give the absolute difference between clamping and blanking.
    """
    buckets = group_by_bucket(with_bounds(readings, point_bounds), step_seconds).agg(
        bool_or(is_out_of_bounds()).alias("affected"),
        F.abs(avg(clamped()) - avg(blanked())).alias("shift"),
    )
    is_affected = col("affected")
    shift = col("shift")
    return (
        buckets.groupBy("point")
        .agg(
            count("*").alias("n_buckets"),
            count_if(is_affected).alias("n_affected"),
            count_if(is_affected & shift.isNull()).alias("n_emptied"),
            avg(when(is_affected, shift)).alias("mean_shift"),
            F.max(when(is_affected, shift)).alias("max_shift"),
        )
        .where(col("n_affected") > 0)
    )


def roll_up(series: DataFrame, steps: Sequence[int] = (60, HOUR, DAY)) -> DataFrame:
    """Compute count, mean, minimum and maximum at several resolutions with a single shuffle by point and day."""
    if any(DAY % step for step in steps):
        raise ValueError(f"Every step must divide a day: {steps}")
    df = series.where(col("value").isNotNull()).withColumn("day", calendar_day("date"))
    df = repartition_by_keys(df, ["point", "day"], estimate_num_partitions(series))
    for step in steps:
        period = struct(
            lit(step).alias("step_seconds"), bucket_start("date", step).alias("date")
        )
        df = df.withColumn(f"period_{step}", period)
    return (
        df.select(
            "point",
            "day",
            inline(array(*(f"period_{step}" for step in steps))),
            "value",
        )
        .groupBy("point", "day", "step_seconds", "date")
        .agg(
            count("*").alias("n_buckets"),
            avg("value").alias("avg"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .drop("day")
    )
