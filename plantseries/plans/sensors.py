"""Sensor data quality and fault detection jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from plantseries.functions.times import HOUR, seconds_between
from plantseries.models.faults import FaultThresholds, detect_faults
from plantseries.models.offsets import estimate_offsets
from plantseries.operators.fusion import (
    compare_methods,
    deviations_from_group,
    hourly_member_levels,
)
from plantseries.operators.health import (
    compute_daily_coverage,
    find_duplicate_timestamps,
    find_reporting_gaps,
    find_stuck_runs,
    with_previous_reading,
)
from plantseries.operators.resample import in_time_range, is_valid_reading
from plantseries.settings import DEFAULTS, Settings
from plantseries.sources.tables import read_table, read_tables


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sensor's previous value and the elapsed seconds to each reading with a non-null timestamp."""
    readings = with_previous_reading(
        read_table(spark, data_dir, "readings").where(col("date").isNotNull())
    )
    elapsed = seconds_between("prev_date", "date").alias("seconds_since")
    return readings.select("point", "seq", "date", "value", "prev_value", elapsed)


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps per sensor, distinguishing identical values from conflicting ones."""
    return find_duplicate_timestamps(read_table(spark, data_dir, "readings"))


def sensor_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    max_gap_seconds: int = 1_800,
) -> DataFrame:
    """Find long reporting gaps per sensor, which forward filling would hide."""
    return find_reporting_gaps(
        read_table(spark, data_dir, "readings").where(is_valid_reading(settings)),
        max_gap_seconds,
    )


def stuck_sensor_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    min_rows: int = 10,
) -> DataFrame:
    """Find runs of consecutive identical values per sensor."""
    return find_stuck_runs(
        read_table(spark, data_dir, "readings").where(in_time_range(settings)), min_rows
    )


def daily_point_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    late_after_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Report the fraction of time buckets with a measurement and the late reading count per sensor and day."""
    readings = read_table(spark, data_dir, "readings").where(in_time_range(settings))
    return compute_daily_coverage(readings, settings.step_seconds, late_after_seconds)


def fuse_methods_compared(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Compare the mean, median and trimmed mean of redundant sensors, using measured values only."""
    readings, catalog = read_tables(spark, data_dir, "readings", "feature_catalog")
    return compare_methods(
        readings.where(is_valid_reading(settings)), catalog, bucket_seconds
    )


def member_deviation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sensor's deviation from its group's hourly median, for groups of three or more."""
    readings, catalog = read_tables(spark, data_dir, "readings", "feature_catalog")
    hourly_levels = hourly_member_levels(
        readings.where(is_valid_reading(settings)), catalog, at_least=3
    )
    return (
        deviations_from_group(hourly_levels, quorum=3)
        .groupBy("feature_id", "point")
        .agg(
            count("*").alias("n_hours"),
            avg("deviation").alias("bias"),
            avg(F.abs("deviation")).alias("mean_abs"),
            F.max(F.abs("deviation")).alias("max_abs"),
        )
    )


def sensor_offsets(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each redundant sensor's calibration offset, even if group members cover different time ranges."""
    readings, catalog = read_tables(spark, data_dir, "readings", "feature_catalog")
    return estimate_offsets(
        hourly_member_levels(
            readings.where(is_valid_reading(settings)), catalog, at_least=2
        )
    )


def sensor_fault_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    limits: FaultThresholds = FaultThresholds(),
) -> DataFrame:
    """Flag the periods in which a sensor is frozen, noisy or drifting while its values still look plausible."""
    readings, catalog, bounds = read_tables(
        spark, data_dir, "readings", "feature_catalog", "point_bounds"
    )
    return detect_faults(
        readings.where(is_valid_reading(settings)), catalog, bounds, limits, settings
    )


def auxiliary_sensor_faults(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    limits: FaultThresholds = FaultThresholds(),
) -> DataFrame:
    """Flag frozen, noisy or drifting legacy sensors on the auxiliary recorder, relative to their own history."""
    readings, catalog, bounds = read_tables(
        spark, data_dir, "aux_readings", "feature_catalog", "point_bounds"
    )
    return detect_faults(
        readings.where(is_valid_reading(settings)), catalog, bounds, limits, settings
    )
