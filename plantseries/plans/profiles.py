"""Jobs that compute summary statistics for each sensor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from plantseries.functions.numbers import round_double_columns
from plantseries.operators.catalog import get_distinct_members
from plantseries.operators.clipping import compute_sigma_clipped_stats
from plantseries.operators.health import compute_stddev_and_repeats
from plantseries.operators.lab import with_lab_readings
from plantseries.operators.outages import outside_outages
from plantseries.operators.profile import (
    distinct_counts,
    percentiles,
    pooled_tails,
    running_profile,
    trailing_quartiles,
    value_ranges,
)
from plantseries.operators.resample import is_valid_reading
from plantseries.operators.unit_state import with_unit_state
from plantseries.settings import DEFAULTS, Settings
from plantseries.sources.outputs import write_report
from plantseries.sources.tables import current_readings, read_table, read_tables
from plantseries.workspace import checkpoint


def profile_points(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the maximum, minimum and mean of every sensor and lab point, before any cleaning.

    Values are rounded in the ``profile`` CSV report but not in the returned DataFrame.
    """
    sensor_readings = current_readings(
        spark, data_dir, output_dir, lab_prefix=settings.lab_prefix
    )
    lab_tables = read_tables(spark, data_dir, "lab_results", "feature_catalog")
    profile = checkpoint(
        value_ranges(with_lab_readings(sensor_readings, *lab_tables, settings))
    )
    write_report(round_double_columns(profile).orderBy("point"), output_dir, "profile")
    return profile


def profile_spread_and_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's row count, standard deviation and frequency of repeated values."""
    return compute_stddev_and_repeats(read_table(spark, data_dir, "readings"))


def profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's lower and upper quartile."""
    return percentiles(
        read_table(spark, data_dir, "readings"),
        "point",
        {"low_quartile": 0.25, "high_quartile": 0.75},
    )


def profile_outside_outages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile every sensor, excluding the readings taken during listed outages.

    Values are rounded in the ``profile_outside_outages`` CSV report but not in the returned DataFrame.
    """
    tables = read_tables(
        spark, data_dir, "readings", "feature_catalog", "outage_periods"
    )
    profile = checkpoint(running_profile(outside_outages(*tables)))
    write_report(
        round_double_columns(profile).orderBy("point"),
        output_dir,
        "profile_outside_outages",
    )
    return profile


def profile_while_running(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each catalog sensor by unit state, so shutdowns do not distort its operating range."""
    readings, catalog = read_tables(spark, data_dir, "readings", "feature_catalog")
    return (
        with_unit_state(readings.where(is_valid_reading(settings)), catalog, settings)
        .groupBy("unit_id", "point", "unit_state")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            avg("value").alias("avg"),
        )
    )


def weekly_quartiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each sensor's quartiles per day over a trailing seven-day window, to show slow drift."""
    return trailing_quartiles(
        read_table(spark, data_dir, "readings").where(is_valid_reading(settings)),
        days=7,
    )


def distinct_value_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's distinct value count, to identify switches and dead channels."""
    return distinct_counts(read_table(spark, data_dir, "readings"))


def clipped_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor after removing spikes and error codes with iterative three-sigma clipping."""
    return compute_sigma_clipped_stats(
        read_table(spark, data_dir, "readings"), sigmas=3.0, max_passes=10
    )


def suggest_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    tail: float = 0.005,
) -> DataFrame:
    """Suggest lower and upper bounds for each feature from the tail quantiles of its sensors' pooled readings.

    Writes them for every member to the ``suggested_bounds`` report, in the bounds file format.
    """
    readings, catalog = read_tables(spark, data_dir, "readings", "feature_catalog")
    bounds = checkpoint(
        pooled_tails(readings.where(is_valid_reading(settings)), catalog, tail)
    )
    member_bounds = (
        get_distinct_members(catalog)
        .join(bounds, "feature_id")
        .orderBy("feature_id", "point")
    )
    write_report(
        member_bounds.select("point", "lo", "hi"), output_dir, "suggested_bounds"
    )
    return bounds
