"""Apply physical sensor bounds to raw readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from plantseries.functions.numbers import finite_or_null, varies, nullify_non_finite
from plantseries.operators.catalog import explode_point_list
from plantseries.operators.lookup import lookup


def get_tightest_bounds(point_bounds: DataFrame) -> DataFrame:
    """Return the largest ``lo`` and smallest ``hi`` for each point; null means unbounded."""
    return point_bounds.groupBy("point").agg(
        F.max(finite_or_null("lo")).alias("lo"), F.min(finite_or_null("hi")).alias("hi")
    )


def with_bounds(readings: DataFrame, point_bounds: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi`` to every reading and replace non-finite values with null."""
    return lookup(
        nullify_non_finite(readings, ["value"]),
        get_tightest_bounds(point_bounds),
        ["point"],
        "left",
    )


def bounds_status() -> Column:
    """Classify ``value`` as ``missing``, or as ``above``, ``below`` or ``inside`` its bounds."""
    value = col("value")
    return (
        when(value.isNull(), "missing")
        .when(value > col("hi"), "above")
        .when(value < col("lo"), "below")
        .otherwise("inside")
    )


def is_out_of_bounds() -> Column:
    """Return whether ``value`` is below ``lo`` or above ``hi``. The result is never null."""
    return coalesce((col("value") < col("lo")) | (col("value") > col("hi")), lit(False))


def clamped() -> Column:
    """Return ``value`` capped at ``hi`` and then floored at ``lo``, preserving nulls."""
    return when(col("value").isNotNull(), greatest(least("value", "hi"), "lo"))


def blanked() -> Column:
    """Return ``value``, or null if it is out of bounds."""
    return when(~is_out_of_bounds(), col("value"))


def apply_bounds(
    readings: DataFrame, point_bounds: DataFrame, mode: str = "clamp"
) -> DataFrame:
    """Handle out-of-bounds readings according to ``mode``: ``clamp``, ``blank`` or ``drop``."""
    return apply_joined_bounds(with_bounds(readings, point_bounds), mode)


def apply_joined_bounds(readings: DataFrame, mode: str) -> DataFrame:
    """Apply bounds as in :func:`apply_bounds` to readings that already have ``lo`` and ``hi`` columns."""
    if mode == "drop":
        return readings.where(~is_out_of_bounds()).drop("lo", "hi")
    value_fn = {"clamp": clamped, "blank": blanked}[mode]
    return readings.withColumn("value", value_fn()).drop("lo", "hi")


def count_violations(readings: DataFrame, point_bounds: DataFrame) -> DataFrame:
    """Count violations of each bound per point and compute the mean before and after clamping."""
    return (
        with_bounds(readings, point_bounds)
        .groupBy("point", "lo", "hi")
        .agg(
            count("value").alias("n_values"),
            count_if(col("value") < col("lo")).alias("n_below"),
            count_if(col("value") > col("hi")).alias("n_above"),
            avg("value").alias("raw_avg"),
            avg(clamped()).alias("bounded_avg"),
        )
    )


def count_bounds_rows(point_bounds: DataFrame) -> DataFrame:
    """Count total (``n_rows``) and distinct (``n_variants``) bounds per point, flagging any ``inverted`` range."""
    return (
        nullify_non_finite(point_bounds, ["lo", "hi"])
        .groupBy("point")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(struct("lo", "hi")).alias("n_variants"),
            bool_or(col("lo") > col("hi")).alias("inverted"),
        )
    )


def conflicting_bounds(point_bounds: DataFrame) -> DataFrame:
    """Return points with more than one distinct pair of bounds."""
    return count_bounds_rows(point_bounds).where(col("n_variants") > 1).drop("inverted")


def compare_group_bounds(
    sensor_groups: DataFrame, point_bounds: DataFrame
) -> DataFrame:
    """Flag differing lower bounds and differing upper bounds in each group of two or more points."""
    return (
        explode_point_list(sensor_groups, "points", ",")
        .where(col("list_size") >= 2)
        .join(get_tightest_bounds(point_bounds), "point", "left")
        .groupBy("group_id", "caption")
        .agg(
            count("*").alias("n_points"),
            count_if(col("lo").isNull() & col("hi").isNull()).alias("n_unbounded"),
            varies("lo").alias("lo_differs"),
            varies("hi").alias("hi_differs"),
        )
    )
