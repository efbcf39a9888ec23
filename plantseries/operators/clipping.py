"""Compute sensor statistics with outliers removed by iterative sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide, when

from plantseries.functions.numbers import finite_or_null
from plantseries.operators.lookup import Dimension, lookup
from plantseries.workspace import checkpoint

MAX_VALUES_PER_TASK = 1_000_000

# Adds per-point aggregates as columns on each row.
_AttachAggregatesFn = Callable[[DataFrame, dict[str, Column]], DataFrame]


def compute_sigma_clipped_stats(
    readings: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 10,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute per-point statistics after iteratively removing values with an absolute z-score above ``sigmas``.

    Each pass operates on value counts, whose cardinality is limited by sensor resolution. Points with
    up to ``max_values`` distinct values run all passes after a single shuffle. Higher-cardinality
    points use the same calculation with a distributed aggregation per step.
    """
    value_counts = checkpoint(
        readings.where(finite_or_null("value").isNotNull())
        .groupBy("point", "value")
        .count()
        .withColumn("removed_in", lit(0))
    )
    cardinalities = value_counts.groupBy("point").agg(count("*").alias("size"))
    hot_keys = Dimension(cardinalities.where(col("size") > max_values))

    def clip(rows: DataFrame, attach_aggregates: _AttachAggregatesFn) -> DataFrame:
        for pass_number in range(1, max_passes + 1):
            rows = _clip_once(rows, attach_aggregates, pass_number, sigmas)
        return rows

    if hot_keys.is_empty:
        clipped = clip(value_counts, _attach_by_window)
    else:
        regular, skewed = (
            lookup(value_counts, hot_keys, ["point"], how, spread="value")
            for how in ("left_anti", "left_semi")
        )
        clipped = clip(regular, _attach_by_window).unionByName(
            clip(skewed, _attach_by_lookup)
        )

    value = _null_if_clipped("value")
    weight = _null_if_clipped("count")
    return clipped.groupBy("point").agg(
        F.sum("count").alias("n_values"),
        F.sum(weight).alias("n_kept"),
        F.max("removed_in").alias("n_rounds"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (F.sum(value * weight) / F.sum(weight)).alias("avg"),
    )


def _attach_by_window(rows: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    point_window = Window.partitionBy("point")
    return rows.withColumns(
        {name: aggregate.over(point_window) for name, aggregate in aggregates.items()}
    )


def _attach_by_lookup(rows: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    totals = rows.groupBy("point").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return checkpoint(lookup(rows, totals, ["point"], spread="value"))


def _null_if_clipped(col_name: str) -> Column:
    return when(col("removed_in") == 0, col(col_name))


def _clip_once(
    value_counts: DataFrame,
    attach_aggregates: _AttachAggregatesFn,
    pass_number: int,
    sigmas: float,
) -> DataFrame:
    value = _null_if_clipped("value")
    weight = _null_if_clipped("count")
    deviation = F.abs(value - col("sum") / col("n"))
    value_counts = attach_aggregates(
        value_counts, {"n": F.sum(weight), "sum": F.sum(value * weight)}
    )
    value_counts = attach_aggregates(
        value_counts, {"squares": F.sum(deviation * deviation * weight)}
    )
    is_outlier = deviation > sigmas * sqrt(try_divide("squares", col("n") - 1))
    removed_in = when(is_outlier, pass_number).otherwise(col("removed_in"))
    return value_counts.select(
        "point", "value", "count", removed_in.alias("removed_in")
    )
