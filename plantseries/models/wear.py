"""Detect sustained level shifts in a mill's coal throughput per ampere.

The ratio also varies with mill loading and coal quality. These effects are estimated across the
fleet from hourly differences, which are insensitive to slow wear, and regressed out. The residual
noise is still autocorrelated over several hours, so its scale is also estimated, and a shift must
be significant relative to it.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    expm1,
    lag,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    when,
)

from plantseries.functions.columns import all_not_null, column
from plantseries.functions.numbers import (
    MEDIAN_ABS_DIFF_PER_SIGMA,
    finite_or_null,
    total,
)
from plantseries.functions.times import HOUR, bucket_start
from plantseries.models.linear import LinearModel
from plantseries.operators.lab import SLIP_FACTOR, with_latest_samples
from plantseries.operators.mills import is_running, per_mill, quotient
from plantseries.settings import DEFAULTS, Mill, Settings
from plantseries.workspace import checkpoint

COAL_QUALITY_COLUMNS = ("moisture", "ash", "volatiles", "heat_value")

_COVARIATES = ("log_feed", "load", *COAL_QUALITY_COLUMNS)


@dataclass(frozen=True)
class ShiftThresholds:
    """Thresholds for classifying a change in the adjusted ratio as a level shift.

    Attributes:
        lasting_hours: Minimum duration, in running hours, of the segments before and after the shift.
        wander_hours: Block length, in running hours, at which block means are assumed independent.
        min_change: Minimum relative change to report.
        min_score: Minimum size of the change, in standard errors.
    """

    lasting_hours: int = 36
    wander_hours: int = 12
    min_change: float = 0.01
    min_score: float = 3.0


def compute_mill_levels(
    frames: DataFrame, lab_results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the adjusted log ratio (``level``) and a ``weight`` per mill and running hour.

    The weight is the hour's count of running rows divided by the mill's maximum hourly count.
    """
    hourly_stats = with_latest_samples(
        checkpoint(_compute_hourly_mill_medians(frames, settings)),
        _nullify_lab_outliers(lab_results),
        COAL_QUALITY_COLUMNS,
    )
    return checkpoint(
        _with_adjusted_level(checkpoint(hourly_stats)).select(
            "unit_id", "mill", "date", "level", "weight"
        )
    )


def find_mills_with_insufficient_history(
    levels: DataFrame, thresholds: ShiftThresholds = ShiftThresholds()
) -> DataFrame:
    """Return mills that have run, but with too few ``running_hours`` for two minimum-length segments."""
    mills = levels.groupBy("unit_id", "mill").agg(
        F.sum("weight").alias("running_hours")
    )
    return mills.withColumn("needed_hours", lit(2 * thresholds.lasting_hours)).where(
        "running_hours < needed_hours"
    )


def detect_level_shifts(
    levels: DataFrame, thresholds: ShiftThresholds = ShiftThresholds()
) -> DataFrame:
    """Detect sustained level shifts in the output of :func:`compute_mill_levels`.

    Returns:
        ``unit_id``, ``mill`` and ``changed_at``; ``cause``, which is ``wear`` for a decrease and
        ``overhaul`` for an increase; ``ratio_before`` and ``ratio_after``, both adjusted to the mill's mean
        loading and coal quality; their relative ``change``; and ``score``, its size in standard errors.
    """
    shift = col("after") - col("before")
    return _detect_change_points(
        levels, _estimate_level_noise(levels, thresholds.wander_hours), thresholds
    ).select(
        "unit_id",
        "mill",
        col("date").alias("changed_at"),
        when(shift < 0, "wear").otherwise("overhaul").alias("cause"),
        exp("before").alias("ratio_before"),
        exp("after").alias("ratio_after"),
        expm1(shift).alias("change"),
        "score",
    )


def _compute_hourly_mill_medians(frames: DataFrame, settings: Settings) -> DataFrame:
    """Compute hourly medians per running mill. Medians are robust to starts, stops and brief weigher faults."""

    def build_mill_columns(mill: Mill) -> dict[str, Column]:
        return {
            "feed": when(is_running(mill, settings), column(mill.feed)),
            "ratio": quotient(mill),
        }

    return (
        frames.withColumn("date", bucket_start("date", HOUR))
        .select(
            "unit_id",
            "date",
            column(settings.load).alias("load"),
            per_mill(settings, build_mill_columns),
        )
        .where(col("feed") > 0)
        .groupBy("unit_id", "mill", "date")
        .agg(
            count("*").alias("n_rows"),
            log(percentile_approx("ratio", 0.5)).alias("log_ratio"),
            log(percentile_approx("feed", 0.5)).alias("log_feed"),
            percentile_approx("load", 0.5).alias("load"),
        )
        .withColumn(
            "weight",
            col("n_rows") / F.max("n_rows").over(Window.partitionBy("unit_id", "mill")),
        )
    )


def _nullify_lab_outliers(lab_results: DataFrame) -> DataFrame:
    """Null out lab values far enough from the fleet median to indicate a misplaced decimal point."""
    medians = lab_results.agg(
        *(percentile_approx(finite_or_null(name), 0.5) for name in COAL_QUALITY_COLUMNS)
    ).first()
    return lab_results.withColumns(
        {
            name: when(
                col(name).between(median / SLIP_FACTOR, median * SLIP_FACTOR), col(name)
            )
            for name, median in zip(COAL_QUALITY_COLUMNS, medians)
            if median is not None
        }
    )


def _with_adjusted_level(hourly_stats: DataFrame) -> DataFrame:
    """Add ``level``: the log ratio adjusted to the mill's mean loading and coal quality."""
    mill_window = Window.partitionBy("unit_id", "mill")
    ordered_window = mill_window.orderBy("date")
    sqrt_weight = sqrt(least("weight", lag("weight").over(ordered_window)))
    weighted_diffs = hourly_stats.select(
        *(
            (sqrt_weight * (col(name) - lag(name).over(ordered_window))).alias(name)
            for name in ("log_ratio", *_COVARIATES)
        )
    )
    model = LinearModel.fit(
        checkpoint(weighted_diffs.where(all_not_null(["log_ratio"]))),
        "log_ratio",
        _COVARIATES,
    )
    effects = [
        coalesce(col(name) - avg(name).over(mill_window), lit(0.0)) * coefficient
        for name, coefficient in (model.coefficients if model else {}).items()
    ]
    return hourly_stats.withColumn(
        "level", col("log_ratio") - total([lit(0.0), *effects])
    )


def _estimate_level_noise(levels: DataFrame, block_hours: int) -> float:
    """Estimate fleet-wide noise in ``level``, scaled so an ``n``-hour mean has standard error ``sigma / sqrt(n)``."""
    mill_window = Window.partitionBy("unit_id", "mill")
    median_abs_diff = (
        levels.withColumn(
            "stretch",
            ceil(F.sum("weight").over(mill_window.orderBy("date")) / block_hours),
        )
        .groupBy("unit_id", "mill", "stretch")
        .agg((F.sum(col("level") * col("weight")) / F.sum("weight")).alias("level"))
        .select(
            F.abs(
                col("level") - lag("level").over(mill_window.orderBy("stretch"))
            ).alias("step")
        )
        .agg(percentile_approx("step", 0.5))
        .first()[0]
    )
    return (
        (median_abs_diff or np.finfo(float).eps)
        / MEDIAN_ABS_DIFF_PER_SIGMA
        * block_hours**0.5
    )


def _detect_change_points(
    levels: DataFrame, sigma: float, thresholds: ShiftThresholds
) -> DataFrame:
    """Split each mill's series by binary segmentation and compare successive segments that meet the minimum duration.

    Each group holds one row per running hour of a mill, fewer than 9,000 per year.
    """
    min_segment_hours = thresholds.lasting_hours
    min_change = thresholds.min_change
    min_score = thresholds.min_score

    def detect_mill_shifts(table: pa.Table) -> pa.Table:
        """Find one mill's level shifts. Nested so it is pickled by value and executors don't need this package."""
        table = table.sort_by("date")
        weights = table["weight"].to_numpy()
        cum_levels, cum_hours = (
            np.append(0.0, np.cumsum(terms))
            for terms in (weights * table["level"].to_numpy(), weights)
        )

        def compare_segments(left: tuple, right: tuple) -> tuple:
            """Return both segment means and the score of their difference (0 if it is below ``min_change``)."""
            before, after = (
                (cum_levels[end] - cum_levels[start])
                / (cum_hours[end] - cum_hours[start])
                for start, end in (left, right)
            )
            std_error = sigma * np.sqrt(
                sum(
                    1 / (cum_hours[end] - cum_hours[start])
                    for start, end in (left, right)
                )
            )
            return (
                before,
                after,
                np.abs(after - before)
                / std_error
                * (np.abs(after - before) >= min_change),
            )

        segments, pending = [], [(0, len(table))]
        while pending:
            start, end = pending.pop()
            if end - start < 2 or cum_hours[end] - cum_hours[start] < min_segment_hours:
                continue
            splits = np.arange(start + 1, end)
            scores = compare_segments((start, splits), (splits, end))[2]
            if scores.max() >= min_score:
                best_split = splits[scores.argmax()]
                pending += [(best_split, end), (start, best_split)]
            else:
                segments.append((start, end))

        candidates = np.array(
            [
                (right[0], *compare_segments(left, right))
                for left, right in pairwise(segments)
            ]
        ).reshape(-1, 4)
        start_indexes, *metrics = candidates[candidates[:, 3] >= min_score].T
        shifts = table.drop_columns(["level", "weight"]).take(start_indexes.astype(int))
        return pa.table(
            [*shifts.columns, *metrics],
            names=[*shifts.column_names, "before", "after", "score"],
        )

    schema = "unit_id BIGINT, mill STRING, date TIMESTAMP_NTZ, before DOUBLE, after DOUBLE, score DOUBLE"
    return levels.groupBy("unit_id", "mill").applyInArrow(detect_mill_shifts, schema)
