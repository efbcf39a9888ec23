"""Detect sensor faults that stay within physical bounds: frozen, noisy and drifting periods.

There is no per-sensor configuration. Baselines are learned from each sensor's history and checked
against its peers (the other members of its feature) and its unit's load, so real process changes are
not flagged as faults. Data is partitioned by sensor or by feature and hour, never by feature alone.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    exists,
    greatest,
    lag,
    last,
    least,
    lit,
    log,
    median,
    nullif,
    percentile_approx,
    regr_slope,
    sort_array,
    stddev,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from plantseries.functions.numbers import MEDIAN_ABS_DIFF_PER_SIGMA, sorted_median
from plantseries.functions.times import HOUR, bucket_start, interval_literal
from plantseries.operators.bounds import is_out_of_bounds, with_bounds
from plantseries.operators.catalog import get_distinct_members
from plantseries.operators.health import READING_ORDER
from plantseries.operators.lookup import lookup
from plantseries.operators.ordered import (
    BLOCK,
    preceding_rows_frame,
    assign_bounded_blocks,
)
from plantseries.operators.runs import find_runs, merge_intervals
from plantseries.settings import DEFAULTS, Settings
from plantseries.workspace import checkpoint

_MEMBER_COLUMNS = ("feature_id", "unit_id", "feature", "point")
# A sensor is active while its absolute level exceeds this fraction of its 90th percentile.
_ACTIVE_FRACTION = 0.1
# An hourly change this many times the typical one is treated as a process step change, not drift.
_STEP_FACTOR = 5.0


@dataclass(frozen=True)
class FaultThresholds:
    """Thresholds for classifying a deviation from baseline as a fault.

    Attributes:
        frozen_rows, frozen_chance: Minimum number of identical readings in a frozen run, and maximum
            probability of that run occurring anywhere in the sensor's history given its repeat rate.
        noise_factor, noise_hours: Minimum ratio of a noisy sensor's reading-to-reading change to its
            typical change, and minimum duration.
        drift_sigmas, drift_hours: Minimum shift in a sensor's offset from its peer group, in standard
            deviations, and minimum duration. The first ``drift_hours`` define the baseline offset.
        lone_sigmas, baseline_hours: Minimum drift for a sensor without peers, excluding load effects
            and step changes, in standard deviations of its first ``baseline_hours``.
    """

    frozen_rows: int = 6
    frozen_chance: float = 1e-4
    noise_factor: float = 4.0
    noise_hours: int = 3
    drift_sigmas: float = 3.0
    drift_hours: int = 12
    lone_sigmas: float = 4.0
    baseline_hours: int = 24


def detect_faults(
    readings: DataFrame,
    catalog: DataFrame,
    point_bounds: DataFrame,
    thresholds: FaultThresholds = FaultThresholds(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect fault periods for all sensors. Every reading must have a non-null date and value.

    Returns:
        The feature columns (null for a sensor not in the catalog) and ``point``; ``fault``, one of ``frozen``,
        ``noisy``, ``drifting`` or ``diverging`` (reported for both when one of only two sensors drifts);
        ``start_at`` and ``end_at``; ``n_readings``; and ``severity``, the score as a multiple of its threshold.
    """
    valid_readings = with_bounds(readings, point_bounds).where(~is_out_of_bounds())
    block_readings = assign_bounded_blocks(
        valid_readings.select("point", *READING_ORDER), ["point"], READING_ORDER
    )
    hourly_stats = checkpoint(_compute_hourly_stats(block_readings))
    member_stats = checkpoint(_with_operating_context(hourly_stats, catalog, settings))

    frozen_runs = _exclude_plausible_zero_runs(
        _find_frozen_runs(block_readings, hourly_stats, thresholds), member_stats
    )
    periods = frozen_runs.unionByName(
        _merge_fault_periods(
            _score_faults(member_stats, thresholds, settings), thresholds
        )
    )
    return periods.select(
        *_MEMBER_COLUMNS, "fault", "start_at", "end_at", "n_readings", "severity"
    )


def _peer_group_window() -> WindowSpec:
    return Window.partitionBy(
        "feature_id", when(col("feature_id").isNull(), col("point")), "hour"
    )


def _sensor_history_window() -> WindowSpec:
    return Window.partitionBy("feature_id", "point")


def _is_idle(value: Column) -> Column:
    """Check for a zero reading. Stopped equipment reads a constant zero, which says nothing about noise or drift."""
    return value == 0


def _compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute the median level, median change between readings and repeat count per point and hour."""
    value = col("value")
    prev_value = col("before")
    block_window = Window.partitionBy("point", BLOCK).orderBy(*READING_ORDER)
    abs_diff = when(~_is_idle(value) & ~_is_idle(prev_value), F.abs(value - prev_value))
    return (
        readings.withColumn("before", lag(value).over(block_window))
        .withColumn("hour", bucket_start("date", HOUR))
        .groupBy("point", "hour")
        .agg(
            count("*").alias("n_readings"),
            percentile_approx(value, 0.5).alias("level"),
            percentile_approx(abs_diff, 0.5).alias("jump"),
            count(abs_diff).alias("n_jumps"),
            count_if(abs_diff == 0).alias("n_repeats"),
        )
    )


def _with_operating_context(
    hourly_stats: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Add each hour's feature, member count, unit ``load`` and whether a zero reading is ``implausible``.

    Zero is implausible if most peers are active or, without peers, if the unit is running (mills may still idle).
    """
    member_stats = lookup(
        hourly_stats, get_distinct_members(catalog), ["point"], "left", spread="hour"
    )
    is_load = col("feature") == settings.load
    unit_loads = (
        member_stats.where(is_load)
        .groupBy("unit_id", "hour")
        .agg(avg("level").alias("load"))
    )
    abs_level = F.abs("level")
    n_peers = col("n_members") - 1
    n_active_peers = count_if("active").over(_peer_group_window()) - col("active").cast(
        "int"
    )
    may_idle = col("feature").isin(
        *settings.feeds, *(mill.current for mill in settings.mills)
    )
    expect_active = (col("load") >= settings.min_load) & ~may_idle
    return (
        member_stats.join(unit_loads, ["unit_id", "hour"], "left")
        .withColumn(
            "active",
            abs_level
            > _ACTIVE_FRACTION
            * percentile_approx(abs_level, 0.9).over(_sensor_history_window()),
        )
        .withColumn("n_members", count("*").over(_peer_group_window()))
        .withColumn(
            "implausible",
            when(n_peers > 0, 2 * n_active_peers > n_peers).otherwise(expect_active),
        )
    )


def _find_frozen_runs(
    readings: DataFrame, hourly_stats: DataFrame, thresholds: FaultThresholds
) -> DataFrame:
    """Find constant-value runs that are too long to occur by chance, given the sensor's repeat rate."""
    overall_rate = (F.sum("n_repeats") + 1) / (F.sum("n_jumps") + 2)
    # The median hourly rate is robust to frozen hours unless they make up most of the history.
    n_jumps = nullif("n_jumps", lit(0))
    hourly_rate = percentile_approx((col("n_repeats") + 1) / (n_jumps + 1), 0.5)
    repeat_stats = hourly_stats.groupBy("point").agg(
        F.sum("n_readings").alias("n_history"),
        least(overall_rate, hourly_rate).alias("repeat_rate"),
    )
    runs = find_runs(
        readings,
        ["point"],
        same=["value"],
        min_rows=thresholds.frozen_rows,
        order=READING_ORDER,
    )
    log_probability = log("n_history") + (col("n_rows") - 1) * log("repeat_rate")
    return (
        runs.join(repeat_stats, "point")
        .withColumns(
            {
                "fault": lit("frozen"),
                "severity": log_probability / math.log(thresholds.frozen_chance),
            }
        )
        .where(col("severity") >= 1)
        .select(
            "point",
            "value",
            "fault",
            "start_at",
            "end_at",
            col("n_rows").alias("n_readings"),
            "severity",
        )
    )


def _exclude_plausible_zero_runs(runs: DataFrame, member_stats: DataFrame) -> DataFrame:
    """Join frozen runs to their features, keeping zero runs only if they span a full hour where zero is implausible."""
    implausible_hours = member_stats.groupBy(*_MEMBER_COLUMNS).agg(
        collect_list(when(col("implausible"), col("hour"))).alias("hours")
    )
    has_implausible_hour = exists(
        "hours",
        lambda hour: hour.between(
            col("start_at"), col("end_at") - interval_literal(HOUR)
        ),
    )
    return (
        runs.join(implausible_hours, "point")
        .where(~_is_idle(col("value")) | has_implausible_hour)
        .drop("value", "hours")
    )


def _score_faults(
    member_stats: DataFrame, thresholds: FaultThresholds, settings: Settings
) -> DataFrame:
    """Return one row per member, hour and ``fault`` type, with its ``severity``."""
    max_members = col("most_members")
    # Load follows a setpoint, so drift in a load sensor cannot be detected without a peer.
    baseline_drift = when(~col("feature").eqNullSafe(settings.load), col("own_drift"))
    return (
        _with_group_drift_score(
            _with_noise_score(
                _with_baseline_drift_score(member_stats, thresholds), thresholds
            ),
            thresholds,
        )
        .withColumn("most_members", F.max("n_members").over(_sensor_history_window()))
        .withColumn(
            "drift", when(max_members > 1, col("drift")).otherwise(baseline_drift)
        )
        .withColumn(
            "drift_fault", when(max_members == 2, "diverging").otherwise("drifting")
        )
        .selectExpr(
            *_MEMBER_COLUMNS,
            "hour",
            "n_readings",
            "stack(2, 'noisy', noise, drift_fault, drift) AS (fault, severity)"
        )
    )


def _with_noise_score(df: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Score each member's noise relative to its own baseline, discounting noise shared by its peer group."""
    abs_diff = when((col("n_jumps") >= 2) & (col("jump") > 0), col("jump"))
    # Use the lower median so that, with two sensors, the less noisy one represents process noise.
    group_noise = when(
        count("unrest").over(_peer_group_window()) > 1,
        percentile_approx("unrest", 0.5).over(_peer_group_window()),
    )
    df = df.withColumn(
        "unrest", abs_diff / median(abs_diff).over(_sensor_history_window())
    )
    return df.withColumn(
        "noise",
        col("unrest") / greatest(group_noise, lit(1.0)) / thresholds.noise_factor,
    )


def _with_group_drift_score(df: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Score each member's drift from its peer group since the start, relative to its hourly noise.

    Each member's baseline offset is subtracted first. Otherwise a drifting member would shift the
    group median as it crosses its peers, making them appear to drift too.
    """
    ordered_window = _sensor_history_window().orderBy("hour")
    level, offset = col("level"), col("offset")
    group_offset = when(
        col("n_members") > 1, level - median(level).over(_peer_group_window())
    )
    baseline_offset = when(
        count(offset).over(ordered_window) <= thresholds.drift_hours, offset
    )
    half_width = thresholds.drift_hours // 2
    rolling_offsets = collect_list(offset).over(
        ordered_window.rowsBetween(-half_width, half_width)
    )
    offset_change = nullif(F.abs(offset - lag(offset).over(ordered_window)), lit(0.0))
    sigma = median("step").over(_sensor_history_window()) / MEDIAN_ABS_DIFF_PER_SIGMA
    drift_score = (
        F.abs(sorted_median(sort_array("nearby"))) / sigma / thresholds.drift_sigmas
    )
    return (
        df.withColumn("offset", group_offset)
        .withColumn("early", baseline_offset)
        .withColumn("level", level - median("early").over(_sensor_history_window()))
        .withColumn("offset", group_offset)
        .withColumns({"nearby": rolling_offsets, "step": offset_change})
        .withColumn("drift", when(offset.isNotNull(), drift_score))
    )


def _with_baseline_drift_score(df: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Score each sensor's drift from its initial baseline, after adjusting for load.

    The load effect is estimated from hourly differences, which are insensitive to slow drift. The residuals
    are summed cumulatively with and without step changes, and both sums must deviate from their baselines.
    """
    ordered_window = _sensor_history_window().orderBy("hour")
    is_operating = ~_is_idle(col("level"))
    change = col("change")

    def diff_from_previous(name: str) -> Column:
        operating_value = when(is_operating, col(name))
        return operating_value - last(operating_value, True).over(
            preceding_rows_frame(ordered_window)
        )

    def collect_sorted_window(value: Column | str, half_width: int) -> Column:
        return sort_array(
            collect_list(value).over(
                ordered_window.rowsBetween(-half_width, half_width)
            )
        )

    trend = sorted_median(col("trend"))
    gradual_change = when(
        F.abs(change - trend) > _STEP_FACTOR * col("usual"), trend
    ).otherwise(change)
    df = (
        df.withColumns(
            {
                "change": diff_from_previous("level"),
                "load_change": diff_from_previous("load"),
            }
        )
        .withColumn(
            "explained",
            regr_slope("change", "load_change").over(_sensor_history_window())
            * col("load_change"),
        )
        .withColumn("change", change - zeroifnull("explained"))
        .withColumns(
            {
                "usual": median(F.abs(change)).over(_sensor_history_window()),
                "trend": collect_sorted_window(change, 2),
            }
        )
        .withColumns(
            {
                "course": F.sum(change).over(ordered_window),
                "creep": F.sum(gradual_change).over(ordered_window),
            }
        )
        .withColumn(
            "is_early",
            change.isNotNull()
            & (count(change).over(ordered_window) <= thresholds.baseline_hours),
        )
    )
    z_scores = []
    for name in ("course", "creep"):
        baseline_value = when(col("is_early"), col(name))
        stats = struct(
            collect_sorted_window(name, thresholds.drift_hours // 2).alias("nearby"),
            avg(baseline_value).over(_sensor_history_window()).alias("normal"),
            greatest(
                stddev(baseline_value).over(_sensor_history_window()),
                col("usual") / MEDIAN_ABS_DIFF_PER_SIGMA,
            ).alias("swing"),
        )
        df = df.withColumn(name, stats)
        z_scores.append(
            try_divide(
                sorted_median(col(name).nearby) - col(name).normal, col(name).swing
            )
        )
    total_z, gradual_z = z_scores
    return df.withColumn(
        "own_drift",
        when(
            is_operating & (total_z * gradual_z > 0),
            least(F.abs(total_z), F.abs(gradual_z)) / thresholds.lone_sigmas,
        ),
    )


def _merge_fault_periods(
    hourly_scores: DataFrame, thresholds: FaultThresholds
) -> DataFrame:
    """Merge faulty hours at most one hour apart, keeping periods that meet the minimum duration."""
    faulty_hours = hourly_scores.where(col("severity") >= 1).withColumns(
        {
            "start_at": col("hour"),
            "end_at": col("hour") + interval_literal(HOUR),
            "n_hours": lit(1),
        }
    )
    aggregations = {"n_readings": F.sum, "severity": F.max, "n_hours": F.sum}
    periods = merge_intervals(
        faulty_hours, [*_MEMBER_COLUMNS, "fault"], HOUR, aggregations
    )
    min_hours = when(col("fault") == "noisy", thresholds.noise_hours).otherwise(
        thresholds.drift_hours
    )
    return periods.where(col("n_hours") >= min_hours).drop("n_hours")
