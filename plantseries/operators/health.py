"""Sensor health checks: repeated and stuck values, reporting gaps, duplicate timestamps and coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    lead,
    sequence,
    stddev_samp,
    when,
)

from plantseries.functions.numbers import finite_or_null, nullify_non_finite
from plantseries.functions.times import (
    DAY,
    HOUR,
    bucket_start,
    calendar_day,
    interval_literal,
    epoch_seconds,
    seconds_between,
)
from plantseries.operators.ordered import (
    MAX_BLOCK_ROWS,
    assign_bounded_blocks,
    running_row_number,
    running_lag,
    with_running_columns,
)
from plantseries.operators.runs import RUN_ORDER, find_runs
from plantseries.workspace import checkpoint

READING_ORDER = ("date", "row_number", "value")


def _assign_reading_blocks(readings: DataFrame, max_block_rows: int) -> DataFrame:
    cleaned = nullify_non_finite(readings, ["value"]).select("point", *READING_ORDER)
    return assign_bounded_blocks(cleaned, ["point"], READING_ORDER, max_block_rows)


def with_previous_reading(
    readings: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Add a per-point row number (``seq``) and the lagged columns ``prev_value`` and ``prev_date``."""
    columns = {
        "seq": running_row_number(),
        "prev_value": running_lag("value"),
        "prev_date": running_lag("date"),
    }
    return with_running_columns(
        _assign_reading_blocks(readings, max_block_rows),
        ["point"],
        columns,
        READING_ORDER,
    )


def compute_stddev_and_repeats(
    readings: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Compute each point's row count, sample standard deviation and number of consecutive repeats."""
    return (
        with_previous_reading(readings, max_block_rows)
        .groupBy("point")
        .agg(
            count("*").alias("n_rows"),
            stddev_samp("value").alias("stddev"),
            count_if(col("value") == col("prev_value")).alias("n_repeats"),
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_rows: int, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive readings with an identical value."""
    blocks = _assign_reading_blocks(readings, max_block_rows)
    runs = find_runs(
        blocks, ["point"], same=["value"], min_rows=min_rows, order=READING_ORDER
    )
    stuck_runs = checkpoint(runs.where(col("value").isNotNull()))
    numbered_runs = with_running_columns(
        stuck_runs, ["point"], {"run_no": running_row_number()}, RUN_ORDER
    )
    return numbered_runs.select(
        "point", "run_no", "start_at", "end_at", "value", "n_rows"
    )


def compute_reporting_spans(readings: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Aggregate readings into one span per point and ``max_gap_seconds`` bucket, so no span contains a longer gap.

    The number of rows per sensor is then bounded by the time range, regardless of its sampling rate.
    """
    return (
        readings.withColumn("bucket", bucket_start("date", max_gap_seconds))
        .groupBy("point", "bucket")
        .agg(
            F.min("date").alias("start_at"),
            F.max("date").alias("end_at"),
            count("*").alias("n_readings"),
        )
        .drop("bucket")
    )


def find_reporting_gaps(readings: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive readings of a point."""
    prev_end_at = lag("end_at").over(Window.partitionBy("point").orderBy("start_at"))
    return (
        compute_reporting_spans(readings, max_gap_seconds)
        .select("point", prev_end_at.alias("start_at"), col("start_at").alias("end_at"))
        .withColumn("seconds", seconds_between("start_at", "end_at"))
        .where(col("seconds") > max_gap_seconds)
    )


def find_duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Find timestamps with multiple readings for a point and summarise how those readings differ.

    The readings are shuffled once, by point and hour. Duplicates are rare, so they are found by
    comparing adjacent rows before computing any distinct counts.
    """
    date = col("date")
    hour_window = Window.partitionBy("point", "hour").orderBy("date")
    return (
        nullify_non_finite(readings.where(date.isNotNull()), ["value"])
        .withColumn("hour", floor(epoch_seconds(date) / HOUR))
        .withColumn(
            "repeated",
            (date == lag(date).over(hour_window))
            | (date == lead(date).over(hour_window)),
        )
        .where(col("repeated") & col("point").isNotNull())
        .groupBy("point", "date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("value").alias("n_values"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            count_distinct("arrived_at").alias("n_arrivals"),
        )
    )


def compute_daily_coverage(
    readings: DataFrame, step_seconds: int, late_after_seconds: int
) -> DataFrame:
    """Compute daily total, missing and late reading counts and bucket coverage over each point's date range."""
    is_late = col("arrived_at") - col("date") > interval_literal(late_after_seconds)
    count_cols = ["n_readings", "n_missing", "n_late"]
    daily_counts = (
        readings.withColumns(
            {"day": calendar_day("date"), "bucket": bucket_start("date", step_seconds)}
        )
        .groupBy("point", "day", "bucket")
        .agg(
            count("*").alias("n_readings"),
            count_if(finite_or_null("value").isNull()).alias("n_missing"),
            count_if(is_late).alias("n_late"),
        )
        .groupBy("point", "day")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count_if(col("n_readings") > col("n_missing")).alias("n_buckets"),
        )
    )
    next_day = lead("day").over(Window.partitionBy("point").orderBy("day"))
    is_observed_day = col("each_day") == col("day")
    return (
        daily_counts.withColumn("until", coalesce(next_day - 1, "day"))
        .withColumn("each_day", explode(sequence("day", "until")))
        .select(
            "point",
            col("each_day").alias("day"),
            *(
                when(is_observed_day, col(name)).otherwise(0).alias(name)
                for name in (*count_cols, "n_buckets")
            ),
        )
        .withColumn("coverage", col("n_buckets") / (DAY / step_seconds))
    )
