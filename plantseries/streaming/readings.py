"""Live tables over a stream of readings.

Results with small per-key state use Spark's built-in streaming aggregation. Where arbitrarily
late data can change an earlier result, state is persisted in a table instead, and each micro-batch
reads only the rows that it can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, try_divide

from plantseries import schemas
from plantseries.functions.numbers import nullify_non_finite
from plantseries.functions.times import HOUR, interval_literal
from plantseries.operators.health import compute_reporting_spans
from plantseries.operators.profile import running_profile
from plantseries.operators.resample import (
    group_by_bucket,
    clean_readings,
    in_time_range,
    is_valid_reading,
)
from plantseries.operators.rules import rule_breaches
from plantseries.operators.runs import merge_intervals
from plantseries.settings import DEFAULTS, Settings
from plantseries.sources.stores import UpsertTable
from plantseries.streaming.live import LiveTable, appended, per_batch
from plantseries.workspace import checkpoint


def resampled_series(
    readings: DataFrame,
    point_bounds: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    max_delay_seconds: int = 6 * HOUR,
) -> LiveTable:
    """Maintain bucket means of in-bounds values in ``buckets``; readings over the delay limit go to ``late_readings``.

    Lateness depends only on a reading's own arrival delay. Each batch's partial aggregates are merged exactly
    once, so there is no watermark, and backlog files can arrive in any order.
    """
    is_late = col("arrived_at") - col("date") > interval_literal(max_delay_seconds)
    agg_exprs = {
        "total": F.sum("value"),
        "n_values": count("value"),
        "n_readings": count("*"),
    }
    schema = "point STRING, date TIMESTAMP_NTZ, total DOUBLE, n_values BIGINT, n_readings BIGINT"
    merge_exprs = [F.sum(name).alias(name) for name in agg_exprs]
    table = UpsertTable(
        readings.sparkSession,
        f"{folder}/buckets",
        schema,
        ["point", "date"],
        merge_exprs,
        time="date",
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        buckets = group_by_bucket(batch_df, settings.step_seconds)
        table.upsert(
            buckets.agg(*(expr.alias(name) for name, expr in agg_exprs.items())),
            batch_label,
        )

    def read_bucket_means() -> DataFrame:
        return table.read().select(
            "point",
            "date",
            try_divide("total", "n_values").alias("value"),
            "n_readings",
        )

    on_time_df = clean_readings(
        readings.where(~is_late.eqNullSafe(True)), point_bounds, settings
    ).select("point", "date", "value")
    late_table = appended(
        readings.where(in_time_range(settings) & is_late), folder, "late_readings"
    )
    return LiveTable(
        [per_batch(on_time_df, folder, "buckets", process_batch), *late_table.writers],
        read_bucket_means,
    )


def point_profile(readings: DataFrame, folder: str) -> LiveTable:
    """Maintain each point's row count, min, max, mean and standard deviation in ``profile``."""
    profile_df = running_profile(readings)
    table = UpsertTable(
        readings.sparkSession, f"{folder}/profile", profile_df.schema, ["point"]
    )
    # A replayed batch is simply written again: it has to be computed anyway for Spark to commit its state.
    return LiveTable(
        [
            per_batch(
                profile_df,
                folder,
                "profile",
                lambda updates_df, _: table.upsert(updates_df),
            )
        ],
        table.read,
    )


def range_alerts(readings: DataFrame, range_rules: DataFrame, folder: str) -> LiveTable:
    """Append every reading that violates its point's range rule to ``alerts``."""
    return appended(rule_breaches(readings, range_rules), folder, "alerts")


def corrected_readings(readings: DataFrame, folder: str) -> LiveTable:
    """Deduplicate by point and date into ``readings``, keeping the latest arrival and, on ties, the largest value.

    Rows with a null date go to ``undated``.
    """
    key_cols = ["point", "date"]
    schema = f"{schemas.SERIES}, arrived_at TIMESTAMP_NTZ"
    dedup_exprs = [
        max_by("value", struct("arrived_at", "value")).alias("value"),
        F.max("arrived_at").alias("arrived_at"),
    ]
    table = UpsertTable(
        readings.sparkSession, f"{folder}/readings", schema, key_cols, merge=dedup_exprs
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.upsert(batch_df.groupBy(key_cols).agg(*dedup_exprs), batch_label)

    dated_df = nullify_non_finite(readings.where(col("date").isNotNull()), ["value"])
    undated_table = appended(readings.where(col("date").isNull()), folder, "undated")
    return LiveTable(
        [
            per_batch(dated_df, folder, "readings", process_batch),
            *undated_table.writers,
        ],
        table.read,
    )


def reporting_sessions(
    readings: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    max_gap_seconds: int = 1_800,
) -> LiveTable:
    """Sessionize each point's readings into ``sessions``, splitting on gaps longer than ``max_gap_seconds``.

    A late reading can merge two stored sessions that a session window would already have finalized.
    """
    schema = (
        "point STRING, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ, n_readings BIGINT"
    )
    key_cols = ["point", "start_at"]
    table = UpsertTable(
        readings.sparkSession, f"{folder}/sessions", schema, key_cols, time="end_at"
    )
    lookback_start = col("start_at") - interval_literal(max_gap_seconds)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            return
        spans = checkpoint(compute_reporting_spans(batch_df, max_gap_seconds))
        stored_sessions = (
            table.read_from(spans, lookback_start)
            .join(
                spans.groupBy("point").agg(F.min(lookback_start).alias("reach")),
                "point",
            )
            .where(col("end_at") >= col("reach"))
            .drop("reach")
        )
        merged_sessions = merge_intervals(
            spans.unionByName(stored_sessions),
            ["point"],
            max_gap_seconds,
            {"n_readings": F.sum},
        )
        # A stored session that now starts earlier leaves a tombstone (n_readings = 0) under its old key.
        updates_df = merged_sessions.unionByName(
            stored_sessions.withColumn("n_readings", lit(0))
        )
        table.upsert(
            updates_df.groupBy(key_cols).agg(
                *(F.max(name).alias(name) for name in ("end_at", "n_readings"))
            ),
            batch_label,
        )

    valid_df = readings.where(is_valid_reading(settings)).select("point", "date")
    return LiveTable(
        [per_batch(valid_df, folder, "sessions", process_batch)],
        lambda: table.read().where("n_readings > 0"),
    )
