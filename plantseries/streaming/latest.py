"""Track each sensor's latest value and the time it last changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, max_by, when

from plantseries import schemas
from plantseries.functions.columns import all_not_null
from plantseries.functions.numbers import finite_or_null, varies
from plantseries.operators.lookup import Dimension, lookup
from plantseries.operators.ordered import running_lag, with_running_columns
from plantseries.sources.stores import UpsertTable
from plantseries.streaming.live import LiveTable, per_batch
from plantseries.workspace import checkpoint

_LATEST_SCHEMA = (
    f"{schemas.SERIES}, unchanged_since TIMESTAMP_NTZ, differed_at TIMESTAMP_NTZ"
)


def latest_values(readings: DataFrame, folder: str) -> LiveTable:
    """Maintain one row per point in ``latest``. Duplicate timestamps resolve to the largest value.

    A point's stored state and new readings almost always determine its last run of equal values.
    Its ``history`` is read only when a late reading invalidates a run that is still ongoing.
    """
    spark = readings.sparkSession
    key_cols = ["point", "date"]
    max_value = F.max("value").alias("value")
    history_table = UpsertTable(
        spark,
        f"{folder}/history",
        schemas.SERIES,
        key_cols,
        merge=[max_value],
        time="date",
    )
    latest_table = UpsertTable(spark, f"{folder}/latest", _LATEST_SCHEMA, ["point"])

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if latest_table.has(batch_label):
            return
        series_df = checkpoint(batch_df.groupBy(key_cols).agg(max_value))
        history_table.upsert(series_df, batch_label)
        if latest_table.exists():
            state_df = checkpoint(
                latest_table.read().join(
                    series_df.select("point").distinct(), "point", "left_semi"
                )
            )
            invalidated = Dimension(_find_invalidated_points(series_df, state_df))
            series_df = series_df.unionByName(_expand_state_to_readings(state_df))
            if not invalidated.is_empty:
                series_df = lookup(
                    series_df, invalidated, ["point"], "left_anti"
                ).unionByName(_read_point_history(history_table, invalidated))
        latest_table.upsert(_summarize_last_run(series_df), batch_label)

    valid_df = readings.select(
        "point", "date", finite_or_null("value").alias("value")
    ).where(all_not_null(["date", "value"]))
    return LiveTable(
        [per_batch(valid_df, folder, "latest", process_batch)],
        lambda: latest_table.read().drop("differed_at"),
    )


def _expand_state_to_readings(state_df: DataFrame) -> DataFrame:
    """Unpivot each point's state into up to three readings: a null at ``differed_at`` and both ends of its run."""
    stack_expr = "stack(3, differed_at, double(NULL), unchanged_since, value, date, value) AS (date, value)"
    return state_df.selectExpr("point", stack_expr).where(col("date").isNotNull())


def _find_invalidated_points(series_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Find the points whose state conflicts with a late reading, unless their newer readings vary anyway."""
    date = col("date")
    value = col("value")
    run_end = col("until")
    in_run = date.between(col("unchanged_since"), run_end)
    is_conflict = (in_run & (value != col("held"))) | (date == col("differed_at"))
    return (
        lookup(
            series_df,
            state_df.withColumnsRenamed({"date": "until", "value": "held"}),
            ["point"],
        )
        .groupBy("point", coalesce("differed_at", "unchanged_since").alias("since"))
        .agg(
            (bool_or(is_conflict) & ~varies(when(date > run_end, value))).alias(
                "disturbed"
            )
        )
        .where("disturbed")
    )


def _read_point_history(history_table: UpsertTable, points: Dimension) -> DataFrame:
    """Read each point's history from ``since``, or its full history if the value is constant over that range."""
    recent_df = checkpoint(history_table.read_from(points.rows, "since"))
    constant_points = Dimension(
        recent_df.groupBy("point")
        .agg(varies("value").alias("varies"))
        .where("NOT varies")
    )
    if constant_points.is_empty:
        return recent_df
    full_history_df = checkpoint(history_table.read_from(constant_points.rows))
    return lookup(recent_df, constant_points, ["point"], "left_anti").unionByName(
        full_history_df
    )


def _summarize_last_run(series_df: DataFrame) -> DataFrame:
    lagged_df = with_running_columns(
        series_df,
        ["point"],
        {"before": running_lag("value"), "before_at": running_lag("date")},
    )
    value_changed = ~col("value").eqNullSafe(col("before"))
    return lagged_df.groupBy("point").agg(
        F.max("date").alias("date"),
        max_by("value", "date").alias("value"),
        F.max(when(value_changed, col("date"))).alias("unchanged_since"),
        F.max(when(value_changed, col("before_at"))).alias("differed_at"),
    )
