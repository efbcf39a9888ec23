"""Live tables over a stream of wide frames that arrive in event-time order.

Each unit's state between micro-batches is one or two rows in a state table. State is written after
the batch output, so a replayed batch starts from the same state. Unlike per-key state held in a
single task, this lets many tasks process one unit's backlog in parallel.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    first,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from plantseries.functions.columns import column, get_measurement_columns
from plantseries.functions.numbers import nullify_non_finite
from plantseries.functions.times import HOUR, bucket_start
from plantseries.operators.coal import load_and_coal
from plantseries.operators.gates import running_rows
from plantseries.operators.lines import Moments
from plantseries.operators.ordered import (
    preceding_rows_frame,
    last_non_null,
    full_partition_frame,
    with_running_columns,
)
from plantseries.schemas import double_columns_ddl
from plantseries.settings import DEFAULTS, Settings
from plantseries.sources.stores import AppendTable, UpsertTable
from plantseries.streaming.live import LiveTable, per_batch
from plantseries.workspace import checkpoint

_FIT_STATE_SCHEMA = f"unit_id BIGINT, part INT, hour_start TIMESTAMP_NTZ, n_rows BIGINT, {double_columns_ddl(Moments._fields[1:])}"
_SCORES_SCHEMA = (
    "unit_id BIGINT, hour_start TIMESTAMP_NTZ, n_rows BIGINT, avg_total DOUBLE, "
    "n_history BIGINT, expected_total DOUBLE, extra_coal DOUBLE"
)


def filled_running_rows(
    frames: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveTable:
    """Forward-fill frames across batches and append those that pass the operating filters to ``rows``."""
    spark = frames.sparkSession
    measurement_cols = get_measurement_columns(frames)
    output_table = AppendTable(spark, f"{folder}/rows", frames.schema)
    state_table = UpsertTable(spark, f"{folder}/carried", frames.schema, ["unit_id"])
    fill_exprs = {name: last_non_null(name) for name in measurement_cols}
    last_values = [
        max_by(column(c), when(column(c).isNotNull(), col("date"))).alias(c)
        for c in measurement_cols
    ]

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if state_table.has(batch_label):
            return
        state_df = state_table.read().join(
            batch_df.select("unit_id").distinct(), "unit_id", "left_semi"
        )
        combined_df = checkpoint(
            batch_df.withColumn("_new", lit(True)).unionByName(
                state_df, allowMissingColumns=True
            )
        )
        output_table.append(
            running_rows(
                with_running_columns(combined_df, ["unit_id"], fill_exprs)
                .where("_new")
                .drop("_new"),
                settings,
            ),
            batch_label,
        )
        state_table.upsert(
            combined_df.groupBy("unit_id").agg(
                F.max("date").alias("date"), *last_values
            ),
            batch_label,
        )

    return LiveTable(
        [
            per_batch(
                nullify_non_finite(frames, measurement_cols),
                folder,
                "rows",
                process_batch,
            )
        ],
        output_table.read,
    )


def hourly_extra_coal(
    frames: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveTable:
    """Maintain ``scores``, comparing hourly coal feed with a linear regression on load over the unit's earlier hours.

    The ``fit`` state table holds two sets of moments per unit: one for its completed hours, and one for
    its latest hour, which the next batch may still update.
    """
    spark = frames.sparkSession
    scores_table = UpsertTable(
        spark, f"{folder}/scores", _SCORES_SCHEMA, ["unit_id", "hour_start"]
    )
    state_table = UpsertTable(
        spark, f"{folder}/fit", _FIT_STATE_SCHEMA, ["unit_id", "part"]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if state_table.has(batch_label):
            return
        batch_moments = batch_df.groupBy("unit_id", "hour_start").agg(
            *Moments.of(col("load"), col("coal")).named()
        )
        state_df = (
            state_table.read()
            .join(batch_df.select("unit_id").distinct(), "unit_id", "left_semi")
            .drop("part")
        )
        hourly_df = checkpoint(_with_history(batch_moments.unionByName(state_df)))
        scores_table.upsert(_score_hours(hourly_df), batch_label)
        state_table.upsert(_build_fit_state(hourly_df), batch_label)

    load_coal_df = load_and_coal(
        nullify_non_finite(frames, [settings.load, *settings.feeds]), settings
    )
    bucketed_df = load_coal_df.withColumn("hour_start", bucket_start("date", HOUR))
    return LiveTable(
        [per_batch(bucketed_df, folder, "scores", process_batch)], scores_table.read
    )


def _with_history(partial_moments: DataFrame) -> DataFrame:
    """Return one row per unit and hour with the moments of that hour (``own``) and of earlier hours (``history``).

    An hour can have two partial aggregates. Completed hours arrive as one aggregate with a null ``hour_start``.
    """
    unit_window = Window.partitionBy("unit_id").orderBy("hour_start")
    hour_window = unit_window.rangeBetween(Window.currentRow, Window.currentRow)
    reference_means = {
        f"near_{axis}": first(f"mean_{axis}", True).over(
            full_partition_frame(unit_window)
        )
        for axis in "xy"
    }

    def pool_moments(window: WindowSpec) -> Column:
        moments = Moments.stored().pooled(
            col("near_x"), col("near_y"), lambda aggregate: aggregate.over(window)
        )
        return struct(*moments.named())

    hour = col("hour_start")
    return (
        partial_moments.withColumns(reference_means)
        .select(
            "unit_id",
            hour,
            pool_moments(hour_window).alias("own"),
            pool_moments(preceding_rows_frame(unit_window)).alias("history"),
            (hour.isNotNull() & ~hour.eqNullSafe(lag(hour).over(unit_window))).alias(
                "opens_hour"
            ),
            (hour == F.max(hour).over(full_partition_frame(unit_window))).alias(
                "is_newest"
            ),
        )
        .where("opens_hour")
    )


def _score_hours(hourly_df: DataFrame) -> DataFrame:
    hour_moments = col("own")
    return (
        hourly_df.select("unit_id", "hour_start", hour_moments, "history.*")
        .select(
            "unit_id",
            "hour_start",
            hour_moments.n_rows.alias("n_rows"),
            hour_moments.mean_y.alias("avg_total"),
            col("n_rows").alias("n_history"),
            Moments.stored().at(hour_moments.mean_x).alias("expected_total"),
        )
        .withColumn("extra_coal", col("avg_total") - col("expected_total"))
    )


def _build_fit_state(hourly_df: DataFrame) -> DataFrame:
    exploded_df = hourly_df.where("is_newest").select(
        "*", posexplode(array("history", "own")).alias("part", "moments")
    )
    hour = when(col("part") == 1, col("hour_start"))
    return exploded_df.select("unit_id", "part", hour.alias("hour_start"), "moments.*")
