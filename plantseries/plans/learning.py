"""Jobs that fit models of unit behaviour to archived frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit, sqrt, when

from plantseries.functions.columns import all_not_null, column
from plantseries.functions.numbers import total, nullify_non_finite
from plantseries.models.huber import fit_huber_lines
from plantseries.models.linear import LinearModel, Spread
from plantseries.models.regimes import find_regimes
from plantseries.models.wear import (
    COAL_QUALITY_COLUMNS,
    ShiftThresholds,
    detect_level_shifts,
    compute_mill_levels,
    find_mills_with_insufficient_history,
)
from plantseries.operators.coal import load_and_coal
from plantseries.operators.lab import with_latest_samples
from plantseries.schemas import ARCHIVED, FRAME_KEY, MEASUREMENTS
from plantseries.settings import DEFAULTS, Settings
from plantseries.sources.outputs import create_output_version, write_report
from plantseries.sources.tables import read_frames, read_table
from plantseries.workspace import checkpoint

# Hold out whole hours, because neighbouring rows are too strongly correlated for a row-level train/test split.
HELD_OUT_HOURS = (4, 9, 14, 19)


def robust_coal_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    threshold: float = 5.0,
) -> DataFrame:
    """Fit a Huber regression of coal feed on load for each unit, limiting the influence of weigher faults.

    The loss is linear instead of quadratic for residuals beyond ``threshold`` tonnes per hour.
    """
    return fit_huber_lines(
        checkpoint(load_and_coal(read_frames(spark, data_dir), settings)),
        "load",
        "coal",
        threshold,
    )


def coal_quality_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a fleet-wide linear regression of total coal feed on load and coal quality. Returns one row per term."""
    feature_columns = [settings.load, *COAL_QUALITY_COLUMNS]
    coal_feed = (
        _read_running_frames(spark, data_dir, settings)
        .select(*FRAME_KEY, column(settings.load), total(settings.feeds).alias("coal"))
        .where(all_not_null(["coal"]))
    )
    feed_with_quality = with_latest_samples(
        coal_feed, read_table(spark, data_dir, "lab_results"), COAL_QUALITY_COLUMNS
    )
    training_data = checkpoint(
        feed_with_quality.where(all_not_null(feature_columns)).drop(*FRAME_KEY)
    )
    model = LinearModel.fit(training_data, "coal", feature_columns) or LinearModel(
        0.0, {}, {}
    )
    rmse = sqrt(avg(F.pow(col("coal") - model.prediction(), 2)))
    return (
        training_data.agg(count("*").alias("n_rows"), rmse.alias("rmse"))
        .where(col("n_rows") > 0)
        .select(model.terms(), "n_rows", "rmse")
        .drop("mean")
    )


def operating_regimes(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    n_regimes: int = 8,
) -> DataFrame:
    """Cluster the frame rows of running units into fleet-wide operating regimes by mill feed."""
    frames = _read_running_frames(spark, data_dir, settings).where(
        all_not_null(settings.feeds)
    )
    return find_regimes(frames, settings.feeds, n_regimes)


def nox_soft_sensor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict NOx from the other measurements, as a fallback while the analyser is offline.

    Saves a linear ``nox_model`` and uses it to score the rows with missing NOx (role ``gap``) and,
    for evaluation, the held-out hours (role ``test``).
    """
    role = (
        when(col("nox").isNull(), "gap")
        .when(hour("date").isin(*HELD_OUT_HOURS), "test")
        .otherwise("train")
    )
    frames = (
        _read_running_frames(spark, data_dir, settings)
        .where(all_not_null(["flue_oxygen"]))
        .withColumn("role", role)
    )
    model = LinearModel.fit(
        frames.where("role = 'train'"),
        "nox",
        [name for name in MEASUREMENTS if name != "nox"],
    )
    predicted = lit(None).cast("double")
    if model is not None:
        with create_output_version(spark, output_dir, "nox_model") as model_dir:
            model.save(spark, model_dir)
        predicted = LinearModel.load(spark, model_dir).prediction()
    return frames.where("role != 'train'").select(
        *FRAME_KEY, "role", "nox", predicted.alias("predicted")
    )


def frame_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    n_components: int = 8,
) -> DataFrame:
    """Score the complete frame rows of running units by PCA reconstruction error."""
    frames = _read_running_frames(spark, data_dir, settings).where(
        all_not_null(MEASUREMENTS)
    )
    spread = Spread.measure(frames, MEASUREMENTS)
    if spread is None:
        return frames.select(*FRAME_KEY, lit(0.0).alias("score"))
    return spread.distances_from_main_axes(frames, FRAME_KEY, n_components)


def mill_condition_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    limits: ShiftThresholds = ShiftThresholds(),
) -> DataFrame:
    """Detect persistent level shifts in each mill's feed-to-current ratio, controlling for load and coal quality.

    The ``mills_too_short`` report lists mills with too little history to rule out a shift.
    """
    levels = compute_mill_levels(
        read_frames(spark, data_dir),
        read_table(spark, data_dir, "lab_results"),
        settings,
    )
    return _report_shifts(levels, output_dir, limits)


def archived_mill_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    limits: ShiftThresholds = ShiftThresholds(lasting_hours=120, wander_hours=48),
) -> DataFrame:
    """Detect persistent level shifts in each mill's ratio in the months of hourly history that predate the frames."""
    archive = nullify_non_finite(read_table(spark, data_dir, "mill_archive"), ARCHIVED)
    missing_columns = {
        name: lit(None).cast("double")
        for name in COAL_QUALITY_COLUMNS
        if name not in ARCHIVED
    }
    samples = archive.withColumns({**missing_columns, "lab_id": lit(0)})
    return _report_shifts(
        compute_mill_levels(archive, samples, settings), output_dir, limits
    )


def _report_shifts(
    levels: DataFrame, output_dir: str | None, limits: ShiftThresholds
) -> DataFrame:
    write_report(
        find_mills_with_insufficient_history(levels, limits).orderBy("unit_id", "mill"),
        output_dir,
        "mills_too_short",
    )
    return detect_level_shifts(levels, limits)


def _read_running_frames(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return read_frames(spark, data_dir).where(
        column(settings.load) >= settings.min_load
    )
