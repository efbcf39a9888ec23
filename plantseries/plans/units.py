"""Jobs that build per-unit operating reports from archived frames."""

from pyspark.sql import DataFrame, SparkSession

from plantseries.functions.columns import column
from plantseries.models.correlation import correlate_columns
from plantseries.operators.coal import daily_balance, fit_coal_lines
from plantseries.operators.gates import count_by_gate, running_periods
from plantseries.operators.lab import with_latest_samples
from plantseries.operators.mills import daily_duty, idle_imputed_ratios
from plantseries.operators.outages import shutdowns
from plantseries.operators.smoothing import centered_means
from plantseries.schemas import FRAME_KEY, MEASUREMENTS
from plantseries.settings import DEFAULTS, Settings
from plantseries.sources.outputs import create_output_version, write_parquet
from plantseries.sources.tables import read_frames, read_table


def impute_idle_ratio(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each mill's unsmoothed feed-to-current ratio, imputing idle rows with its mean while running."""
    return idle_imputed_ratios(read_frames(spark, data_dir), settings)


def centered_moving_average(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute centered moving averages of each unit's load, with zero padding and with a shrinking window."""
    return centered_means(
        read_frames(spark, data_dir), ["unit_id"], settings.load, settings.window_rows
    )


def load_coal_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression of total coal feed on load per unit and save it as ``coal_lines`` for scoring."""
    with create_output_version(spark, output_dir, "coal_lines") as version_dir:
        return write_parquet(
            fit_coal_lines(read_frames(spark, data_dir), settings), version_dir
        )


def daily_coal_balance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each unit's daily coal consumption with the amount predicted from its load."""
    return daily_balance(read_frames(spark, data_dir), settings)


def gate_funnel(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the frame rows that each operating filter drops before export, per unit."""
    return count_by_gate(read_frames(spark, data_dir), settings)


def operating_periods(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the contiguous periods that pass the operating filters."""
    return running_periods(read_frames(spark, data_dir), settings)


def shutdowns_against_outage_list(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find low-load periods and report which are missing from the manually maintained outage list."""
    return shutdowns(
        read_frames(spark, data_dir),
        read_table(spark, data_dir, "outage_periods"),
        settings,
    )


def mill_duty_daily(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily wear indicators per mill: running time, start count and feed-to-current ratio."""
    return daily_duty(read_frames(spark, data_dir), settings)


def lab_asof_frames(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the latest coal quality results to each frame row with a backward as-of join."""
    frame_keys = read_frames(spark, data_dir).select(*FRAME_KEY)
    return with_latest_samples(
        frame_keys, read_table(spark, data_dir, "lab_results"), settings.lab_columns
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate each unit's measurements while it is under load, to detect redundant or miswired signals."""
    running_frames = read_frames(spark, data_dir).where(
        column(settings.load) >= settings.min_load
    )
    return correlate_columns(running_frames, MEASUREMENTS)
