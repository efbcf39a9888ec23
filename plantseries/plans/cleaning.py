"""Jobs that clamp, resample, filter and gap-fill sensor series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from plantseries.functions.numbers import nullify_non_finite
from plantseries.functions.times import timestamp_ntz_literal
from plantseries.operators import grid
from plantseries.operators.bounds import (
    blanked,
    clamped,
    count_violations,
    get_tightest_bounds,
    bounds_status,
    with_bounds,
)
from plantseries.operators.increments import (
    format_arrival_label,
    merge_arrivals,
    merge_increment,
    get_series_upsert_table,
    get_high_watermark,
)
from plantseries.operators.lookup import Dimension
from plantseries.operators.outages import outside_outages
from plantseries.operators.resample import (
    compute_bounded_means,
    compute_bucket_means,
    clean_readings,
    clean_series,
    compare_bounds_modes,
    in_time_range,
    roll_up,
    is_valid_reading,
)
from plantseries.operators.rules import filter_by_rules, rule_impact, rule_per_point
from plantseries.operators.shuffles import estimate_num_partitions
from plantseries.settings import DEFAULTS, Settings
from plantseries.sources.outputs import create_output_version, write_parquet
from plantseries.sources.stores import resampled_store, filtered_series_store
from plantseries.sources.tables import (
    current_readings,
    read_arrivals,
    read_table,
    read_tables,
)
from plantseries.workspace import output_folder, checkpoint_to_parquet

HISTORY_CUTOFF = datetime(2019, 12, 19, 18)


def clean_and_resample(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply bounds to all readings, filter to the time range and store the mean per time bucket as ``series``.

    Only the points written are overwritten. They are written in a single Spark job, so if any point
    fails, the job fails and the store is left unchanged.
    """
    store = resampled_store(spark, output_folder(spark, output_dir))
    store.replace(_load_clean_series(spark, data_dir, settings, output_dir))
    return store.read()


def bound_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's bounds status and its value after clamping or nulling out-of-bounds values."""
    return with_bounds(
        *read_tables(spark, data_dir, "readings", "point_bounds")
    ).select(
        "point",
        "date",
        bounds_status().alias("verdict"),
        clamped().alias("clamped"),
        blanked().alias("blanked"),
    )


def bounds_violation_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each sensor's bounds violation counts and its mean before and after clamping."""
    readings, bounds = read_tables(spark, data_dir, "readings", "point_bounds")
    return count_violations(readings.where(is_valid_reading(settings)), bounds)


def bounds_mode_impact(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how each sensor's series would differ if out-of-bounds readings were nulled instead of clamped."""
    readings, bounds = read_tables(spark, data_dir, "readings", "point_bounds")
    return compare_bounds_modes(
        readings.where(in_time_range(settings)), bounds, settings.step_seconds
    )


def apply_range_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter each series that has a range rule to its valid range, and store the result as ``ruled_series``.

    A point whose rows are all filtered out is still recorded, to prevent a fallback to its unfiltered series.
    """
    series, rules = _load_series_with_rules(spark, data_dir, settings, output_dir)
    store = filtered_series_store(spark, output_folder(spark, output_dir))
    store.replace(filter_by_rules(series, rules), keys=rules.rows)
    return store.read()


def range_rule_impact(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many buckets the range rule removes from the ends and the interior of each series."""
    return rule_impact(*_load_series_with_rules(spark, data_dir, settings))


def dense_grid(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reindex each sensor's bucket means to a dense time grid, including empty buckets. Bounds are not applied."""
    readings = nullify_non_finite(
        read_table(spark, data_dir, "readings").where(in_time_range(settings)),
        ["value"],
    )
    return grid.dense_grid(
        checkpoint_to_parquet(compute_bucket_means(readings, settings.step_seconds)),
        settings.step_seconds,
    )


def fill_series_gaps(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill the gaps in each cleaned series and record the source timestamp of every value."""
    return grid.fill_gaps(
        checkpoint_to_parquet(
            _load_clean_series(spark, data_dir, settings).drop("n_readings")
        ),
        settings.step_seconds,
    )


def multi_step_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store minute, hour and day aggregates of the cleaned series as ``rollups``, for browsing long histories."""
    with create_output_version(spark, output_dir, "rollups") as version_dir:
        return write_parquet(
            roll_up(_load_clean_series(spark, data_dir, settings, output_dir)),
            version_dir,
            ["step_seconds"],
        )


def merge_late_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    history_until: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Incrementally upsert new and late-arriving readings into the stored means.

    A new table is first backfilled from the readings that arrived before ``history_until``. All
    arrivals since the table's high watermark are then merged as one increment, so the job is
    idempotent. Returns the table, with the ``outcome`` of the last increment for every
    bucket: ``inserted``, ``updated`` or ``unchanged``.
    """
    raw_readings, bounds = read_tables(spark, data_dir, "readings", "point_bounds")
    table = get_series_upsert_table(
        spark, f"{output_folder(spark, output_dir)}/mergeable_series"
    )
    if not table.exists():
        history = clean_readings(
            raw_readings.where(
                col("arrived_at") < timestamp_ntz_literal(history_until)
            ),
            bounds,
            settings,
        )
        merge_increment(
            table, history, settings.step_seconds, format_arrival_label(history_until)
        )
    merge_arrivals(
        table,
        read_arrivals(spark, data_dir, get_high_watermark(table)),
        bounds,
        settings,
    )

    changed_by = col("changed_by")
    outcome = (
        when(
            (changed_by != table.last_label())
            | (changed_by == format_arrival_label(history_until)),
            "unchanged",
        )
        .when(col("made_by") == changed_by, "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        "point", "date", "value", "n_readings", outcome.alias("outcome")
    )


def exclude_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the readings taken during a listed outage of their unit."""
    readings, catalog, outage_periods = read_tables(
        spark, data_dir, "readings", "feature_catalog", "outage_periods"
    )
    return outside_outages(
        nullify_non_finite(readings, ["value"]).drop("arrived_at"),
        catalog,
        outage_periods,
    )


def _load_clean_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    output_dir: str | None = None,
) -> DataFrame:
    readings = current_readings(spark, data_dir, output_dir, settings.days)
    return clean_series(
        readings,
        read_table(spark, data_dir, "point_bounds"),
        settings,
        estimate_num_partitions(readings),
    )


def _load_series_with_rules(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    output_dir: str | None = None,
) -> tuple[DataFrame, Dimension]:
    bounds, range_rules = read_tables(spark, data_dir, "point_bounds", "range_rules")
    rules = Dimension(rule_per_point(range_rules))
    rule_point_bounds = rules.rows.select("point").join(
        get_tightest_bounds(bounds), "point", "left"
    )
    readings = current_readings(spark, data_dir, output_dir, settings.days)
    return compute_bounded_means(readings, rule_point_bounds, "inner", settings), rules
