"""Tests for the shuffle volume, storage size and partition sizing of large jobs, using synthetic series."""

import time
from dataclasses import replace
from pathlib import Path

from plantseries import Settings
from plantseries.operators import shuffles
from plantseries.operators.health import find_duplicate_timestamps
from plantseries.operators.resample import clean_series, roll_up
from plantseries.sources.stores import feature_store
from plantseries.workspace import checkpoint, checkpoint_to_parquet
from tests.support import (
    at,
    make_feature,
    make_df,
    collect_plan_metrics,
    make_reading,
    collect_sorted_tuples,
)


def make_series_grid(spark, n_series, n_steps, value_expr):
    """Generate series indexed by ``n`` (starting at 0), each with one row per 20-second ``step``."""
    steps_df = spark.range(n_series * n_steps, numPartitions=2).selectExpr(
        f"id DIV {n_steps} n", f"id % {n_steps} step"
    )
    date_expr = f"TIMESTAMP_NTZ '{at(0)}' + INTERVAL '20' SECOND * step AS date"
    id_exprs = [
        "n AS feature_id",
        "1L AS unit_id",
        "concat('x', n) AS feature",
        "concat('p', n) AS point",
    ]
    return steps_df.selectExpr(
        "*", *id_exprs, date_expr, f"double({value_expr}) AS value"
    )


def count_shuffled_rows(df):
    return sum(collect_plan_metrics(df, "shuffleRecordsWritten"))


def test_find_duplicate_timestamps_shuffles_readings_once(spark, without_broadcasts):
    duplicate_readings = [
        make_reading("a", 3_600, 1),
        make_reading("a", 3_600, 2, arrived=9_000),
        make_reading("a", 3_600, None),
    ]
    readings = [
        *(make_reading("a", 10 * n, 1) for n in range(2_000)),
        *duplicate_readings,
        make_reading("b", 3_600, 5),
    ]
    duplicates_df = find_duplicate_timestamps(make_df(spark, "readings", readings))
    assert count_shuffled_rows(duplicates_df) < len(readings) + 10
    assert collect_sorted_tuples(duplicates_df) == [("a", at(3_600), 4, 2, 1, 2, 2)]


def test_resample_and_rollup_partition_counts_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(
        shuffles,
        "FILE_BYTES_PER_PARTITION",
        16_000 // spark.sparkContext.defaultParallelism,
    )

    def get_partition_counts(n_points):
        readings_df = checkpoint_to_parquet(
            make_series_grid(spark, n_points, 300, "rand(0)").select(
                "point", "date", "value"
            )
        )
        series_df = clean_series(
            readings_df,
            make_df(spark, "point_bounds", []),
            Settings(),
            shuffles.estimate_num_partitions(readings_df),
        )
        rollups_df = roll_up(series_df)
        assert (
            collect_sorted_tuples(
                rollups_df.groupBy("step_seconds").sum("n_buckets"), "sum(n_buckets)"
            )
            == [(300 * n_points,)] * 3
        )
        return series_df.rdd.getNumPartitions(), rollups_df.rdd.getNumPartitions()

    assert all(
        large > 2 * small
        for small, large in zip(get_partition_counts(10), get_partition_counts(30))
    )


def test_regular_timestamps_add_minimal_storage_overhead(spark, out):
    df = make_series_grid(spark, 2, 100_000, "step DIV 1000")
    store = feature_store(spark, out)
    store.replace(df)
    assert (
        sum(path.stat().st_size for path in Path(out).rglob("part-*.parquet")) < 100_000
    )
    assert (
        store.read().count() == 200_000
        and df.select(store.schema.names).exceptAll(store.read()).isEmpty()
    )
