"""Tests for job outputs, strict-mode failures and rerun behavior."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from plantseries import DataError
from plantseries.plans import cleaning, lists, profiles
from plantseries.sources.stores import filtered_series_store
from tests.support import (
    at,
    read_csv_lines,
    make_feature,
    newest,
    make_reading,
    sql,
    collect_sorted_tuples,
    write_tables,
)


def read_parts(folder):
    """Read Parquet part files into a pandas DataFrame in filename order."""
    return pd.concat(
        map(pd.read_parquet, sorted(Path(folder).glob("part-*"))), ignore_index=True
    )


def test_resampling_overwrites_only_points_in_input(spark, tmp_path, out):
    for name, rows in {
        "old": [make_reading("a", 0, 1.0), make_reading("b", 0, 2.0)],
        "new": [make_reading("a", 60, 3.0)],
    }.items():
        series_df = cleaning.clean_and_resample(
            spark, write_tables(tmp_path / name, readings=rows), output_dir=out
        )
    assert collect_sorted_tuples(series_df, "point", "date", "value") == [
        ("a", at(60), 3.0),
        ("b", at(0), 2.0),
    ]


def test_late_readings_are_merged_incrementally(spark, tmp_path, out):
    year = 365 * 86_400
    rows = [
        make_reading("a", 0, 1.0),
        make_reading("a", 1, 2.0, arrived=year),
        make_reading("a", 20, 5.0, arrived=2 * year),
    ]

    def run_merge(n_arrived):
        input_dir = write_tables(tmp_path / str(n_arrived), readings=rows[:n_arrived])
        return collect_sorted_tuples(
            cleaning.merge_late_readings(spark, input_dir, output_dir=out),
            "value",
            "n_readings",
            "outcome",
        )

    assert run_merge(1) == [(1.0, 1, "unchanged")]
    assert run_merge(2) == run_merge(2) == [(1.5, 2, "updated")]
    assert run_merge(3) == [(1.5, 2, "unchanged"), (5.0, 1, "inserted")]


def test_fully_filtered_point_is_recorded_in_store(spark, odd_dir, out):
    assert (
        cleaning.apply_range_rules(spark, odd_dir, output_dir=out)
        .where("point = 'U2.wall_temp1'")
        .isEmpty()
    )
    assert ("U2.wall_temp1",) in collect_sorted_tuples(
        filtered_series_store(spark, out).keys()
    )


@pytest.mark.parametrize(
    ("job", "problem"),
    [
        (lists.missing_inputs, "without a usable series"),
    ],
)
def test_strict_mode_raises_on_data_quality_issues(spark, odd_dir, job, problem):
    with pytest.raises(DataError, match=problem):
        job(spark, odd_dir, strict=True)


def test_jobs_write_csv_reports(spark, tmp_path, out):
    readings = [
        make_reading("b", 0, 1.0),
        make_reading("b", 1, 0.0),
        make_reading("b", 2, 0.0),
    ]
    input_dir = write_tables(
        tmp_path,
        readings=readings,
        feature_catalog=[make_feature(2, "y", "a"), make_feature(1, "x", "c b c")],
    )
    for job in (
        profiles.profile_points,
        profiles.suggest_bounds,
        lists.list_member_points,
    ):
        job(spark, input_dir, output_dir=out)
    assert read_csv_lines(newest(f"{out}/profile")) == [
        ["point", "max", "min", "avg"],
        ["b", "1.0", "0.0", "0.3333"],
    ]
    assert read_csv_lines(newest(f"{out}/suggested_bounds"))[1:] == [
        ["b", "0.0", "1.0"],
        ["c", "0.0", "1.0"],
    ]
    assert read_csv_lines(newest(f"{out}/member_points")) == [
        ["name"],
        ["c"],
        ["b"],
        ["c"],
        ["a"],
    ]
