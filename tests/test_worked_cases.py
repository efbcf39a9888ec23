"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

import pytest

from plantseries import schemas
from plantseries.plans import cleaning, lists, profiles, sensors, units
from tests.support import (
    INF,
    NAN,
    at,
    make_feature,
    make_reading,
    collect_sorted_tuples,
    write_tables,
)

HOUR, DAY = 3_600, 86_400
DAYS = [at(n * DAY).date() for n in range(3)]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns sorted rows, rounded to nine decimals."""

    def run_job(job, **tables):
        rows = collect_sorted_tuples(job(spark, write_tables(tmp_path, **tables)))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_job


def make_series(point, values, step=20):
    return [make_reading(point, n * step, value) for n, value in enumerate(values)]


def make_frame_row(second, load, feed_rate=0.0, **extra_columns):
    return {
        "unit_id": 1,
        "date": at(second),
        "unit_load": load,
        **dict.fromkeys(schemas.FEEDS, feed_rate),
        **extra_columns,
    }


def test_range_rule_impact(run):
    rules = [(1, "a,unknown", 0, 1), (2, "a", 2, 5)]
    assert run(
        cleaning.range_rule_impact,
        readings=make_series("a", [1, 2, 9, None, 5, 6]),
        range_rules=rules,
    ) == [
        ("a", 2, 6, 2, at(20), at(80), 2),
        ("unknown", 1, 0, 0, None, None, 0),
    ]


def test_bounds_violation_report(run):
    readings = [*make_series("a", [-8, 2, 10, 40, NAN]), *make_series("open", [3])]
    result = run(
        cleaning.bounds_violation_report,
        readings=readings,
        point_bounds=[("a", 0, 20), ("a", -5, 10)],
    )
    assert result == [
        ("a", 0, 10, 4, 1, 1, 11, 5.5),
        ("open", None, None, 1, 0, 0, 3, 3),
    ]


def test_bounds_mode_impact(run):
    readings = [
        *make_series("a", [2, 99, 8, 99, 99, -1, 5, 5], step=10),
        *make_series("b", [5]),
    ]
    result = run(
        cleaning.bounds_mode_impact,
        readings=readings,
        point_bounds=[("a", 0, 10), ("b", 0, 10)],
    )
    assert result == [("a", 4, 3, 1, 2.5, 4)]


def test_multi_step_rollup(run):
    readings = [
        make_reading("a", *sample)
        for sample in [(0, 1), (1, 3), (20, 4), (40, None), (60, 9), (HOUR, 1)]
    ]
    assert run(cleaning.multi_step_rollup, readings=readings) == [
        ("a", 60, at(0), 2, 3, 2, 4),
        ("a", 60, at(60), 1, 9, 9, 9),
        ("a", 60, at(HOUR), 1, 1, 1, 1),
        ("a", HOUR, at(0), 3, 5, 2, 9),
        ("a", HOUR, at(HOUR), 1, 1, 1, 1),
        ("a", DAY, at(0), 4, 4, 1, 9),
    ]


OUTAGE_TABLES = {
    "readings": [
        *make_series("a", [1, 2, 3]),
        make_reading("a", DAY, 4),
        {"point": "a", "value": 5},
        make_reading("free", 20, 6),
    ],
    "feature_catalog": [
        make_feature(1, "x", "a a"),
        make_feature(2, "x", "a", unit_id=2),
    ],
    "outage_periods": [
        (1, 1, at(20), at(40)),
        (2, 2, at(DAY + HOUR), None),
        (3, 1, at(50), at(0)),
    ],
}


def test_exclude_outage_periods(run):
    assert sorted(
        row[2] for row in run(cleaning.exclude_outage_periods, **OUTAGE_TABLES)
    ) == [1, 3, 5, 6]


def test_profile_outside_outages(run):
    assert run(profiles.profile_outside_outages, **OUTAGE_TABLES) == [
        ("a", 3, 5, 1, 3, 2),
        ("free", 1, 6, 6, 6, None),
    ]


def test_profile_while_running(run):
    load_readings = [
        make_reading("load", 20, 100),
        make_reading("load", 20, 200),
        make_reading("load", 50, 199),
    ]
    catalog = [make_feature(1, "unit_load", "load"), make_feature(2, "x", "a")]
    result = run(
        profiles.profile_while_running,
        readings=[*make_series("a", [1, 2, 4, 8]), *load_readings],
        feature_catalog=catalog,
    )
    assert result == [
        (1, "a", "running", 2, 2, 4, 3),
        (1, "a", "stopped", 1, 8, 8, 8),
        (1, "a", "unknown", 1, 1, 1, 1),
        (1, "load", "running", 2, 100, 200, 150),
        (1, "load", "stopped", 1, 199, 199, 199),
    ]


def test_clipped_profile(run):
    # The larger outlier masks the smaller one, which is only detected after the larger one is removed.
    result = run(
        profiles.clipped_profile,
        readings=[
            *make_series("a", [4, 6] * 10 + [100, 1e6]),
            *make_series("b", [7, 7]),
        ],
    )
    assert result == [("a", 22, 20, 2, 4, 6, 5), ("b", 2, 2, 0, 7, 7, 7)]


def test_conflicting_readings(run):
    readings = [
        *make_series("a", [1, 2, NAN, 4]),
        *make_series("a", [1, 2, None]),
        make_reading("a", 20, 7, arrived=HOUR),
    ]
    assert run(sensors.conflicting_readings, readings=readings) == [
        ("a", at(0), 2, 1, 1, 1, 1),
        ("a", at(20), 3, 2, 2, 7, 2),
        ("a", at(40), 2, 0, None, None, 1),
    ]


def test_sensor_gaps(run):
    readings = [
        make_reading("a", *sample)
        for sample in [(0, 1), (1_800, 1), (3_000, NAN), (3_600.5, 1), (DAY, None)]
    ]
    assert run(sensors.sensor_gaps, readings=readings) == [
        ("a", at(1_800), at(3_600.5), 1_800.5)
    ]


def test_daily_point_coverage(run):
    late_readings = [
        make_reading("a", 5, 1, arrived=2 * HOUR + 5),
        make_reading("a", 6, 1, arrived=2 * HOUR + 7),
    ]
    readings = [
        *make_series("a", [1] * 54 + [INF]),
        *late_readings,
        make_reading("a", 2 * DAY, None),
    ]
    assert run(sensors.daily_point_coverage, readings=readings) == [
        ("a", DAYS[0], 57, 1, 1, 54, 0.0125),
        ("a", DAYS[1], 0, 0, 0, 0, 0),
        ("a", DAYS[2], 1, 1, 0, 0, 0),
    ]


def test_member_deviation(run):
    values_by_point = {"a": [10, 20, 30], "b": [11, 17, 99], "c": [12, 19]}
    readings = [
        make_reading("c", 5, 18),
        *(
            row
            for point, values in values_by_point.items()
            for row in make_series(point, values, HOUR)
        ),
    ]
    assert run(
        sensors.member_deviation,
        readings=readings,
        feature_catalog=[make_feature(1, "x", "a b c")],
    ) == [
        (1, "a", 2, 0, 1, 1),
        (1, "b", 2, -1, 1, 2),
        (1, "c", 2, 2, 2, 4),
    ]


def test_validate_metadata(run):
    assert run(
        lists.validate_metadata,
        readings=[make_reading(point, 0, 1) for point in ("a", "b", "c", "stray")],
        feature_catalog=[make_feature(1, "x", "a  b"), make_feature(2, "y", "b c")],
        point_bounds=[
            ("b", 0, None),
            ("b", 0, INF),
            ("c", 0, 1),
            ("c", 2, 1),
            ("gone", 0, 1),
        ],
        range_rules=[(1, "a,a", 0, 1), (2, "gone,", 0, 1), (3, "gone", 0, 1)],
    ) == [
        ("a", "no_bounds"),
        ("b", "repeated_bounds"),
        ("b", "shared_member"),
        ("c", "conflicting_bounds"),
        ("c", "inverted_range"),
        ("gone", "bounds_without_readings"),
        ("gone", "rule_without_readings"),
        ("gone", "several_rules"),
        ("stray", "uncatalogued"),
    ]


def test_near_miss_bounds(run):
    bounds = [(tag, 0, 1) for tag in ("TE02", "TE1", "TE01 ", "tE01", "TE10", "温度2")]
    result = run(
        lists.near_miss_bounds,
        feature_catalog=[make_feature(1, "x", "TE01 TE02 温度1")],
        point_bounds=bounds,
    )
    assert result == [
        ("TE01", "TE01 "),
        ("TE01", "TE1"),
        ("TE01", "tE01"),
        ("温度1", "温度2"),
    ]


def test_daily_coal_balance(run):
    # Total feed rates of 0, 270 and 360 give the regression line 30 + load / 2.
    rows = [
        make_frame_row(0, 0),
        make_frame_row(20, 360, 45),
        make_frame_row(40, 500, NAN),
        make_frame_row(DAY, 720, 60),
    ]
    assert run(units.daily_coal_balance, unit_frames=rows) == [
        (1, DAYS[0], 1, 2, 1.5, round(210 / 180, 9)),
        (1, DAYS[1], 1, 4, 2, round(390 / 180, 9)),
    ]


def test_operating_periods(run):
    samples = [
        (0, 200, 30),
        (20, 300, 60),
        (40, 300, 0.5),
        (60, 400, 15),
        (100, 500, 30),
        (120, 199, 30),
    ]
    assert run(
        units.operating_periods,
        unit_frames=[make_frame_row(*sample) for sample in samples],
    ) == [
        (1, at(0), at(20), 2, 250, 3),
        (1, at(60), at(60), 1, 400, 0.5),
        (1, at(100), at(100), 1, 500, 1),
    ]


def test_shutdowns_against_outage_list(run):
    rows = [
        make_frame_row(20 * n, load)
        for n, load in enumerate([150, None, 50, 100, 200, 199])
    ]
    periods = [(1, 1, at(0), at(60)), (2, 1, at(30), at(50)), (3, 2, at(0), None)]
    assert run(
        units.shutdowns_against_outage_list, unit_frames=rows, outage_periods=periods
    ) == [
        (1, at(0), at(60), 3, 50, 2),
        (1, at(100), at(100), 1, 199, 0),
    ]


def test_mill_duty_daily(run):
    samples = [
        (0, 20, 40),
        (20, 15, 40),
        (40, None, 40),
        (DAY, 40, 40),
        (DAY + 20, 20, None),
        (DAY + 40, 20, 60),
    ]
    rows = [
        make_frame_row(second, 300, feed_rate, current_a=current)
        for second, current, feed_rate in samples
    ]
    result = run(units.mill_duty_daily, unit_frames=rows)
    assert result[:3] == [
        (1, "a", DAYS[0], 1, 0, 2),
        (1, "a", DAYS[1], 3, 1, 2),
        (1, "b", DAYS[0], 0, 0, None),
    ]
    assert len(result) == 12


def test_feature_correlation(run):
    samples = [(300, 1, 9), (400, 3, 7), (500, 2, None), (100, 50, 50)]
    rows = [
        make_frame_row(20 * n, load, nox=nox, flue_oxygen=oxygen)
        for n, (load, nox, oxygen) in enumerate(samples)
    ]
    stats_by_pair = {
        row[1:3]: row[3:] for row in run(units.feature_correlation, unit_frames=rows)
    }
    assert len(stats_by_pair) == 120
    assert (stats_by_pair["nox", "unit_load"], stats_by_pair["flue_oxygen", "nox"]) == (
        (3, 0.5),
        (2, -1),
    )
    assert (stats_by_pair["feed_a", "nox"], stats_by_pair["nox", "steam_temp"]) == (
        (3, None),
        (0, None),
    )
