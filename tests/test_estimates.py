"""Tests that approximate statistics stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from plantseries.plans import common_sql, profiles
from tests.support import at, make_reading, sql, collect_sorted_tuples, write_tables


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank(values, estimate, quantile, relative_error):
    """Assert that ``estimate`` occurs in ``values`` at a rank within tolerance of the target quantile."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def query_values_by_key(data_dir, query, key_column):
    return {
        key: group.value.dropna().to_numpy()
        for key, group in sql(data_dir, query).to_pandas().groupby(key_column)
    }


def test_quartiles(spark, data_dir):
    values_by_point = query_values_by_key(data_dir, common_sql.READINGS, "point")
    rows = profiles.profile_quartiles(spark, data_dir).collect()
    assert {row.point: row.n_values for row in rows} == {
        point: len(values) for point, values in values_by_point.items()
    }
    for row in rows:
        if row.n_values == 0:
            assert row.low_quartile is None and row.high_quartile is None
        else:
            assert_rank(values_by_point[row.point], row.low_quartile, 0.25, 0.001)
            assert_rank(values_by_point[row.point], row.high_quartile, 0.75, 0.001)


def test_suggested_bounds(spark, data_dir):
    query = f"SELECT * FROM ({common_sql.VALID_READINGS}) JOIN ({common_sql.DISTINCT_MEMBERS}) USING (point)"
    values_by_feature = query_values_by_key(data_dir, query, "feature_id")
    rows = profiles.suggest_bounds(spark, data_dir).collect()
    assert {row.feature_id: row.n_values for row in rows} == {
        key: len(values) for key, values in values_by_feature.items()
    }
    for row in rows:
        assert_rank(values_by_feature[row.feature_id], row.lo, 0.005, 0.001)
        assert_rank(values_by_feature[row.feature_id], row.hi, 0.995, 0.001)


def test_weekly_quartiles(spark, data_dir):
    readings = sql(
        data_dir,
        f"SELECT point, date::DATE AS day, value FROM ({common_sql.VALID_READINGS})",
    ).to_pandas()
    readings_by_point = dict(list(readings.groupby("point")))
    rows = profiles.weekly_quartiles(spark, data_dir).collect()
    assert sorted((row.point, row.day) for row in rows) == sorted(
        set(zip(readings.point, readings.day))
    )
    for row in rows:
        point_readings = readings_by_point[row.point]
        window_values = point_readings.value[
            point_readings.day.between(row.day - pd.Timedelta(days=6), row.day)
        ].to_numpy()
        assert row.n_values == len(window_values)
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_rank(window_values, estimate, quantile, 0.02)


def test_weekly_quartiles_use_rolling_window(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        readings=[make_reading("a", 86_400 * day, day) for day in (0, 1, 6, 7, 20)],
    )
    assert collect_sorted_tuples(
        profiles.weekly_quartiles(spark, input_dir), "day", "n_values", "q1"
    ) == [
        (at(86_400 * day).date(), n_values, q1)
        for day, n_values, q1 in (
            (0, 1, 0),
            (1, 2, 0),
            (6, 3, 0),
            (7, 3, 1),
            (20, 1, 20),
        )
    ]


def test_approximate_distinct_count(spark, data_dir):
    values_by_point = query_values_by_key(data_dir, common_sql.READINGS, "point")
    rows = profiles.distinct_value_estimate(spark, data_dir).collect()
    assert {row.point: row.n_values for row in rows} == {
        point: len(values) for point, values in values_by_point.items()
    }
    for row in rows:
        exact_count = len(np.unique(values_by_point[row.point]))
        assert abs(row.n_distinct - exact_count) <= 0.05 * exact_count
