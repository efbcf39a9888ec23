"""Tests that validate models against brute-force NumPy solutions and detectors against injected faults."""

import numpy as np
import pandas as pd
import pytest

from plantseries import NotConverged, schemas
from plantseries.models.huber import fit_huber_lines
from plantseries.models.regimes import find_regimes
from plantseries.plans import common_sql, learning, sensors, sensors_sql, units_sql
from tests.support import (
    at,
    read_csv_lines,
    make_feature,
    make_df,
    newest,
    make_reading,
    sql,
    collect_sorted_tuples,
    write_tables,
)

KEY = ["unit_id", "date"]
FEEDS = list(schemas.FEEDS)
MEASUREMENTS = list(schemas.MEASUREMENTS)
HOUR = 3_600


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_running_frames(data_dir):
    return sql(
        data_dir, f"SELECT * FROM ({common_sql.FRAMES}) WHERE unit_load >= 200"
    ).to_pandas()


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def huber_loss(residuals):
    return np.where(
        np.abs(residuals) <= 5, residuals**2 / 2, 5 * np.abs(residuals) - 12.5
    ).mean()


def bisect_root(decreasing_fn, low, high):
    for _ in range(60):
        midpoint = (low + high) / 2
        low, high = (midpoint, high) if decreasing_fn(midpoint) > 0 else (low, midpoint)
    return midpoint


def assert_optimal_huber_fit(fit, x, y):
    """Assert that the fit reaches the minimum Huber loss, found by nested bisection on its partial derivatives."""

    def compute_optimal_residuals(slope):
        offsets = y - slope * x
        return offsets - bisect_root(
            lambda intercept: np.clip(offsets - intercept, -5, 5).sum(),
            offsets.min(),
            offsets.max(),
        )

    optimal_slope = bisect_root(
        lambda slope: np.clip(compute_optimal_residuals(slope), -5, 5) @ x, -100, 100
    )
    assert fit.n_rows == len(x)
    assert fit.loss == pytest.approx(
        huber_loss(y - fit.slope * x - fit.intercept), rel=1e-10, abs=1e-10
    )
    assert fit.loss == pytest.approx(
        huber_loss(compute_optimal_residuals(optimal_slope)), rel=1e-10, abs=1e-10
    )


def test_robust_coal_fit_minimizes_huber_loss(spark, data_dir):
    load_and_coal = sql(data_dir, common_sql.LOAD_AND_COAL).to_pandas()
    data_by_unit = {
        unit: group
        for unit, group in load_and_coal.groupby("unit_id")
        if group.unit_load.nunique() > 1
    }
    fits = learning.robust_coal_fit(spark, data_dir).collect()
    assert sorted(fit.unit_id for fit in fits) == sorted(data_by_unit)
    for fit in fits:
        assert_optimal_huber_fit(
            fit,
            data_by_unit[fit.unit_id].unit_load.to_numpy(),
            data_by_unit[fit.unit_id].coal.to_numpy(),
        )


def test_huber_fit_with_few_inliers(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 600, 60)
    data_by_unit = {
        1: (x, 0.4 * x + rng.normal(0, 500, 60)),
        2: (x, np.where(np.arange(60) == 0, 1e7, 0.4 * x + rng.normal(0, 1, 60))),
        3: (np.array([0.0, 0.0, 300.0, 300.0]), np.array([0.0, 100.0, 0.0, 400.0])),
        4: (np.array([1.0, 2.0]), np.array([3.0, 7.0])),
    }
    rows = [
        (unit, *pair)
        for unit, columns in data_by_unit.items()
        for pair in zip(*columns)
    ]
    for fit in fit_huber_lines(
        make_df(spark, "unit_id BIGINT, x DOUBLE, y DOUBLE", rows), "x", "y", 5.0
    ).collect():
        assert_optimal_huber_fit(fit, *data_by_unit[fit.unit_id])


def test_fit_raises_when_not_converged(spark):
    noise = np.random.default_rng(4).normal(0, 99, (200, 3))
    df = make_df(
        spark,
        "unit_frames",
        [(1, at(20 * n), *values) for n, values in enumerate(noise)],
    )
    with pytest.raises(NotConverged):
        fit_huber_lines(df, "feed_a", "feed_b", 5.0, max_passes=1)
    with pytest.raises(NotConverged):
        find_regimes(df, ["feed_a", "feed_b"], 8, max_passes=2)


def test_sensor_offsets_match_full_least_squares_solution(spark, data_dir):
    expected = {}
    for feature_id, group in (
        sql(data_dir, sensors_sql.HOURLY_MEMBER_LEVELS)
        .to_pandas()
        .groupby("feature_id")
    ):
        member_dummies, hour_dummies = pd.get_dummies(group.point), pd.get_dummies(
            group.hour
        )
        if (n_members := member_dummies.shape[1]) > 1:
            design = np.vstack(
                [
                    np.hstack([member_dummies, hour_dummies]),
                    np.eye(n_members, n_members + hour_dummies.shape[1]),
                ]
            )
            solution = np.linalg.lstsq(
                design, np.append(group.level, np.zeros(n_members)), rcond=None
            )[0]
            expected |= {
                (feature_id, point, member_dummies[point].sum()): bias
                for point, bias in zip(member_dummies, solution)
            }
    actual = {
        row[:3]: row.bias for row in sensors.sensor_offsets(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-7)


def test_coal_quality_model_minimizes_rmse(spark, data_dir):
    feature_cols = ["unit_load", "moisture", "ash", "volatiles", "heat_value"]
    samples = sql(data_dir, units_sql.FRAMES_WITH_SAMPLES).to_pandas()
    train = (
        read_running_frames(data_dir)
        .merge(samples, on=KEY)
        .dropna(subset=FEEDS + feature_cols)
    )
    design = with_intercept(train[feature_cols])
    coal = train[FEEDS].sum(axis=1)
    min_rmse = rms(design @ np.linalg.lstsq(design, coal, rcond=None)[0] - coal)

    model = (
        learning.coal_quality_model(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[["intercept", *feature_cols]]
    )
    assert model.n_rows.tolist() == [len(train)] * 6
    assert [
        *model.rmse,
        rms(design @ model.coefficient.to_numpy() - coal),
    ] == pytest.approx([min_rmse] * 7, rel=1e-9)


def assert_good_regimes(frames, labelled_df, feature_cols):
    result = frames.merge(labelled_df.toPandas(), on=KEY, validate="one_to_one")
    assert len(result) == len(frames)
    assert set(result.regime) <= set(range(8))
    assert result.regime.nunique() == min(
        8, len(frames[feature_cols].drop_duplicates())
    )

    centroids = result.groupby("regime")[feature_cols].mean()
    distances = np.linalg.norm(
        result[feature_cols].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        result.index, centroids.index.get_indexer(result.regime)
    ]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    assert np.mean(result.distance <= distances.min(axis=1) + 1e-9) >= 0.98
    sorted_features = (
        frames.assign(total=sum(frames[name] for name in feature_cols))
        .sort_values(["total", *KEY])[feature_cols]
        .to_numpy()
    )
    baseline_sse = sum(
        np.square(bucket - bucket.mean(axis=0)).sum()
        for bucket in np.array_split(sorted_features, 8)
        if len(bucket)
    )
    assert np.square(result.distance).sum() <= baseline_sse + 1e-9


def test_regimes(spark, data_dir):
    assert_good_regimes(
        read_running_frames(data_dir).dropna(subset=FEEDS),
        learning.operating_regimes(spark, data_dir),
        FEEDS,
    )


@pytest.mark.parametrize(
    "values", [[0.1] * 200 + [1, 2, 3, 4, 5, 6, 7], [0.1, 0.1, 0.1, 0.7, 0.3]]
)
def test_regimes_with_few_distinct_rows(spark, values):
    df = make_df(
        spark,
        "unit_frames",
        [(1, at(20 * n), 300, value) for n, value in enumerate(values)],
    )
    assert_good_regimes(df.toPandas(), find_regimes(df, ["feed_a"], 8), ["feed_a"])


def test_soft_sensor_on_held_out_hours(spark, data_dir):
    feature_cols = MEASUREMENTS[:-1]
    frames = read_running_frames(data_dir).dropna(subset=["flue_oxygen"])
    train = frames[frames.nox.notna() & ~frames.date.dt.hour.isin([4, 9, 14, 19])]
    means = train[feature_cols].mean()
    weights = np.linalg.lstsq(
        with_intercept(train[feature_cols].fillna(means)), train.nox, rcond=None
    )[0]

    predictions = learning.nox_soft_sensor(spark, data_dir).toPandas()
    assert len(predictions) == len(frames) - len(train)
    assert np.isfinite(predictions.predicted).all()
    assert ((predictions.role == "gap") == predictions.nox.isna()).all()
    test = predictions[predictions.role == "test"].merge(
        frames[KEY + feature_cols], on=KEY
    )
    baseline = with_intercept(test[feature_cols].fillna(means)) @ weights
    assert rms(test.predicted - test.nox) <= 1.001 * rms(baseline - test.nox)
    assert rms(test.predicted - test.nox) < test.nox.std()


def test_anomaly_scores_match_pca_reconstruction_error(spark, data_dir):
    frames = read_running_frames(data_dir).dropna().sort_values(KEY)
    values = frames[MEASUREMENTS].to_numpy()
    z_scores = np.where(
        np.ptp(values, axis=0) > 0,
        (values - values.mean(axis=0)) / (values.std(axis=0) + 1e-300),
        0,
    )
    components = np.linalg.svd(z_scores, full_matrices=False)[2][:8]
    expected = np.square(z_scores - z_scores @ components.T @ components).sum(axis=1)
    actual = learning.frame_anomalies(spark, data_dir).toPandas().sort_values(KEY)
    np.testing.assert_allclose(actual.score, expected, atol=1e-8)


def test_models_handle_empty_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        unit_frames=[{"unit_id": 1, "date": at(0), "unit_load": 300, "flue_oxygen": 4}],
    )
    assert learning.nox_soft_sensor(spark, input_dir).collect() == [
        (1, at(0), "gap", None, None)
    ]
    jobs = (
        learning.robust_coal_fit,
        learning.coal_quality_model,
        learning.operating_regimes,
        learning.frame_anomalies,
    )
    for job in (*jobs, learning.mill_condition_changes, sensors.sensor_fault_detection):
        assert job(spark, input_dir).isEmpty()


def test_detects_injected_sensor_faults_and_ignores_process_changes(spark, tmp_path):
    rng = np.random.default_rng(5)
    hours = np.arange(0, 120, 1 / 20)

    def in_interval(start, end):
        return (start <= hours) & (hours < end)

    # The synthetic sensors share one process signal, which has its own step change and high-variance period.
    process_signal = (
        400
        + 5 * np.sin(hours / 4)
        + 40 * (hours > 30)
        + in_interval(100, 106) * rng.normal(0, 6, len(hours))
    )
    signals = {
        point: process_signal + n + rng.normal(0, 0.5, len(hours))
        for n, point in enumerate("abcdepq")
    }
    signals["a"][in_interval(20, 24)] = 401.0
    signals["b"] += in_interval(40, 48) * rng.normal(0, 8, len(hours))
    signals["c"] += 0.2 * np.maximum(hours - 70, 0)
    signals["q"] -= 0.3 * np.maximum(hours - 90, 0)
    signals["d"][::97] = -9999.0
    signals["feed"] = np.where(in_interval(50, 80), 0.0, rng.normal(40, 1, len(hours)))
    signals["switch"] = 1.0 + (hours // 7) % 2
    input_dir = write_tables(
        tmp_path,
        readings=[
            make_reading(point, round(h * HOUR), v)
            for point, values in signals.items()
            for h, v in zip(hours, values)
        ],
        feature_catalog=[
            make_feature(n, tags, tags)
            for n, tags in enumerate(["a b c d e", "p q", "feed", "switch"])
        ],
        point_bounds=[("d", 0, 600)],
    )

    detected = {}
    for row in sensors.sensor_fault_detection(spark, input_dir).collect():
        detected.setdefault((row.point, row.fault), []).extend(
            [row.start_at, row.end_at]
        )
    expected = {
        ("a", "frozen"): (20, 20, 24),
        ("b", "noisy"): (40, 41, 48),
        ("c", "drifting"): (70, 82, 120),
        ("p", "diverging"): (90, 98, 120),
        ("q", "diverging"): (90, 98, 120),
    }
    assert detected.keys() == expected.keys()
    for fault, (start, detection_deadline, end) in expected.items():
        assert at(start * HOUR) <= min(detected[fault]) <= at(detection_deadline * HOUR)
        assert at((end - 1) * HOUR) <= max(detected[fault]) <= at(end * HOUR)


def test_detects_faults_in_stuck_at_zero_standalone_and_uncataloged_sensors(
    spark, tmp_path
):
    rng = np.random.default_rng(7)
    hours = np.arange(0, 120, 1 / 20)

    def in_interval(start, end):
        return (start <= hours) & (hours < end)

    def add_noise(signal):
        return signal + rng.normal(0, 0.5, len(hours))

    # Simulate a unit with a slow upward load trend, one temporarily idle mill and an overnight shutdown.
    running = ~in_interval(100, 108)
    oscillation = 5 * np.sin(hours / 4)
    load = 300 + 60 * np.sin(hours / 3) + 1.5 * hours
    signals = {point: add_noise(400 + oscillation) * running for point in "abc"} | {
        "load": add_noise(load) * running,
        "feed": add_noise(load / 10) * running * ~in_interval(50, 80),
        "follower": add_noise(100 + load / 2) * running,
        "stepper": add_noise(70 + oscillation + 60 * (hours > 55)),
        "creeper": add_noise(
            70 + oscillation + load / 10 + 60 * np.clip(hours - 60, 0, 40) / 40
        )
        * running,
        "dead": add_noise(70 + oscillation) * ~in_interval(30, 36),
        "stray": np.where(in_interval(40, 80), 71.0, add_noise(70 + oscillation)),
    }
    signals["a"][in_interval(20, 25)] = 0.0
    members_by_feature = {"unit_load": "load", "feed_a": "feed", "x": "a b c"}
    members_by_feature |= {
        point: point for point in ("follower", "stepper", "creeper", "dead")
    }
    rows = [
        make_reading(point, round(h * HOUR), v)
        for point, values in signals.items()
        for h, v in zip(hours, values)
    ]
    catalog = [
        make_feature(feature_id, *entry)
        for feature_id, entry in enumerate(members_by_feature.items())
    ]
    input_dir = write_tables(
        tmp_path,
        readings=rows,
        aux_readings=rows[-len(hours) :],
        feature_catalog=catalog,
    )

    faults_df = (
        sensors.sensor_fault_detection(spark, input_dir)
        .groupBy("point", "feature", "fault")
        .agg({"start_at": "min"})
    )
    faults = collect_sorted_tuples(faults_df)
    assert [row[:3] for row in faults] == [
        ("a", "x", "frozen"),
        ("creeper", "creeper", "drifting"),
        ("dead", "dead", "frozen"),
        ("stray", None, "frozen"),
    ]
    assert faults[0][3] == at(20 * HOUR) and at(60 * HOUR) <= faults[1][3] <= at(
        75 * HOUR
    )
    assert collect_sorted_tuples(
        sensors.auxiliary_sensor_faults(spark, input_dir), "point", "start_at"
    ) == [("stray", at(40 * HOUR))]


def test_mill_jobs_include_sparse_hours_and_report_short_histories(
    spark, tmp_path, out
):
    rng, rows = np.random.default_rng(8), []
    for hour in range(1_000):
        feed = rng.uniform(30, 50)
        ash = 25 + rng.normal() + 8 * (hour >= 700)
        current = (10 + 0.4 * feed) * (1 + 0.008 * ash) * (
            1.04 if hour >= 400 else 1
        ) + rng.normal(0, 0.1)
        row = {
            "unit_id": 1,
            "date": at(HOUR * hour),
            "unit_load": 10 * feed,
            "feed_a": feed,
            "current_a": current,
        }
        rows.append(
            row
            | {"lab_id": hour, "ash": ash}
            | ({"feed_b": 40, "current_b": 30} if hour < 50 else {})
        )
    input_dir = write_tables(
        tmp_path, unit_frames=rows, lab_results=rows, mill_archive=rows
    )
    for job in (learning.mill_condition_changes, learning.archived_mill_changes):
        changes_df = job(spark, input_dir, output_dir=out)
        assert collect_sorted_tuples(changes_df, "mill", "changed_at", "cause") == [
            ("a", at(400 * HOUR), "wear")
        ]
        assert [
            line[:3] for line in read_csv_lines(newest(f"{out}/mills_too_short"))[1:]
        ] == [["1", "b", "50.0"]]


def test_detects_mill_change_points_and_ignores_load_coal_and_transient_changes(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    hours = np.arange(400)
    # Simulate a unit with permanent shifts in load and coal quality, independent of mill condition.
    load = 400 + 60 * rng.uniform(-1, 1, len(hours)) + 100 * (hours >= 100)
    ash = np.repeat(25 + rng.normal(0, 2, len(hours) // 2), 2) + 8 * (hours >= 300)
    mill_efficiency = {
        "a": np.where(hours >= 150, 0.96, 1),
        "b": np.where(hours >= 220, 1.05, 1),
    }
    mill_efficiency["c"] = np.where((hours >= 200) & (hours < 230), 0.94, 1)
    rows = []
    for hour, minute in np.ndindex(len(hours), 60):
        row = {
            "unit_id": 1,
            "date": at(HOUR * hour + 60 * minute),
            "unit_load": load[hour],
        }
        for mill in "abcd":
            feed = load[hour] / 10 + rng.normal(0, 0.3)
            current = (
                (10 + 0.4 * feed)
                * (1 + 0.008 * ash[hour])
                / mill_efficiency.get(mill, np.ones(400))[hour]
            )
            row |= {
                f"feed_{mill}": feed,
                f"current_{mill}": current + rng.normal(0, 0.3),
            }
        rows.append(row)
    samples = [
        {"lab_id": hour, "unit_id": 1, "date": at(HOUR * hour), "ash": ash[hour]}
        for hour in range(0, 400, 2)
    ]
    samples[30]["ash"] *= 10

    input_dir = write_tables(tmp_path, unit_frames=rows, lab_results=samples)
    wear, overhaul = sorted(learning.mill_condition_changes(spark, input_dir).collect())
    assert (wear.mill, wear.changed_at, wear.cause) == ("a", at(150 * HOUR), "wear")
    assert (overhaul.mill, overhaul.changed_at, overhaul.cause) == (
        "b",
        at(220 * HOUR),
        "overhaul",
    )
    assert (wear.change, overhaul.change) == pytest.approx((-0.04, 0.05), abs=0.005)


@pytest.mark.parametrize(
    "job", [sensors.sensor_fault_detection, learning.mill_condition_changes]
)
def test_detectors_return_no_nulls_on_edge_case_data(
    spark, odd_dir, without_broadcasts, job
):
    assert not job(spark, odd_dir).toPandas().isna().any(axis=None)
