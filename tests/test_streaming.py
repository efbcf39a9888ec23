"""Tests for streaming tables: late-arriving data and recovery from mid-batch failures."""

import os
import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plantseries import schemas
from plantseries.sources.stores import SeriesStore, UpsertTable, readings_store
from plantseries.streaming import files, frames, latest, readings
from tests.support import at, make_df, newest, make_reading, sql, collect_sorted_tuples

HOUR, DAY = 3_600, 86_400


@pytest.fixture
def feed(spark, tmp_path, out):
    """Provide a helper that writes rows to the landing directory and returns the updated streaming table.

    Each call resumes the stream from its checkpoint and processes all available data.
    """

    def run_stream(build_stream, rows, table="readings"):
        landing_dir = str(tmp_path / "landing")
        if rows:
            make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
                landing_dir
            )
        live_table = build_stream(
            spark.readStream.schema(schemas.TABLES[table]).parquet(landing_dir),
            folder=out,
        )
        live_table.catch_up()
        return live_table

    return run_stream


@pytest.fixture
def feed_with_stop(feed, monkeypatch):
    """Like ``feed``, but fail the query right after it upserts into the ``fail_after`` table, then restart it."""

    def run_stream_with_restart(build_stream, rows, fail_after, table="readings"):
        original_upsert = UpsertTable.upsert

        def upsert_then_fail(target, *args):
            original_upsert(target, *args)
            if target.path.endswith(f"/{fail_after}"):
                raise ConnectionError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(UpsertTable, "upsert", upsert_then_fail)
            feed(build_stream, rows, table)
        return feed(build_stream, [], table)

    return run_stream_with_restart


def test_resampling_accepts_readings_within_allowed_lateness(
    spark, feed, feed_with_stop, out
):
    build_stream = partial(
        readings.resampled_series,
        point_bounds=make_df(spark, "point_bounds", [("a", 0, 10)]),
    )
    future_dated_reading = make_reading("a", 9 * DAY, 1, arrived=6 * HOUR)
    feed(
        build_stream,
        [make_reading("a", 0, 2), make_reading("b", 6 * HOUR, 5), future_dated_reading],
    )
    late_readings = [
        make_reading("a", 19, 99, arrived=6 * HOUR + 19),
        make_reading("a", 1, 7, arrived=6 * HOUR + 19),
    ]
    feed_with_stop(build_stream, late_readings, fail_after="buckets")
    live_table = feed(build_stream, [make_reading("a", 9 * DAY + 1, 2)])
    assert collect_sorted_tuples(live_table.read()) == [
        ("a", at(0), 6, 2),
        ("a", at(9 * DAY), 1.5, 2),
        ("b", at(6 * HOUR), 5, 1),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/late_readings"), "value"
    ) == [(7,)]
    assert not os.path.exists(f"{out}/checkpoints/buckets/state")


def test_resampling_accepts_on_time_readings_from_out_of_order_files(spark, feed):
    build_stream = partial(
        readings.resampled_series, point_bounds=make_df(spark, "point_bounds", [])
    )
    feed(build_stream, [make_reading("a", 0, 2), make_reading("b", 2 * DAY, 5)])
    feed(build_stream, [make_reading("b", 3 * DAY, 6)])
    live_table = feed(
        build_stream,
        [make_reading("a", 5, 4, arrived=65), make_reading("c", 0, 7, arrived=60)],
    )
    assert collect_sorted_tuples(live_table.read().where("point != 'b'")) == [
        ("a", at(0), 3, 2),
        ("c", at(0), 7, 1),
    ]


def test_profile_does_not_double_count_replayed_batch(feed, feed_with_stop):
    feed(readings.point_profile, [make_reading("a", 0, 1)])
    live_table = feed_with_stop(
        readings.point_profile,
        [make_reading("a", 1, 3), make_reading("a", 2, 5)],
        fail_after="profile",
    )
    assert collect_sorted_tuples(live_table.read()) == [("a", 3, 5, 1, 3, 2)]


def test_applies_corrections_and_quarantines_rows_without_timestamps(spark, feed, out):
    feed(
        readings.corrected_readings,
        [
            make_reading("a", 0, 9),
            make_reading("a", 1, 4, arrived=5),
            {"point": "a", "value": 1},
        ],
    )
    live_table = feed(
        readings.corrected_readings,
        [make_reading("a", 0, None, arrived=7), make_reading("a", 1, 3, arrived=5)],
    )
    assert collect_sorted_tuples(live_table.read()) == [
        ("a", at(0), None, at(7)),
        ("a", at(1), 4, at(5)),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/undated"), "value") == [
        (1,)
    ]


def test_late_reading_merges_two_sessions(feed, feed_with_stop):
    assert (
        feed(
            readings.reporting_sessions,
            [make_reading("a", 0, 1), make_reading("a", HOUR, 1)],
        )
        .read()
        .count()
        == 2
    )
    live_table = feed_with_stop(
        readings.reporting_sessions,
        [make_reading("a", 1_800, 1, arrived=9 * DAY)],
        fail_after="sessions",
    )
    assert collect_sorted_tuples(live_table.read()) == [("a", at(0), at(HOUR), 3)]


def test_late_readings_shorten_or_extend_latest_constant_value_run(
    feed, feed_with_stop
):
    history = [
        make_reading(point, 10 * n, value)
        for point in "abcd"
        for n, value in enumerate([1, 5, 2, 5, 5, 5])
    ]
    feed(latest.latest_values, history)
    late_readings = [
        make_reading("a", 35, 0),
        make_reading("b", 20, 5),
        make_reading("c", 5, 9),
        make_reading("c", 60, 5),
        make_reading("d", 50, 4),
    ]
    live_table = feed_with_stop(
        latest.latest_values, late_readings, fail_after="history"
    )
    assert collect_sorted_tuples(live_table.read()) == [
        ("a", at(50), 5, at(40)),
        ("b", at(50), 5, at(10)),
        ("c", at(60), 5, at(30)),
        ("d", at(50), 5, at(30)),
    ]


def test_correction_extends_constant_value_run_across_earlier_days(feed):
    feed(
        latest.latest_values,
        [
            make_reading("a", day * DAY, value)
            for day, value in enumerate([1, 5, 5, 2, 5])
        ],
    )
    assert collect_sorted_tuples(
        feed(latest.latest_values, [make_reading("a", 3 * DAY, 5)]).read()
    ) == [("a", at(4 * DAY), 5, at(DAY))]


def test_forward_fill_state_survives_restart(feed, feed_with_stop):
    feed(
        frames.filled_running_rows,
        [{"unit_id": 1, "date": at(0), "unit_load": 100, "feed_a": 5}],
        "unit_frames",
    )
    next_batch = [
        {"unit_id": unit_id, "date": at(2 * DAY), "unit_load": 300}
        for unit_id in (1, 2)
    ]
    live_table = feed_with_stop(
        frames.filled_running_rows, next_batch, "carried", "unit_frames"
    )
    assert collect_sorted_tuples(
        live_table.read(), "unit_id", "feed_a", "feed_b", "nox"
    ) == [(1, 5, 0, None)]


def test_hourly_score_aggregates_rows_across_batches(feed, feed_with_stop):
    def make_row(second, load, total_coal):
        return {
            "unit_id": 1,
            "date": at(second),
            "unit_load": load,
            **dict.fromkeys(schemas.FEEDS, total_coal / 6),
        }

    feed(
        frames.hourly_extra_coal,
        [make_row(0, 100, 60), make_row(20, 200, 120), make_row(HOUR, 300, 186)],
        "unit_frames",
    )
    live_table = feed_with_stop(
        frames.hourly_extra_coal,
        [make_row(HOUR + 20, 400, 258)],
        "scores",
        "unit_frames",
    )
    first_hour, second_hour = collect_sorted_tuples(
        live_table.read(), "n_history", "n_rows", "avg_total", "extra_coal"
    )
    assert first_hour == (0, 2, 90, None)
    assert second_hour == pytest.approx((2, 2, 222, 12))


def test_file_stream_ingests_each_file_exactly_once(spark, tmp_path, out):
    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    # The second line is intentionally malformed.
    (landing_dir / "A_2019.csv").write_text(
        "1,2019-06-01 00:00:00,1.5,Good\n2,2019-06\n"
    )
    files.ingest_file_stream(spark, str(landing_dir), out).catch_up()
    (landing_dir / "B_2019.csv").write_text("1,2019-06-01 00:00:00,2.5,Good\n")
    os.utime(landing_dir / "B_2019.csv", (at(0).timestamp(),) * 2)
    live_table = files.ingest_file_stream(spark, str(landing_dir), out)
    for query in live_table.start(every="1 second"):
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_tuples(live_table.read(), "point", "value") == [
        ("A", 1.5),
        ("B", 2.5),
    ]
    assert collect_sorted_tuples(files.quarantine_table(spark, out).read()) == [
        ("A_2019.csv", "A", "2,2019-06")
    ]


def test_hidden_files_ignored_by_spark_are_ingested_exactly_once(
    spark, tmp_path, out, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("stopped")

    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    (landing_dir / "_AUX_2019.csv").write_text(
        "1,2019-06-01 00:00:00,1.5,Good\nheader\n"
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SeriesStore, "append", raise_connection_error)
        files.ingest_file_stream(spark, str(landing_dir), out).catch_up()
    for name in (".B_2019.csv", "C_2019.csv"):
        (landing_dir / name).write_text("1,2019-06-01 00:00:00,2.5,Good\n")
        files.ingest_file_stream(spark, str(landing_dir), out).catch_up()
    assert collect_sorted_tuples(
        readings_store(spark, out).read(), "point", "value"
    ) == [(".B", 2.5), ("C", 2.5), ("_AUX", 1.5)]
    assert collect_sorted_tuples(files.quarantine_table(spark, out).read()) == [
        ("_AUX_2019.csv", "_AUX", "header")
    ]
