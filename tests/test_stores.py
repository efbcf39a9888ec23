"""Tests for table stores: updates, pruning, compaction and recovery from interrupted writes."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from plantseries import DataError, Settings, schemas
from plantseries.operators.increments import merge_increment, get_series_upsert_table
from plantseries.sources import layers
from plantseries.sources.stores import (
    AppendTable,
    SeriesStore,
    UpsertTable,
    readings_store,
)
from plantseries.sources.tables import current_readings, read_arrivals
from plantseries.sources.versions import VersionedDirectory
from tests.support import (
    at,
    make_df,
    physical_plan,
    count_scanned_rows,
    collect_sorted_tuples,
)

DAY = 86_400


@pytest.fixture
def series(spark):
    return lambda *rows: make_df(
        spark,
        schemas.SERIES,
        [(point, at(second), value) for point, second, value in rows],
    )


def test_replace_overwrites_or_clears_entire_series(spark, series, out):
    store = SeriesStore(spark, out, schemas.SERIES)
    assert collect_sorted_tuples(store.read()) == []
    store.replace(
        series(("a", 0, 1), ("a", 20, 2), ("a ", 0, 3), ("A", 0, 4), ("b", 0, 5))
    )
    store.replace(
        series(("a", 40, 6), ("a", 40, 6), ("c", 0, 7)), keys=series(("b", 0, None))
    )
    assert collect_sorted_tuples(store.read(), "point", "value") == [
        ("A", 4),
        ("a", 6),
        ("a", 6),
        ("a ", 3),
        ("c", 7),
    ]
    assert collect_sorted_tuples(store.read(["a", "b", "A"]), "value") == [
        (4,),
        (6,),
        (6,),
    ]
    assert collect_sorted_tuples(
        store.laid_over(series(("b", 0, 8), ("d", 0, 9))).where("value > 7"), "point"
    ) == [("d",)]


def test_failed_write_leaves_store_unchanged_and_can_be_retried(spark, series, out):
    store = SeriesStore(spark, out, schemas.SERIES)
    store.replace(series(("a", 0, 1), ("b", 0, 2)))
    with pytest.raises(Exception, match="broken"):
        store.replace(
            series(("a", 0, 3))
            .repartition(2)
            .withColumn("value", raise_error("broken").cast("double"))
        )
    # Simulate a crash after the data files are written but before the directory is committed.
    series(("b", 0, 99)).write.parquet(f"{out}/000007/shard=0")
    assert collect_sorted_tuples(store.read(), "value") == [(1,), (2,)]
    store.replace(series(("a", 0, 3)))
    assert collect_sorted_tuples(store.read(), "value") == [(2,), (3,)]


def test_single_series_read_prunes_to_one_shard(spark, series, out):
    store = SeriesStore(spark, out, schemas.SERIES, n_shards=5)
    store.replace(series(*((f"p{n}", 0, n) for n in range(40))))
    df = SeriesStore(spark, out, schemas.SERIES, n_shards=64).read(["p7"])
    assert collect_sorted_tuples(df, "value") == [(7,)]
    assert re.search(r"PartitionFilters: \[[^]]*shard#\d+ = \d", physical_plan(df))
    assert "EqualTo(point,p7)" in physical_plan(df)


def test_read_listed_falls_back_to_join_for_many_keys(spark, series, out):
    store = SeriesStore(spark, out, schemas.SERIES)
    store.replace(series(*((f"p{n}", 0, n) for n in range(1_500))))
    assert (
        store.read_listed(
            series(*((f"p{n}", 0, None) for n in range(300, 2_000)))
        ).count()
        == 1_200
    )


def test_merges_small_layers_without_rewriting_large_layer(spark, series, out):
    store = SeriesStore(spark, out, schemas.SERIES, n_shards=1, max_layers=6)
    store.replace(
        series(
            *(("long", second, second) for second in range(20_000)),
            ("a", 0, 1),
            ("b", 0, 2),
        )
    )
    store.replace(series(("c", 0, 3)), keys=series(("a", 0, None)))
    for value in range(1, 7):
        assert collect_sorted_tuples(
            store.replace(series(("b", 0, value))), "value"
        ) == [(value,)]
    assert sorted(int(Path(folder).name) for folder in store.superseded()) == [
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert len(list(Path(out).glob("0*"))) == 9
    assert collect_sorted_tuples(store.read().groupBy("point").max("value")) == [
        ("b", 6),
        ("c", 3),
        ("long", 19_999),
    ]


def test_upsert_uses_last_write_wins_or_merge_expressions(spark, series, out):
    last_write_table = UpsertTable(
        spark,
        f"{out}/last",
        schemas.SERIES,
        ["point", "date"],
        time="date",
        max_layers=2,
    )
    merge_exprs = [F.max("value").alias("value")]
    max_value_table = UpsertTable(
        spark,
        f"{out}/largest",
        schemas.SERIES,
        ["point", "date"],
        merge_exprs,
        max_layers=2,
    )
    for rows in (
        [("a", 0, 5), ("a", 90_000, 1)],
        [("a", 0, 7), ("b", 0, 3)],
        [("a", 0, 6)],
        [("b", 0, 2)],
    ):
        last_write_table.upsert(series(*rows))
        max_value_table.upsert(series(*rows))
    assert collect_sorted_tuples(last_write_table.read(), "value") == [(1,), (2,), (6,)]
    assert collect_sorted_tuples(max_value_table.read(), "value") == [(1,), (3,), (7,)]
    assert collect_sorted_tuples(
        last_write_table.read(since=at(90_000).date()), "value"
    ) == [(1,)]


def test_append_is_idempotent_per_batch(spark, series, out):
    table = AppendTable(spark, out, schemas.SERIES)
    assert collect_sorted_tuples(table.read()) == []
    for batch_id in ("first/half", "first/half", "second"):
        table.append(series(("a", 0, 1)), batch_id)
    assert table.read().count() == 2


def test_merge_increment_is_idempotent(spark, series, out):
    assert merge_increment(
        get_series_upsert_table(spark, out),
        series(("a", 0, 1), ("a", 20, None)),
        20,
        "monday",
    )
    late_df = series(("a", 5, 4), ("a", 6, None), ("a", 25, 8), ("a", 45, 9))
    assert merge_increment(get_series_upsert_table(spark, out), late_df, 20, "tuesday")
    assert not merge_increment(
        get_series_upsert_table(spark, out), late_df, 20, "tuesday"
    )
    buckets = collect_sorted_tuples(
        get_series_upsert_table(spark, out).read(), "value", "n_readings", "made_by"
    )
    assert buckets == [(2.5, 3, "monday"), (8, 2, "monday"), (9, 1, "tuesday")]


def make_month_of_readings(spark, n_points, readings_per_day):
    return spark.range(30 * n_points * readings_per_day, numPartitions=1).selectExpr(
        "id AS row_number",
        f"TIMESTAMP_NTZ '{at(0)}' + make_dt_interval(int(id % 30), 0, 0, id DIV {30 * n_points}) AS date",
        "double(id) AS value",
        "'ok' AS status",
        f"concat('p', id DIV 30 % {n_points}) AS point",
    )


def test_time_range_read_skips_days_outside_range(spark, out):
    store = SeriesStore(spark, f"{out}/readings", schemas.STORED_READINGS, n_shards=1)
    store.replace(make_month_of_readings(spark, 4, 10_000))
    store.compact()
    one_day_df = current_readings(
        spark, out, days=Settings(start=at(9 * DAY), end=at(9.5 * DAY)).days
    )
    assert one_day_df.count() == 40_000
    assert count_scanned_rows(one_day_df.groupBy().sum("value")) <= 120_000


def test_read_arrivals_prunes_earlier_partitions(spark, tmp_path):
    arrivals_df = make_month_of_readings(spark, 2, 5).selectExpr(
        "*", "date AS arrived_at", "date(date) AS arrival_day"
    )
    arrivals_df.write.partitionBy("arrival_day").parquet(f"{tmp_path}/readings.parquet")
    new_arrivals_df = read_arrivals(spark, str(tmp_path), at(29 * DAY + 3))
    assert (count_scanned_rows(new_arrivals_df), new_arrivals_df.count()) == (10, 4)


@pytest.mark.parametrize("n_current", [3, 150])
def test_late_series_does_not_widen_scan_of_other_series(spark, series, out, n_current):
    table = UpsertTable(spark, out, schemas.SERIES, ["point", "date"], time="date")
    table.upsert(make_month_of_readings(spark, 200, 100))
    table.upsert(series(("late", 0, 1), ("late", 3 * DAY, 2), ("late", 20 * DAY, 3)))
    batch_df = series(
        ("late", 2 * DAY, 0), *((f"p{n}", 29 * DAY, 0) for n in range(n_current))
    )
    affected_df = table.read_from(batch_df, "date")
    assert affected_df.count() == 2 + 100 * n_current
    assert count_scanned_rows(affected_df.groupBy().sum("value")) <= 60_000


def test_layer_merge_preserves_append_and_replace_order(spark, series, out):
    store = SeriesStore(spark, out, schemas.SERIES, n_shards=1, max_layers=3)
    store.replace(
        series(
            *(("long", second, second) for second in range(20_000)),
            ("a", 0, 1),
            ("b", 0, 2),
        )
    )
    store.append(series(("a", 1, 3), ("b", 1, 4)), "first")
    store.replace(series(("b", 2, 5)))
    for _ in range(2):
        store.append(series(("b", 3, 6)), "second")
    assert len(store.superseded()) == 3
    assert collect_sorted_tuples(store.read(["a", "b"]), "point", "value") == [
        ("a", 1),
        ("a", 3),
        ("b", 5),
        ("b", 6),
    ]


def test_compaction_preserves_rows_and_skips_compacted_files(
    spark, series, out, monkeypatch
):
    def list_data_files():
        return set(Path(out).rglob("part-*.parquet"))

    store = SeriesStore(spark, out, schemas.SERIES, n_shards=2)
    rows = [(f"p{n % 9}", n // 2, 1) for n in range(30)]
    for batch_number in range(3):
        store.append(series(*rows), f"batch {batch_number}")
    expected_rows = collect_sorted_tuples(store.read())

    with monkeypatch.context() as patch, pytest.raises(DataError, match="row counts"):
        original_merge = SeriesStore._merged
        patch.setattr(
            SeriesStore,
            "_merged",
            lambda table, old_layers, *args, **kwargs: original_merge(
                table, old_layers[1:], *args, **kwargs
            ),
        )
        store.compact()
    assert collect_sorted_tuples(store.read()) == expected_rows
    orphan_files = list_data_files() - {
        Path(name.removeprefix("file://")) for name in store.read().inputFiles()
    }

    assert store.compact() == (6, 2)
    store.remove_superseded()
    compacted_files = list_data_files() - orphan_files
    assert (
        len(compacted_files) == 2
        and collect_sorted_tuples(store.read()) == expected_rows
    )
    for batch_number in (0, 3, 4):
        store.append(series(*rows), f"batch {batch_number}")
    assert (store.compact(), store.compact()) == ((6, 4), (4, 4))
    assert compacted_files <= list_data_files() and store.read().count() == 150


def test_superseded_layers_from_previous_run_are_listed_but_not_deleted(spark, out):
    for batch_number in range(2):
        readings_store(spark, out).append(
            make_month_of_readings(spark, 1, 1), f"batch {batch_number}"
        )
    layers._own_layers.pop(f"{out}/readings")
    store = readings_store(spark, out)
    store.compact()
    store.remove_superseded()
    assert [Path(folder).exists() for folder in store.superseded()] == [True, True]


def test_appends_are_merged_to_stay_within_max_layers(spark, series, out):
    table = AppendTable(spark, out, schemas.SERIES, max_layers=3)
    for batch_number in [*range(9), 0]:
        table.append(series(("a", batch_number, batch_number)), f"batch-{batch_number}")
    assert collect_sorted_tuples(table.read(), "value") == [
        (batch_number,) for batch_number in range(9)
    ]
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3


def test_filesystem_calls_per_batch_are_independent_of_journal_length(
    spark, series, tmp_path
):
    class FileSystemSpy:
        def __init__(self, filesystem):
            self.files, self.calls = filesystem, []

        def __getattr__(self, name):
            self.calls.append(name)
            return getattr(self.files, name)

    def record_filesystem_calls(n_prior_batches):
        table = UpsertTable(
            spark, f"{tmp_path}/{n_prior_batches}", schemas.SERIES, ["point", "date"]
        )
        table.upsert(series(("a", 0, 1)), "batch-0")
        # Simulate earlier batches by copying the first journal entry, so each records the same table state.
        entry_path = Path(table.path, "_journal", "000000001.json")
        for version in range(2, n_prior_batches):
            entry_path.with_name(f"{version:09d}.json").write_bytes(
                entry_path.read_bytes()
            )
        table.upsert(series(("a", 0, 2)), "batch-1")
        table._files = table._journal._files = spy = FileSystemSpy(table._files)
        table.upsert(series(("a", 0, 3)), "batch-2")
        assert collect_sorted_tuples(table.read(), "value") == [(3,)]
        return spy.calls

    calls = record_filesystem_calls(50)
    assert calls == record_filesystem_calls(5_000) and "listStatus" not in calls


def test_read_raises_when_table_has_data_but_no_journal(spark, series, out):
    with VersionedDirectory(spark, out).writing() as folder:
        series(("a", 0, 1)).write.parquet(folder)
    with pytest.raises(DataError, match="without a journal"):
        AppendTable(spark, out, schemas.SERIES).read()
