"""Test that shards are balanced, identical texts are co-located where possible, and rebalancing moves little data."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from plantseries.llm import jobs
from plantseries.llm.sharding import (
    SlotMapStore,
    assign_shards,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_tuples

ROWS = [(n, random_text(n % 2_500, 1 + n % 25)) for n in range(3_000)]


def text_size_bytes(text):
    return len((text or "").encode()) + 1


def shard_bytes(assigned_df):
    sizes = Counter()
    for shard, text in collect_sorted_tuples(assigned_df, "shard", "text"):
        sizes[shard] += text_size_bytes(text)
    return sizes


def assert_shards_balanced(sizes, n_shards):
    assert sorted(sizes) == list(range(n_shards))
    assert max(sizes.values()) <= 1.01 * sizes.total() / n_shards


def test_balances_shards_and_colocates_identical_texts(spark):
    corpus_df = make_documents_df(spark, ROWS)
    assigned_df = assign_shards(corpus_df, plan_shards(corpus_df, 8))
    assert_shards_balanced(shard_bytes(assigned_df), 8)
    assert assigned_df.select("text", "shard").distinct().count() == len(
        {text for _, text in ROWS}
    )


@pytest.mark.parametrize("n_shards", [7, 9])
def test_resharding_keeps_data_movement_near_minimum(spark, n_shards):
    corpus_df = make_documents_df(spark, ROWS)
    old_map = plan_shards(corpus_df, 8)
    assert rebalance(corpus_df, old_map, 8) == old_map
    new_map = rebalance(corpus_df, old_map, n_shards)
    assigned_df = assign_shards(corpus_df, new_map)
    assert_shards_balanced(shard_bytes(assigned_df), n_shards)
    moved_slots = set(new_map.moved_slots(old_map))
    moved_bytes = sum(
        text_size_bytes(text)
        for slot, text in collect_sorted_tuples(assigned_df, "virtual_slot", "text")
        if slot in moved_slots
    )
    assert moved_bytes < 1.05 * sum(text_size_bytes(text) for _, text in ROWS) / max(
        n_shards, 8
    )


@pytest.mark.parametrize(("copies", "scattered"), [(200, 0), (1_500, 1)])
def test_splits_duplicate_group_only_when_it_exceeds_shard_capacity(
    spark, copies, scattered
):
    skewed_df = make_documents_df(
        spark,
        [
            *ROWS,
            *((n, random_text("copied", 13)) for n in range(5_000, 5_000 + copies)),
        ],
    )
    slot_map = rebalance(skewed_df, plan_shards(make_documents_df(spark, ROWS), 8), 8)
    assert bool(slot_map.scattered) == scattered
    assert_shards_balanced(shard_bytes(assign_shards(skewed_df, slot_map)), 8)


def test_write_shards_handles_edge_cases_and_empty_input(spark, tmp_path):
    corpus_df = make_documents_df(spark, edge_case_documents()).withColumns(
        {"shard": lit("x"), "virtual_slot": lit("y")}
    )
    written_rows = write_shards(
        corpus_df, plan_shards(corpus_df, 3), str(tmp_path / "odd")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(
        edge_case_documents()
    )
    assert {row.shard for row in written_rows} == {0, 1, 2}
    assert_clashing_columns_preserved(written_rows)

    empty_df = make_documents_df(spark, [])
    slot_map = plan_shards(empty_df, 4)
    assert len(set(Counter(slot_map.shard_of_slot).values())) == 1
    assert write_shards(empty_df, slot_map, str(tmp_path / "empty")).isEmpty()
    with pytest.raises(ValueError, match="number of shards"):
        plan_shards(empty_df, 0)


def test_job_returns_shard_assignments_and_retains_slot_map_versions(
    spark, larger_sample_dir, out
):
    rows = sorted(read_table_rows(larger_sample_dir, "documents", "doc_id", "text"))
    result_df = jobs.shard_documents(spark, larger_sample_dir, output_dir=out)
    expected = [
        (
            doc_id,
            text_size_bytes(text),
            zlib.crc32((text or "").encode()),
            "bytes",
            None,
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    sizes, counts = Counter(), Counter()
    for shard, slot, size in collect_sorted_tuples(result_df, "shard", "slot", "size"):
        assert slot == counts[shard]
        counts[shard] += 1
        sizes[shard] += size
    assert_shards_balanced(sizes, 8)

    jobs.shard_documents(spark, larger_sample_dir, output_dir=out, n_shards=9)
    store = SlotMapStore(spark, f"{out}/slot_map")
    assert (store.load(1).n_shards, store.load().n_shards, store.load(3)) == (
        8,
        9,
        None,
    )
