"""Test near-duplicate vector detection against exact all-pairs cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from plantseries.llm import jobs
from plantseries.llm.common.vectors import normalize_rows
from plantseries.llm.embedding_dedup import StableHash, find_near_duplicate_vectors
from tests.llm.support import (
    make_embeddings_df,
    invalid_vectors,
    find_component_ids,
    read_table_rows,
)


def brute_force_dedup(rows):
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = normalize_rows(
        np.array([vector for _, vector in rows], np.float32).astype(float)
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    component_ids = find_component_ids(ids, zip(*np.nonzero(adjacency)))
    return Counter(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in zip(ids, adjacency.sum(1), component_ids)
    )


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_lsh_tuning_meets_target_miss_probability_and_bucket_size():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(rng.normal(size=(20_000, 64)))
    hasher = StableHash.tuned(
        10**5, 0.9, miss_probability=0.02, bucket_rows=500, seed=0
    )
    keys, neighbour_keys = (
        hasher.buckets(vectors, range(hasher.tables))
        for vectors in (unit_vectors, make_vectors_at_cosine(rng, unit_vectors, 0.9))
    )
    assert 0.005 < np.mean((keys != neighbour_keys).all(axis=1)) < 0.03
    assert 150 < 10**5 * np.mean(keys[1:] == keys[:-1]) < 650


def test_counts_links_once_for_dense_clusters_chains_and_edge_cases(spark, as_if_huge):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(300, 32)))
    angles = np.arange(8)[:, None] * 0.4
    vectors = [
        base_vectors,
        make_vectors_at_cosine(rng, base_vectors[:60], 0.9001) * 1e20,
        make_vectors_at_cosine(rng, base_vectors[60:120], 0.8999) * 1e-20,
        make_vectors_at_cosine(rng, base_vectors[[200] * 300], 0.945),
        base_vectors[[200] * 40 + [201] * 3],
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
    ]
    vectors = np.concatenate(vectors).tolist()
    rows = list(zip((rng.permutation(len(vectors)) - 100).tolist(), vectors))
    rows += [rows[250], (rows[251][0], vectors[252])]
    low_dim_rows = [(5_000, [1.0, 0.0]), (5_001, [3.0, 0.1]), (5_002, [0.0, 1.0])]
    invalid_rows = invalid_vectors(32)

    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, [*rows, *low_dim_rows, *invalid_rows]),
        miss_probability=1e-8,
        bucket_rows=100,
        tile_rows=80,
    )
    singletons = Counter((vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows)
    assert (
        Counter(map(tuple, result_df.collect()))
        == brute_force_dedup(rows) + brute_force_dedup(low_dim_rows) + singletons
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="between 0 and 1"):
        find_near_duplicate_vectors(make_embeddings_df(spark, []), min_cosine=1.5)


def test_job_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    result_df = jobs.deduplicate_embeddings(spark, sample_dir)
    assert (
        result_df.schema.toDDL()
        == "vec_id BIGINT,n_links BIGINT,component_id BIGINT,kept BOOLEAN"
    )
    expected = brute_force_dedup(
        read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert Counter(map(tuple, result_df.collect())) == expected
