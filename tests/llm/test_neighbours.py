"""Test collision-counting nearest neighbour search against exact brute-force distances."""

import numpy as np
import pytest

from plantseries.llm import jobs
from plantseries.llm.neighbours import (
    CollisionCountingConfig,
    _Segment,
    find_nearest_neighbours,
)
from tests.llm.support import make_embeddings_df, invalid_vectors, read_table_rows
from tests.support import collect_sorted_tuples


def compute_recall(results, rows):
    """Validate the scores and their ordering, then return the mean recall@10."""
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], np.float32).astype(float)
    results, recalls = collect_sorted_tuples(results), []
    for query_id, query in zip(ids[ids % 100 == 0], matrix[ids % 100 == 0]):
        distances = dict(zip(ids.tolist(), np.linalg.norm(matrix - query, axis=1)))
        del distances[query_id]
        _, ranks, neighbours, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in neighbours], rel=1e-12
        )
        assert list(zip(scores, neighbours)) == sorted(zip(scores, neighbours))
        recalls.append(
            len(
                set(neighbours)
                & set(sorted(distances, key=lambda n: (distances[n], n))[:10])
            )
            / 10
        )
    return np.mean(recalls)


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "tiny and far from the origin"]
)
def test_recall_is_high_across_data_distributions(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8_000, 48))
    if shape == "clustered":
        vectors = 1e4 * vectors[
            rng.zipf(1.5, len(vectors)) % 200
        ] + vectors * rng.lognormal(size=(len(vectors), 1))
    elif shape != "uniform":
        vectors = 1e-9 + 1e-13 * vectors
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 100 = 0"),
        segment_rows=4_000,
        batch_rows=30,
    )
    assert compute_recall(result_df, rows) > 0.97


@pytest.mark.parametrize(
    ("n_vectors", "projections"), [(1, 8), (255, 255), (256, 256), (3_000, 128)]
)
def test_incremental_and_full_collision_counts_are_exact(n_vectors, projections):
    rng = np.random.default_rng(n_vectors)
    vectors = rng.normal(size=(n_vectors, 6))
    directions = CollisionCountingConfig(projections).directions(6)
    segment = _Segment(np.arange(n_vectors), vectors, directions)
    centres = rng.normal(size=(1, 6)) @ directions.T
    counts = 0
    prev_window = segment.windows(centres, np.zeros(1))[0]
    for radius in (0.1, 1, 4, 1e9):
        window = segment.windows(centres, np.array([radius]))[0]
        counts = counts + segment.count_added(prev_window, window)
        prev_window = window
        expected = (np.abs(vectors @ directions.T - centres) <= radius).sum(axis=1)
        assert (
            counts.tolist()
            == segment.count_within(window).tolist()
            == expected.tolist()
        )


def test_results_are_independent_of_query_batching(spark):
    vectors = np.random.default_rng(0).normal(size=(700, 16))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.unionByName(
        make_embeddings_df(spark, [(1_000, (1e30 * vectors[0]).tolist())])
    )
    single_batch, multi_batch = (
        collect_sorted_tuples(
            find_nearest_neighbours(embeddings_df, queries_df, batch_rows=size)
        )
        for size in (1_000, 50)
    )
    assert single_batch == multi_batch and len(single_batch) == 7_010


def test_handles_ties_edge_cases_and_fewer_than_k_candidates(spark):
    duplicates = [(vec_id, [1.0, 1.0, 1.0]) for vec_id in range(20, 300)]
    low_dim_rows = [(1, [3.0, 0.0]), (2, [0.0, 4.0]), (2, [0.0, 4.0]), (3, [7.0])]
    embeddings_df = make_embeddings_df(
        spark, [*duplicates, *low_dim_rows, *invalid_vectors(3)]
    )
    queries_df = embeddings_df.where(
        "vec_id IN (1, 2, 3, 21) OR vec_id > 1000 OR vec_id IS NULL"
    )
    assert collect_sorted_tuples(
        find_nearest_neighbours(embeddings_df, queries_df, k=3, segment_rows=50)
    ) == [
        (1, 1, 2, 5),
        (1, 2, 2, 5),
        (2, 1, 1, 5),
        (21, 1, 20, 0),
        (21, 2, 22, 0),
        (21, 3, 23, 0),
    ]
    assert find_nearest_neighbours(
        embeddings_df, make_embeddings_df(spark, [])
    ).isEmpty()
    assert find_nearest_neighbours(make_embeddings_df(spark, []), queries_df).isEmpty()


def test_job_meets_recall_target_on_sample_embeddings(spark, larger_sample_dir):
    result_df = jobs.search_embeddings(spark, larger_sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df,
            read_table_rows(larger_sample_dir, "embeddings", "vec_id", "embedding"),
        )
        >= 0.95
    )
