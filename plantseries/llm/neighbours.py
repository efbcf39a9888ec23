"""Approximate nearest neighbours using collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Each random projection indexes the vectors in one sorted array. A vector collides with a query if it falls
in the window centred on the query's projection. Virtual rehashing widens all windows as the search radius
grows and counts only the newly covered entries. Vectors with enough collisions become candidates and are
verified by exact distance. A search terminates when ``k`` candidates lie within the radius.

Spark hash-partitions the vectors into segments and the queries into batches, then searches every
(segment, batch) pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from plantseries.llm.common.tasks import Columns, map_groups
from plantseries.llm.common.vectors import as_matrix, is_valid_embedding

# Window half-width as a multiple of the radius, and the minimum radius growth factor per iteration.
_RADIUS_FACTOR = 1.35
_GROWTH_FACTOR = 1.15
# Limit concurrent searches to bound memory: each holds a counter for every vector in the segment.
_MAX_ACTIVE_SEARCHES = 256
# Counting one window entry incrementally costs about as much as this many range checks in a full recount.
_TESTS_PER_ENTRY = 16


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Parameters that control the trade-off between recall and search cost.

    Attributes:
        projections: Number of random projections. More projections leave fewer candidates to verify.
        miss_probability: Maximum probability that a true neighbour falls below the collision threshold.
    """

    projections: int = 128
    miss_probability: float = 0.02
    seed: int = 0

    @cached_property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        n = self.projections
        p = math.erf(_RADIUS_FACTOR / math.sqrt(2))
        binomial_pmf = [
            math.comb(n, hits) * p**hits * (1 - p) ** (n - hits) for hits in range(n)
        ]
        return max(
            int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_probability)), 1
        )

    def directions(self, dimensions: int) -> np.ndarray:
        """Return one Gaussian direction per projection, seeded to be identical across tasks."""
        return np.random.default_rng([self.seed, dimensions]).standard_normal(
            (self.projections, dimensions)
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    search: CollisionCountingConfig = CollisionCountingConfig(),
    segment_rows: int = 8192,
    batch_rows: int = 8192,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours by Euclidean distance, or all if fewer exist.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, the exact distance in double precision. Ties are broken by the
    smaller id, and vectors with the query's own id are excluded from its results.

    Rows are dropped if the id is null, or the vector is null, empty, zero or contains a null or non-finite
    value. A query is compared only with vectors of the same dimension. Duplicate rows in ``embeddings``
    count as separate neighbours, while queries are deduplicated by id, keeping the maximum vector. The
    result is empty if either input is empty.

    Args:
        segment_rows, batch_rows: Approximate number of vectors and queries a task holds at a time. Every
            vector is shuffled and indexed once per batch, and every query is shuffled once per segment.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    columns = col("vec_id").cast("long"), "embedding"
    vectors = embeddings.where(is_valid_embedding()).select(*columns)
    unique_queries = (
        queries.where(is_valid_embedding())
        .select(*columns)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    bucket_counts = {
        "segment": math.ceil(vectors.count() / segment_rows),
        "batch": math.ceil(unique_queries.count() / batch_rows),
    }

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return df.select(
            "*",
            lit(bucket_col == "batch").alias("is_query"),
            size("embedding").alias("dimensions"),
            pmod(xxhash64("vec_id"), lit(max(bucket_counts[bucket_col], 1)))
            .cast("int")
            .alias(bucket_col),
            explode(
                sequence(lit(0), lit(max(bucket_counts[replica_col], 1) - 1))
            ).alias(replica_col),
        )

    tiles = bucket_and_replicate(vectors, "segment", "batch").unionByName(
        bucket_and_replicate(unique_queries, "batch", "segment")
    )
    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    candidates = map_groups(
        tiles,
        ["dimensions", "segment", "batch"],
        partial(_search_tile, search, k),
        schema,
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class _Segment:
    """In-memory index of a segment's vectors, sorted along each projection."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.directions = directions
        projected = directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self.arrays = np.take_along_axis(projected, order, axis=1)
        self.entries = order.ravel()
        self.places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self.places, order, np.arange(len(ids)), axis=1)
        # Size the initial windows to hold about one entry, with a lower bound set by floating-point precision.
        spacing = np.median(np.diff(self.arrays[0], prepend=self.arrays[0, 0]))
        self.first_radius = max(
            spacing, 1e-12 * np.abs(vectors).max(), np.finfo(float).tiny
        )

    def windows(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Return the window's start and end positions for each query and projection."""
        bounds = [
            (
                array.searchsorted(centre - half_widths),
                array.searchsorted(centre + half_widths, "right"),
            )
            for array, centre in zip(self.arrays, centres.T)
        ]
        return np.transpose(bounds, (2, 1, 0))

    def count_added(self, old_window: np.ndarray, new_window: np.ndarray) -> np.ndarray:
        """Count each vector's collisions in the new window but not the old one, which it must contain."""
        (old_low, old_high), (low, high) = (
            bounds + len(self.ids) * np.arange(len(self.arrays))
            for bounds in (old_window, new_window)
        )
        spans = zip(
            np.concatenate([low, old_high]).tolist(),
            np.concatenate([old_low, high]).tolist(),
        )
        return np.bincount(
            np.concatenate([self.entries[start:end] for start, end in spans]),
            minlength=len(self.ids),
        )

    def count_within(self, window: np.ndarray) -> np.ndarray:
        """Count each vector's collisions in the window. The cost is independent of the window width."""
        low, high = window.astype(self.places.dtype)[:, :, None]
        # Positions are unsigned, so those before the window underflow and fail the range check.
        in_window = self.places - low < high - low
        return (
            in_window.view(np.uint8)
            .sum(axis=0, dtype=np.min_scalar_type(len(in_window)))
            .astype(np.int16)
        )


class _SearchState:
    """Collision counts and current top-k candidates for one query in one segment."""

    def __init__(
        self, segment: _Segment, query_id: int, query: np.ndarray, k: int
    ) -> None:
        self.segment = segment
        self.query = query
        self.radius = segment.first_radius
        self.unverified = segment.ids != query_id
        self.k = min(k, int(self.unverified.sum()))
        self.collisions = np.zeros(len(segment.ids), np.int16)
        self.best = np.empty(0, np.int64)
        self.distances = np.empty(0)
        self.window = None

    def widen(self, window: np.ndarray) -> None:
        """Update collision counts for the wider windows incrementally, or recount if that is cheaper."""
        old_window = window[[0, 0]] if self.window is None else self.window
        n_added = (old_window[0] - window[0] + window[1] - old_window[1]).sum()
        if n_added * _TESTS_PER_ENTRY < self.segment.places.size:
            self.collisions += self.segment.count_added(old_window, window)
        else:
            self.collisions = self.segment.count_within(window)
        self.window = window

    def verify(self, threshold: int) -> None:
        """Compute exact distances for vectors that just reached the threshold, and keep the ``k`` nearest."""
        candidates = np.flatnonzero(self.unverified & (self.collisions >= threshold))
        self.unverified[candidates] = False
        ids = np.concatenate([self.best, self.segment.ids[candidates]])
        distances = np.concatenate(
            [
                self.distances,
                np.linalg.norm(self.segment.vectors[candidates] - self.query, axis=1),
            ]
        )
        nearest = np.lexsort((ids, distances))[: self.k]
        self.best, self.distances = ids[nearest], distances[nearest]

    def grow(self, threshold: int) -> bool:
        """Increase the search radius, or return ``False`` if the search is complete."""
        kth_distance = (
            self.distances.max(initial=0) if len(self.best) == self.k else math.inf
        )
        if kth_distance <= self.radius or not self.unverified.any():
            return False
        # Collision counts grow at most linearly with the radius, so this step does not overshoot.
        kth_collisions = np.partition(self.collisions, -self.k)[-self.k]
        self.radius = min(
            self.radius * max(threshold / max(kth_collisions, 1), _GROWTH_FACTOR),
            kth_distance,
        )
        return True


def _search_tile(
    search: CollisionCountingConfig,
    k: int,
    tile: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Index a segment once and search it for every query in the batch."""
    rows = pa.concat_batches(list(batches))
    is_query = np.asarray(rows["is_query"])
    vectors = rows.filter(~is_query)
    queries = rows.filter(is_query)
    if not (len(vectors) and len(queries)):
        return
    segment = _Segment(
        vectors["vec_id"].to_numpy(),
        as_matrix(vectors["embedding"]),
        search.directions(tile[0]),
    )
    for start in range(0, len(queries), _MAX_ACTIVE_SEARCHES):
        yield _search_segment(
            segment, queries[start : start + _MAX_ACTIVE_SEARCHES], k, search.threshold
        )


def _search_segment(
    segment: _Segment, queries: pa.RecordBatch, k: int, threshold: int
) -> Columns:
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = as_matrix(queries["embedding"])
    centres = query_matrix @ segment.directions.T
    states = [
        _SearchState(segment, *query, k) for query in zip(query_ids, query_matrix)
    ]

    active = list(range(len(states)))
    while active:
        half_widths = _RADIUS_FACTOR * np.array([states[i].radius for i in active])
        for i, window in zip(active, segment.windows(centres[active], half_widths)):
            states[i].widen(window)
            states[i].verify(threshold)
        active = [i for i in active if states[i].grow(threshold)]

    return (
        np.repeat(query_ids, [len(state.best) for state in states]),
        np.concatenate([state.best for state in states]),
        np.concatenate([state.distances for state in states]),
    )
