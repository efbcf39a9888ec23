"""Near-duplicate embedding detection using p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean distance threshold, so
quantised Gaussian projections tend to hash similar vectors to the same bucket. Each hash table's buckets
are split into tiles of bounded size, and exact cosine similarities are computed within each tile. A pair
is counted only in the first table where it collides. Tiles emit only link counts and a spanning forest,
never the full list of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    first,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from plantseries.llm.common.components import (
    find_connected_components,
    group_exact_duplicates,
    find_local_components,
    with_component_ids,
)
from plantseries.llm.common.ragged import Ragged
from plantseries.llm.common.scratch import ScratchSpace, materialise
from plantseries.llm.common.skew import join_groups, replicate_to_tiles
from plantseries.llm.common.tasks import Columns, map_column, map_groups
from plantseries.llm.common.vectors import as_matrix, is_valid_embedding, normalize_rows
from plantseries.llm.common.words import extend_hashes
from plantseries.operators.lookup import lookup

# Quantisation bucket width, as a multiple of the maximum distance between linked vectors.
_WIDTH_PER_RADIUS = 4
# Most pairs collide in one of the first few tables, so earlier tables are checked in small batches.
_TABLES_PER_CHECK = 8
_TILE_KEYS = ("table", "bucket", "low", "high")
_LINK_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


@dataclass(frozen=True)
class StableHash:
    """Hashes a vector to ``tables`` bucket keys, each from ``projections`` Gaussian projections binned by ``width``."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        count: int,
        min_cosine: float,
        miss_probability: float,
        bucket_rows: int,
        seed: int,
    ) -> "StableHash":
        """Choose LSH parameters for ``count`` vectors.

        Uses enough projections that a vector collides with about ``bucket_rows`` unrelated vectors per table,
        and enough tables that the false negative rate at exactly ``min_cosine`` is at most ``miss_probability``.
        """
        radius = math.sqrt(2 - 2 * min_cosine)
        width = _WIDTH_PER_RADIUS * radius
        p_near, p_unrelated = (
            _collision_probability(width / distance)
            for distance in (radius, math.sqrt(2))
        )
        projections = max(
            math.ceil(math.log(bucket_rows / max(count, 1), p_unrelated)), 1
        )
        tables = math.ceil(
            math.log(miss_probability) / math.log1p(-(p_near**projections))
        )
        return cls(width, projections, tables, seed)

    def buckets(self, unit_vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the bucket key of each row of ``unit_vectors`` in each of the given hash tables."""
        directions, offsets = map(
            np.hstack,
            zip(
                *(
                    _generate_projections(self, unit_vectors.shape[1], table)
                    for table in tables
                )
            ),
        )
        quantised = (
            np.floor(unit_vectors @ directions / self.width + offsets)
            .astype(np.int64)
            .view(np.uint64)
        )
        keys = np.full(
            (len(unit_vectors), len(tables)), unit_vectors.shape[1], np.uint64
        )
        for projection in range(self.projections):
            keys = extend_hashes(keys, quantised[:, projection :: self.projections])
        return keys.view(np.int64)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    *,
    miss_probability: float = 1e-4,
    bucket_rows: int = 1024,
    tile_rows: int = 1024,
    wave_tables: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine`` and group them into connected components.

    Similarity is computed in double precision. Returns one row per input row, with ``vec_id``, ``n_links``
    (the number of other rows linked directly), ``component_id`` (the smallest id in the component) and
    ``kept`` (whether ``component_id`` equals ``vec_id``).

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked, nor
    are vectors of different dimensions. A row with a null id is never linked and is kept, with a null
    component. Duplicate rows are linked to each other. Other columns are ignored, and empty input
    produces an empty result.

    Identical vectors are deduplicated before comparison. Exact link counts among ``m`` distinct
    near-duplicates require ``m * m`` dot products per hash table, distributed across many tasks.

    Args:
        miss_probability: False negative rate for pairs exactly at the threshold; much lower for closer pairs.
        bucket_rows: Target bucket size. Trades off the number of hash tables against the comparisons in each.
        tile_rows: Approximate number of vectors on each side of a tile. Does not affect the result.
        wave_tables: Number of hash tables shuffled at a time, which bounds disk usage.
    """
    if not (0 < min_cosine < 1 and 0 < miss_probability < 1):
        raise ValueError("min_cosine and miss_probability must lie between 0 and 1")
    spark = embeddings.sparkSession
    df = embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid_embedding(), col("embedding")).alias("vector"),
    )

    with ScratchSpace(spark) as scratch:
        df = scratch.keep(
            df.withColumn(
                "digest", map_column(spark, col("vector"), _compute_digests, "binary")
            )
        )
        hasher = StableHash.tuned(
            df.count(), min_cosine, miss_probability, bucket_rows, seed
        )
        distinct_df = scratch.keep(
            group_exact_duplicates(df, "vec_id", first("vector").alias("vector"))
        )

        find_links = partial(_find_links_in_tile, hasher, min_cosine)
        tile_dfs = (
            _build_tiles(distinct_df, hasher, tables, tile_rows)
            for tables in _batch_tables(hasher.tables, wave_tables)
        )
        edge_dfs = (
            map_groups(tiles_df, _TILE_KEYS, find_links, _LINK_SCHEMA, order=["node"])
            for tiles_df in tile_dfs
        )
        all_edges_df = reduce(DataFrame.union, map(scratch.keep, edge_dfs))
        roots_df = find_connected_components(
            all_edges_df.select("node", "root"), scratch
        )

        link_counts_df = all_edges_df.groupBy("node").agg(F.sum("links").alias("links"))
        nodes_df = distinct_df.select("digest", "node", "size", "first_id").join(
            link_counts_df, "node", "left"
        )
        nodes_df = nodes_df.withColumn(
            "n_links", zeroifnull("links") + col("size") - 1
        ).where("n_links > 0")
        groups_df = with_component_ids(nodes_df, roots_df, scratch).select(
            "digest", "size", "n_links", "component_id"
        )
        component_id = coalesce("component_id", "vec_id")
        return materialise(
            join_groups(
                df.drop("vector"), scratch.keep(groups_df), "digest", "vec_id"
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _collision_probability(width_per_distance: float) -> float:
    """Return the probability that two vectors collide on a single quantised projection."""
    ratio = width_per_distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


@lru_cache(maxsize=256)
def _generate_projections(
    hasher: StableHash, dimensions: int, table: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([hasher.seed, dimensions, table])
    return rng.standard_normal((dimensions, hasher.projections)), rng.random(
        hasher.projections
    )


def _batch_tables(tables: int, batch_size: int) -> list[range]:
    return [
        range(start, min(start + batch_size, tables))
        for start in range(0, tables, batch_size)
    ]


def _compute_digests(vectors: pa.ListArray) -> pa.Array:
    digests = [
        xxhash.xxh3_128_digest(row) if len(row) else None
        for row in Ragged.of_lists(vectors)
    ]
    return pa.array(digests, pa.binary())


def _compute_bucket_keys(
    hasher: StableHash, tables: range, vectors: pa.ListArray
) -> pa.ListArray:
    lengths = vectors.value_lengths().to_numpy()
    keys = np.empty((len(vectors), len(tables)), np.int64)
    for length in np.unique(lengths):
        keys[lengths == length] = hasher.buckets(
            normalize_rows(as_matrix(vectors.filter(lengths == length))), tables
        )
    return Ragged.of_lengths(keys.ravel(), np.full(len(keys), len(tables))).to_lists()


def _build_tiles(
    distinct_df: DataFrame, hasher: StableHash, tables: range, tile_rows: int
) -> DataFrame:
    """Assign each distinct vector to one tile per hash table, or one tile per part if its bucket is oversized."""
    bucket_cols = ["table", "bucket"]
    keys = map_column(
        distinct_df.sparkSession,
        col("vector"),
        partial(_compute_bucket_keys, hasher, tables),
        "array<bigint>",
    )
    hashed_df = (
        distinct_df.withColumn("keys", keys)
        .select("node", "size", "vector", posexplode("keys").alias(*bucket_cols))
        .withColumn("table", col("table") + tables.start)
    )
    oversized_df = (
        hashed_df.groupBy(*bucket_cols)
        .agg(ceil(F.count("*") / tile_rows).alias("parts"))
        .where("parts > 1")
    )
    parts = coalesce("parts", lit(1))
    return replicate_to_tiles(
        lookup(hashed_df, oversized_df, bucket_cols, "left", spread="node"),
        pmod(xxhash64("node"), parts),
        parts,
    )


def _find_links_in_tile(
    hasher: StableHash,
    min_cosine: float,
    tile: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Find the similar pairs in a tile that did not collide in an earlier hash table.

    Yields each linked node with its local component root and the number of input rows it links to.
    """
    table, _, low, high = tile
    batch = pa.concat_batches(list(batches))
    if len(batch) < 2:
        return
    unit_vectors = normalize_rows(as_matrix(batch["vector"]))
    parts = batch["part"].to_numpy()
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)
    linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if low == high:
        linked = np.triu(linked, 1)
    # Almost all near-duplicate pairs collided in an earlier table, so mask them out before listing the edges.
    for earlier_tables in _batch_tables(table, _TABLES_PER_CHECK):
        left_mask = linked.any(axis=1)
        right_mask = linked.any(axis=0)
        if not left_mask.any():
            return
        left = left[left_mask]
        right = right[right_mask]
        linked = linked[left_mask].compress(right_mask, axis=1)
        for keys in hasher.buckets(
            unit_vectors[np.concatenate([left, right])], earlier_tables
        ).T:
            codes = np.unique(keys, return_inverse=True)[1].astype(
                np.min_scalar_type(len(keys))
            )
            linked &= codes[: len(left), None] != codes[len(left) :]
    src, dst = np.divmod(np.flatnonzero(linked), max(len(right), 1))
    src, dst = left[src], right[dst]
    if len(src):
        nodes = batch["node"].to_numpy()
        sizes = batch["size"].to_numpy()
        degree = np.bincount(src, sizes[dst], len(batch)) + np.bincount(
            dst, sizes[src], len(batch)
        )
        linked = np.flatnonzero(degree)
        yield nodes[linked], nodes[
            find_local_components(len(batch), src, dst)[linked]
        ], degree[linked].astype(np.int64)
