"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Buckets are never expanded into all pairs of rows:

1. Documents with identical shingle sets are collapsed into one exact-duplicate group, or node.
2. Each node is compared with the leader (smallest node) of each of its buckets. This takes linear work
   and is enough to connect a cluster of mutual near duplicates of any size.
3. Buckets that still span multiple components are resolved in tiles of bounded size. Each task checks
   all candidate pairs from different components and emits only a spanning forest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from plantseries.llm.common.components import (
    find_connected_components,
    group_exact_duplicates,
    with_component_ids,
)
from plantseries.llm.common.ragged import Ragged
from plantseries.llm.common.scratch import ScratchSpace, materialise
from plantseries.llm.common.skew import join_groups, replicate_to_tiles
from plantseries.llm.common.tasks import Columns, map_batches, map_groups
from plantseries.llm.minhash import SIGNATURE_TYPE, MinHash

TILE_SHINGLES = 1 << 19

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_SKETCH_SCHEMA = "doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, digest BINARY, signature BINARY"
_CANDIDATE_SCHEMA = "node BIGINT, copies BIGINT, signature BINARY, n_shingles BIGINT, shingles ARRAY<BIGINT>"
# Per-document overhead added to the shingle count when sizing tiles. Bounds the rows per tile for short texts.
_ROW_WEIGHT = 512
# A bucket's leader gets one replica for this many members.
_MEMBERS_PER_REPLICA = 256


def find_near_duplicate_documents(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Find connected components of documents whose shingle Jaccard similarity meets ``minhash.threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``
    (whether the row has that id) for every row. Each edge is verified on the full texts' complete shingle sets.

    Texts that are null or have no words never match. Rows with a null id never match either, and are
    kept with a null component. Rows that share an id are compared individually, so duplicate rows get the
    same result. Other columns are ignored, and empty input produces an empty result.

    Args:
        tile_shingles: Approximate number of shingles on each side of a tile. Does not affect the result.
    """
    return _cluster_documents(documents, minhash, tile_shingles).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_documents` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to one arbitrary row.
    """
    duplicates = _cluster_documents(documents, minhash, tile_shingles).where(
        ~col("kept")
    )
    rows = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return (
        rows.join(duplicates, _DOCUMENT_KEYS, "left_anti")
        .dropDuplicates(_DOCUMENT_KEYS)
        .select("row.*")
    )


def _cluster_documents(
    documents: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    texts = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        sketches = scratch.keep(
            map_batches(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
        )
        agg_exprs = min_by("text_hash", "doc_id").alias("text_hash"), first(
            "signature"
        ).alias("signature")
        exact_groups = scratch.keep(
            group_exact_duplicates(sketches, "doc_id", *agg_exprs)
        )

        bucket_members = _find_bucket_members(exact_groups, minhash, scratch)
        candidates = scratch.keep(
            _with_shingles(bucket_members, exact_groups, texts, minhash)
        )
        roots = find_connected_components(
            _verify_leader_links(bucket_members, candidates, minhash), scratch
        )
        tiles = _build_unresolved_tiles(
            bucket_members, roots, candidates, tile_shingles, scratch
        )
        tile_edges = map_groups(
            tiles,
            ["host", "low", "high"],
            partial(_find_links_in_tile, minhash),
            "node BIGINT, root BIGINT",
        )
        roots = find_connected_components(roots.unionByName(tile_edges), scratch)

        labelled = with_component_ids(
            exact_groups.select("digest", "node", "size", "first_id"), roots, scratch
        )
        duplicate_groups = labelled.where(
            "size > 1 OR component_id != first_id"
        ).select("digest", "size", "component_id")
        rows = join_groups(
            sketches.drop("signature"),
            scratch.keep(duplicate_groups),
            "digest",
            "doc_id",
        )
        component_id = coalesce("component_id", "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        return materialise(
            rows.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
                "text_hash",
            )
        )


def _compute_sketches(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    shingle_sets = minhash.shingle_sets(batch["text"])
    digests = [None] * len(shingle_sets)
    signatures = [None] * len(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for row in np.flatnonzero((sizes > 0) & np.asarray(batch["doc_id"].is_valid())):
        digests[row], signatures[row] = xxhash.xxh3_128_digest(
            shingle_sets[row]
        ), minhash.signature(shingle_sets[row])
    return batch["doc_id"], batch["text_hash"], sizes, digests, signatures


def _find_bucket_members(
    exact_groups: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per non-leader ``node`` in each LSH ``bucket``, with the bucket's smallest node as ``leader``.

    ``copies`` is the leader's replication factor: the number of tasks its comparisons are spread across.
    """
    band_bytes = minhash.band_rows * SIGNATURE_TYPE.itemsize
    bands = exact_groups.select(
        "node",
        "signature",
        explode(sequence(lit(0), lit(minhash.bands - 1))).alias("band"),
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("leader")
    )
    members_with_leader = join_groups(
        members, scratch.keep(buckets.where("size > 1")), "bucket", "node"
    )
    n_replicas = ceil(col("size") / _MEMBERS_PER_REPLICA)
    return scratch.keep(
        members_with_leader.where("node != leader").select(
            "bucket", "node", "leader", n_replicas.alias("copies")
        )
    )


def _with_shingles(
    bucket_members: DataFrame,
    exact_groups: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the signature and full shingle set of each node that shares a bucket. No other sets are persisted."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = minhash.shingle_sets(batch["text"])
        return (
            batch["node"],
            batch["copies"],
            batch["signature"],
            [len(shingles) for shingles in shingle_sets],
            shingle_sets,
        )

    replica_counts = bucket_members.selectExpr(
        "stack(2, node, 0L, leader, copies) AS (node, copies)"
    )
    nodes = replica_counts.groupBy("node").agg(F.max("copies").alias("copies"))
    candidates = exact_groups.select(
        "node", "signature", col("first_id").alias("doc_id"), "text_hash"
    ).join(nodes, "node")
    candidate_texts = texts.join(candidates, _DOCUMENT_KEYS).dropDuplicates(
        _DOCUMENT_KEYS
    )
    return map_batches(candidate_texts, shingle_batch, _CANDIDATE_SCHEMA)


def _verify_leader_links(
    bucket_members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between nodes and their bucket leaders. Shingle sets are joined only after pruning."""

    def join_pair_values(pairs: DataFrame, col_name: str) -> DataFrame:
        salt = explode(sequence(lit(0), col("copies") - 1))
        salted_leaders = (
            candidates.where("copies > 0")
            .select("node", col_name, salt)
            .toDF("leader", "theirs", "copy")
        )
        return pairs.join(salted_leaders, ["leader", "copy"]).join(
            candidates.select("node", col(col_name).alias("ours")), "node"
        )

    def prune_batch(batch: pa.RecordBatch) -> Columns:
        active_indices = minhash.survivors(
            minhash.unpack(batch["ours"]), minhash.unpack(batch["theirs"])
        )
        return batch.select(["node", "leader", "copy"]).take(active_indices).columns

    pairs = bucket_members.groupBy("node", "leader").agg(
        pmod(xxhash64("node"), F.max("copies")).alias("copy")
    )
    remaining_pairs = map_batches(
        join_pair_values(pairs, "signature"),
        prune_batch,
        "node BIGINT, leader BIGINT, copy BIGINT",
    )
    intersection_size = size(array_intersect("ours", "theirs")).cast("long")
    verified_pairs = join_pair_values(remaining_pairs, "shingles").where(
        minhash.is_similar(intersection_size, size("ours") + size("theirs"))
    )
    return verified_pairs.select("node", "leader")


def _build_unresolved_tiles(
    bucket_members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    tile_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build tiles covering every pair of non-leader nodes that share a bucket and are not yet connected.

    A bucket's ``host`` is its largest component. Buckets with the same host are merged so that a group
    of similar texts is shuffled once rather than once per band. Nodes within the host component need no
    comparison with each other, so the work scales with the number of nodes outside it.
    """
    members_with_root = scratch.keep(
        bucket_members.join(roots, "node", "left").select(
            "bucket", "node", coalesce("root", "node").alias("root")
        )
    )
    largest_component = max_by("root", struct("count", -col("root")))
    buckets = (
        members_with_root.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            when(count("*") > 1, largest_component).alias("host"),
        )
    )
    unresolved = join_groups(
        members_with_root, scratch.keep(buckets.where("size > 1")), "bucket", "node"
    ).where("host IS NOT NULL")
    members = scratch.keep(
        unresolved.select("host", "node", "root").distinct().join(candidates, "node")
    )

    is_outside_host = col("root") != col("host")
    weight = col("n_shingles") + _ROW_WEIGHT
    host_stats = members.groupBy("host").agg(
        count("*").alias("size"),
        *(
            least(
                ceil(F.sum(when(condition, weight)) / tile_shingles),
                count_if(condition),
            ).alias(col_name)
            for col_name, condition in (
                ("outer_parts", is_outside_host),
                ("inner_parts", ~is_outside_host),
            )
        ),
    )
    n_outer = col("outer_parts")
    n_inner = col("inner_parts")
    node_hash = xxhash64("node")
    return replicate_to_tiles(
        join_groups(members, scratch.keep(host_stats), "host", "node"),
        part=when(is_outside_host, pmod(node_hash, n_outer)).otherwise(
            n_outer + pmod(node_hash, n_inner)
        ),
        partners=when(is_outside_host, n_outer + n_inner).otherwise(n_outer),
    )


def _find_links_in_tile(
    minhash: MinHash, tile: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a spanning forest over the component roots in a tile, with one edge per merge of two components."""
    _, low, high = tile
    rows = pa.concat_batches(list(batches))
    parts = rows["part"].to_numpy()
    roots = rows["root"].to_numpy().copy()
    signatures = minhash.unpack(rows["signature"])
    band_hashes = minhash.band_hashes(signatures)
    shingles = Ragged.of_lists(rows["shingles"])
    unique_shingles, shingle_ids = np.unique(shingles.values, return_inverse=True)
    shingle_sets = Ragged(shingle_ids, shingles.offsets)
    in_current_set = np.zeros(len(unique_shingles), bool)

    edges = []
    high_rows = np.flatnonzero(parts == high)
    for row in np.flatnonzero(parts == low):
        candidates = high_rows[row + 1 :] if low == high else high_rows
        candidates = candidates[roots[candidates] != roots[row]]
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[row]).any(axis=1)
        ]
        candidates = candidates[
            minhash.survivors(signatures[candidates], signatures[row])
        ]
        if not len(candidates):
            continue
        candidate_sets = shingle_sets.take(candidates)
        in_current_set[shingle_sets[row]] = True
        intersection_sizes = np.add.reduceat(
            in_current_set[candidate_sets.values],
            candidate_sets.offsets[:-1],
            dtype=np.int64,
        )
        in_current_set[shingle_sets[row]] = False
        matched_roots = np.unique(
            roots[
                candidates[
                    minhash.is_similar(
                        intersection_sizes,
                        candidate_sets.lengths + len(shingle_sets[row]),
                    )
                ]
            ]
        )
        edges += [(roots[row], root) for root in matched_roots]
        roots[np.isin(roots, matched_roots)] = roots[row]
    if edges:
        yield np.array(edges).T
