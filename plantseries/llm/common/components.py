"""Assign connected component ids to rows, given edges between groups of exact duplicates."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    struct,
    when,
)

from plantseries.llm.common.scratch import ScratchSpace
from plantseries.llm.common.skew import join_groups
from plantseries.llm.common.tasks import Columns, map_partitions

# Approximate number of edges that a task reduces to a spanning forest at a time.
FOREST_LINKS = 1 << 20


def group_exact_duplicates(
    df: DataFrame, id_column: str, *extra_aggs: Column
) -> DataFrame:
    """Group rows by ``digest``, returning each group's ``size``, ``first_id`` and a generated ``node`` id.

    Rows with a null digest are dropped. Node ids are nondeterministic, so materialise the result before using it.
    """
    return (
        df.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("size"), F.min(id_column).alias("first_id"), *extra_aggs
        )
        .withColumn("node", monotonically_increasing_id())
    )


def with_component_ids(
    groups_df: DataFrame, roots_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` per root, to the output of :func:`group_exact_duplicates`."""
    rooted_df = scratch.keep(
        groups_df.join(roots_df, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components_df = rooted_df.groupBy("root").agg(
        F.count("*").alias("size"), F.min("first_id").alias("component_id")
    )
    labelled_df = join_groups(
        rooted_df.withColumnRenamed("size", "_copies"),
        scratch.keep(components_df.where("size > 1")),
        "root",
        "node",
    )
    return labelled_df.withColumn("size", col("_copies")).select(
        *groups_df.columns, coalesce("component_id", "first_id").alias("component_id")
    )


def find_connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Bounded chunks of edges are first reduced to spanning forests. The algorithm then iterates until every
    component is a star. In each iteration, a node takes its smallest neighbour as parent, its parent edge is
    shortcut to the grandparent, and every other edge is moved to the parents of its endpoints. The edge count
    never grows, and path lengths halve (Liu and Tarjan, "Simple concurrent labeling algorithms", 2019).
    """
    edges_df = scratch.keep(_canonicalize_edges(edges_df))
    coalesced_df = edges_df.coalesce(max(math.ceil(edges_df.count() / FOREST_LINKS), 1))
    edges_df = scratch.keep(
        map_partitions(
            coalesced_df, _build_spanning_forests, "node BIGINT, root BIGINT"
        )
    )
    while True:
        as_child = struct("node", "root")
        as_parent = struct(col("root").alias("node"), "root")
        nodes_df = scratch.keep(
            edges_df.select(inline(array(as_child, as_parent)))
            .groupBy("node")
            .agg(F.min("root").alias("parent"), F.count("*").alias("size"))
        )
        if nodes_df.where("parent < node AND size > 1").isEmpty():
            return edges_df
        src_parents_df = join_groups(edges_df, nodes_df, "node", "root").drop("size")
        endpoint_parents_df = join_groups(
            src_parents_df, nodes_df.toDF("root", "next", "size"), "root", "node"
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges_df = scratch.keep(
            _canonicalize_edges(endpoint_parents_df.select(new_src, "next"))
        )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.toDF("one", "other").where("one != other")
    return pairs_df.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    ).distinct()


def _build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for first_batch in batches:
        buffer, n_edges = [], 0
        for batch in chain([first_batch], batches):
            buffer.append(batch)
            if (n_edges := n_edges + len(batch)) >= FOREST_LINKS:
                break
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in pa.concat_batches(buffer).columns],
            return_inverse=True,
        )
        roots = nodes[find_local_components(len(nodes), *endpoints.reshape(2, -1))]
        yield nodes[nodes != roots], roots[nodes != roots]


def find_local_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``count`` nodes via the undirected edges ``src[i] - dst[i]``."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
