"""Find connected components of points linked by overlapping lists."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
)

from plantseries.functions.numbers import varies
from plantseries.functions.tags import split_tags
from plantseries.operators.bounds import get_tightest_bounds
from plantseries.operators.lookup import lookup
from plantseries.workspace import checkpoint, checkpoint_to_parquet


def label_connected_components(point_lists: DataFrame) -> DataFrame:
    """Label every point in the ``points`` arrays with the ``leader`` of its connected component.

    Each iteration maps every point to the neighbour with the smallest hash and rewrites the lists
    in terms of these leaders. Reseeding the hash each iteration contracts even a long chain by a
    constant factor, so the iteration count is logarithmic, and no component is collected in one task
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    point_lists = checkpoint(
        point_lists.select(monotonically_increasing_id().alias("list_id"), "points")
    )
    leader_mappings = []
    for iteration in count():
        leaders = checkpoint_to_parquet(_select_leaders(point_lists, iteration))
        leader_mappings.append(leaders)
        point_lists = checkpoint(
            point_lists.select("list_id", explode("points").alias("point"))
            .join(leaders, "point")
            .groupBy("list_id")
            .agg(collect_set("leader").alias("points"))
            .where(size("points") > 1)
        )
        if point_lists.isEmpty():
            break

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        final_leaders = labels.toDF("leader", "final")
        labels = leaders.join(final_leaders, "leader", "left").select(
            "point", coalesce("final", "leader").alias("leader")
        )
    return labels


def _select_leaders(point_lists: DataFrame, seed: int) -> DataFrame:
    hashed_tags = transform(
        "points", lambda tag: struct(xxhash64(lit(seed), tag), tag.alias("tag"))
    )
    return (
        point_lists.withColumn("best", array_min(hashed_tags))
        .select("best", explode("points").alias("point"))
        .groupBy("point")
        .agg(F.min("best").tag.alias("leader"))
    )


def find_linked_components(
    sensor_groups: DataFrame, catalog: DataFrame, point_bounds: DataFrame
) -> DataFrame:
    """Return each point's component across groups and features, with its size and whether its bounds differ."""
    point_lists = sensor_groups.select(
        split_tags("points", ",").alias("points")
    ).unionByName(catalog.select(split_tags("members", " ").alias("points")))
    points = checkpoint(
        label_connected_components(point_lists).join(
            get_tightest_bounds(point_bounds), "point", "left"
        )
    )
    components = points.groupBy("leader").agg(
        F.min("point").alias("set_name"),
        F.count("*").alias("n_points"),
        (varies("lo") | varies("hi")).alias("bounds_differ"),
    )
    return lookup(points, components, ["leader"], spread="point").select(
        "point", "set_name", "n_points", "bounds_differ"
    )
