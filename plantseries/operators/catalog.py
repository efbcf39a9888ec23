"""Explode manually maintained point lists into one row per point."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, posexplode, size

from plantseries.functions.tags import split_tags


def explode_point_list(
    df: DataFrame, list_col: str, separator: str, *, distinct: bool = False
) -> DataFrame:
    """Explode a delimited tag column, replacing it with ``point``, a 1-based ``list_pos`` and ``list_size``."""
    tags = (
        array_distinct(split_tags(list_col, separator))
        if distinct
        else split_tags(list_col, separator)
    )
    return (
        df.withColumns({list_col: tags, "list_size": size(tags)})
        .select("*", posexplode(list_col).alias("list_pos", "point"))
        .withColumn("list_pos", col("list_pos") + 1)
        .drop(list_col)
    )


def explode_member_points(catalog: DataFrame) -> DataFrame:
    """Return one row per feature member with its ``member_pos``, preserving duplicates."""
    members = explode_point_list(catalog, "members", " ")
    return members.select(
        "feature_id", "unit_id", "feature", col("list_pos").alias("member_pos"), "point"
    )


def get_distinct_members(catalog: DataFrame, min_members: int = 1) -> DataFrame:
    """Return the deduplicated members of each feature with at least ``min_members`` distinct members."""
    members = explode_point_list(catalog, "members", " ", distinct=True)
    return members.where(col("list_size") >= min_members).select(
        "feature_id", "unit_id", "feature", "point"
    )


def get_unit_points(catalog: DataFrame) -> DataFrame:
    """Return distinct unit and point pairs. A point can belong to several units."""
    return explode_member_points(catalog).select("unit_id", "point").distinct()
