"""Validate manually maintained metadata tables against each other and the stored readings."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from plantseries.functions.numbers import finite_or_null
from plantseries.operators.bounds import count_bounds_rows
from plantseries.operators.catalog import (
    get_distinct_members,
    explode_point_list,
    explode_member_points,
)
from plantseries.operators.resample import is_valid_reading
from plantseries.settings import DEFAULTS, Settings


def find_unusable_members(
    catalog: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find members with no readings (``absent``) or no valid readings in the time range (``empty``).

    ``feature_lost`` is true when the feature has no usable member to fall back on.
    """
    point_status = readings.groupBy("point").agg(
        (count_if(is_valid_reading(settings)) > 0).alias("usable")
    )
    is_usable = col("usable").eqNullSafe(True)
    reason = when(col("usable").isNull(), "absent").otherwise("empty")
    return (
        get_distinct_members(catalog)
        .join(point_status, "point", "left")
        .withColumn(
            "feature_lost", ~bool_or(is_usable).over(Window.partitionBy("feature_id"))
        )
        .where(~is_usable)
        .select(
            "feature_id",
            "unit_id",
            "feature",
            "point",
            reason.alias("reason"),
            "feature_lost",
        )
    )


def find_metadata_issues(
    catalog: DataFrame,
    point_bounds: DataFrame,
    range_rules: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Return one row per point and metadata ``issue``."""
    point_stats = [
        explode_member_points(catalog)
        .groupBy("point")
        .agg(count("*").alias("n_listings")),
        count_bounds_rows(point_bounds),
        explode_point_list(range_rules, "points", ",", distinct=True)
        .groupBy("point")
        .agg(
            count("*").alias("n_rules"),
            bool_or(finite_or_null("lo") > finite_or_null("hi")).alias("inverted"),
        ),
        readings.groupBy("point").agg(count("*").alias("n_readings")),
    ]
    n_listings, n_bounds, n_variants, n_rules, n_readings = (
        coalesce(F.sum(name), lit(0))
        for name in ("n_listings", "n_rows", "n_variants", "n_rules", "n_readings")
    )
    issue_conditions = {
        "no_bounds": (n_listings > 0) & (n_bounds == 0),
        "repeated_bounds": (n_bounds > 1) & (n_variants == 1),
        "conflicting_bounds": n_variants > 1,
        "inverted_range": bool_or("inverted"),
        "shared_member": n_listings > 1,
        "several_rules": n_rules > 1,
        "bounds_without_readings": (n_bounds > 0) & (n_readings == 0),
        "rule_without_readings": (n_rules > 0) & (n_readings == 0),
        "uncatalogued": (n_readings > 0) & (n_listings == 0),
    }
    issues = array_compact(
        array(*(when(condition, name) for name, condition in issue_conditions.items()))
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), point_stats)
        .groupBy("point")
        .agg(issues.alias("issues"))
        .select("point", explode("issues").alias("issue"))
    )


def find_bounds_tag_typos(catalog: DataFrame, point_bounds: DataFrame) -> DataFrame:
    """Match members without bounds to uncatalogued bounds tags at a Levenshtein distance of 1.

    Tags that are one edit apart share the prefix before the edit and the suffix after it. Using
    these as the join key finds the matching pairs without a cross join.
    """
    members = explode_member_points(catalog).select("point").distinct()
    bounds_tags = point_bounds.select("point").distinct()
    unmatched_members = members.join(bounds_tags, "point", "left_anti")
    unmatched_bounds = bounds_tags.join(members, "point", "left_anti").toDF(
        "bounds_point"
    )
    return (
        unmatched_members.withColumn(
            "around", explode(_prefix_suffix_hashes(col("point")))
        )
        .join(
            unmatched_bounds.withColumn(
                "around", explode(_prefix_suffix_hashes(col("bounds_point")))
            ),
            "around",
        )
        .where(levenshtein("point", "bounds_point", 1) == 1)
        .select("point", "bounds_point")
        .distinct()
    )


def _prefix_suffix_hashes(tag: Column) -> Column:
    """Hash the prefix and suffix around each character and each insertion position in a tag."""

    def hash_splits(skip_chars: int) -> Column:
        positions = sequence(lit(0), length(tag))
        return transform(
            positions,
            lambda pos: xxhash64(left(tag, pos), substr(tag, pos + skip_chars + 1)),
        )

    return array_union(hash_splits(0), hash_splits(1))
