"""Jobs that load and validate the manually maintained metadata: catalog, bounds, rules and groups."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plantseries.errors import raise_if_not_empty
from plantseries.functions.numbers import finite_or_null
from plantseries.operators.bounds import compare_group_bounds
from plantseries.operators.catalog import explode_point_list, explode_member_points
from plantseries.operators.lab import with_lab_readings
from plantseries.operators.linkage import find_linked_components
from plantseries.operators.metadata import (
    find_metadata_issues,
    find_bounds_tag_typos,
    find_unusable_members,
)
from plantseries.settings import DEFAULTS, Settings
from plantseries.sources.lists import read_list, write_list
from plantseries.sources.outputs import write_report
from plantseries.sources.tables import read_table, read_tables
from plantseries.workspace import scratch_folder


def list_member_points(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List every sensor the catalog references. The ``member_points`` report is a template for a bounds file."""
    members = explode_member_points(read_table(spark, data_dir, "feature_catalog"))
    sorted_members = members.orderBy("feature_id", "member_pos")
    write_report(
        sorted_members.select(col("point").alias("name")), output_dir, "member_points"
    )
    return members


def load_metadata_files(
    spark: SparkSession, data_dir: str, *, lists_dir: str | None = None
) -> DataFrame:
    """Read the catalog, bounds, rules and groups from their text files and union the points they reference.

    ``lists_dir`` contains a file or directory named after each list. If it is omitted, the files are
    first restored from the archived tables.
    """
    table_names = ("feature_catalog", "point_bounds", "range_rules", "sensor_groups")
    if lists_dir is None:
        lists_dir = scratch_folder(spark, "lists")
        for name in table_names:
            write_list(read_table(spark, data_dir, name), f"{lists_dir}/{name}", name)
    catalog, bounds, rules, groups = (
        read_list(spark, f"{lists_dir}/{name}", name).withColumn("origin", lit(name))
        for name in table_names
    )
    entries = [
        explode_point_list(catalog, "members", " ").withColumnRenamed(
            "feature_id", "entry_id"
        ),
        bounds.withColumn("list_pos", lit(1)),
        explode_point_list(rules, "points", ",")
        .withColumnRenamed("rule_id", "entry_id")
        .drop("flag"),
        explode_point_list(groups, "points", ",")
        .withColumnRenamed("group_id", "entry_id")
        .drop("flag"),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), entries
    ).select(
        "origin",
        "entry_id",
        "list_pos",
        "point",
        finite_or_null("lo").alias("lo"),
        finite_or_null("hi").alias("hi"),
    )


def check_group_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether bounds differ within each group of redundant sensors."""
    return compare_group_bounds(
        *read_tables(spark, data_dir, "sensor_groups", "point_bounds")
    )


def validate_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog, bounds and rules against each other and against the stored readings."""
    return find_metadata_issues(
        *read_tables(
            spark,
            data_dir,
            "feature_catalog",
            "point_bounds",
            "range_rules",
            "readings",
        )
    )


def near_miss_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mistyped tags in the bounds list that leave a catalog member without bounds."""
    return find_bounds_tag_typos(
        *read_tables(spark, data_dir, "feature_catalog", "point_bounds")
    )


def missing_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Before a long run, list the members without a usable series. ``strict`` mode fails if there are any."""
    readings, lab_results, catalog = read_tables(
        spark, data_dir, "readings", "lab_results", "feature_catalog"
    )
    unusable_members = find_unusable_members(
        catalog, with_lab_readings(readings, lab_results, catalog, settings), settings
    )
    if strict:
        raise_if_not_empty(unusable_members, "Found members without a usable series")
    return unusable_members


def linked_sensor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of points linked by groups or features. Points in a component must share bounds."""
    return find_linked_components(
        *read_tables(
            spark, data_dir, "sensor_groups", "feature_catalog", "point_bounds"
        )
    )
