"""Joins and ranking for skewed data, where a single key may account for a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from plantseries.llm.common.scratch import materialise
from plantseries.operators.lookup import lookup

# Maximum number of groups to broadcast in a single join.
HOT_GROUPS = 1 << 15


def join_groups(
    df: DataFrame, groups_df: DataFrame, key: str, spread: str
) -> DataFrame:
    """Left-join ``groups_df``: broadcast up to ``HOT_GROUPS`` groups, otherwise use :func:`skew_join_groups`."""
    if groups_df.count() <= HOT_GROUPS:
        return df.join(broadcast(groups_df), key, "left")
    return skew_join_groups(df, groups_df, key, spread)


def skew_join_groups(
    df: DataFrame, groups_df: DataFrame, key: str, spread: str
) -> DataFrame:
    """Left-join group attributes onto ``df`` without shuffling all rows of a hot key to one task.

    ``groups_df`` must be a materialised table of fixed-width columns with one row per ``key`` and that
    key's row count in ``size``. At most ``HOT_GROUPS`` groups can each hold more than ``1 / HOT_GROUPS``
    of all rows, so their attributes are broadcast. The remaining groups use a sort-merge join, in
    which hot and null keys are salted with the ``spread`` column.
    """
    total_rows = groups_df.agg(F.sum("size")).first()[0] or 0
    value_cols = [name for name in groups_df.columns if name != key]
    hot_df = groups_df.where(col("size") > total_rows / HOT_GROUPS).select(
        key, struct(*value_cols).alias("_hot")
    )
    cold_df = groups_df.select(
        col(key).alias("_route"), struct(*value_cols).alias("_cold")
    )
    is_cold = col("_hot").isNull() & col(key).isNotNull()
    salted_key = (
        xxhash64(key, spread).cast("string").cast(groups_df.schema[key].dataType)
    )
    attributes = when(is_cold, col("_cold")).otherwise(col("_hot"))
    return (
        df.join(broadcast(hot_df), key, "left")
        .withColumn("_route", when(is_cold, col(key)).otherwise(salted_key))
        .join(cold_df.hint("merge"), "_route", "left")
        .select(*df.columns, *(attributes[name].alias(name) for name in value_cols))
    )


def with_rank(
    df: DataFrame, key: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each ``key``, sorted by ``order``, for groups of any size.

    Rows are range-partitioned and sorted, so only a key's per-partition counts are shuffled to a
    single task. ``df`` is scanned twice.
    """
    sorted_df = materialise(
        df.repartitionByRange(key, *order)
        .sortWithinPartitions(key, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    counts_df = sorted_df.groupBy(key, "_range").agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(key).orderBy("_range")
    ) - col("rows")
    offsets_df = counts_df.select(
        key, "_range", (preceding_rows - col("first")).alias("_shift")
    )
    joined_df = lookup(sorted_df, offsets_df, [key, "_range"], spread="_serial")
    return joined_df.withColumn(output_col, col("_serial") + col("_shift")).drop(
        "_range", "_serial", "_shift"
    )


def replicate_to_tiles(df: DataFrame, part: Column, partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``part`` of a group with parts 0 to ``partners - 1``.

    Adds a ``part`` column, plus ``low`` and ``high`` for the tile's two part indices.
    """
    tiles_df = df.withColumn("part", part).withColumn(
        "_other", explode(sequence(lit(0), partners - 1))
    )
    return tiles_df.withColumns(
        {"low": least("part", "_other"), "high": greatest("part", "_other")}
    ).drop("_other")
