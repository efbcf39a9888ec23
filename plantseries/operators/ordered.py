"""Distributed window functions for series that are too large for a single task.

A window partitioned only by sensor or unit sorts that key's entire history in one task. This module
splits each history into blocks and aggregates each block to one summary row. A window over the
summaries gives each block a seed row holding the state from the other blocks, so the data rows only
need a window within their own block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from plantseries.functions.columns import column
from plantseries.functions.times import HOUR, epoch_seconds
from plantseries.operators.lookup import Dimension, lookup
from plantseries.workspace import checkpoint

BLOCK = "_block"
BLOCK_SECONDS = 6 * HOUR
MAX_BLOCK_ROWS = 1_000_000

_NULL_DATE_BLOCK = -(2**31)


def time_block(time_col: str = "date") -> Column:
    """Return the index of the ``BLOCK_SECONDS`` interval containing a row. Null timestamps sort first."""
    return coalesce(
        floor(epoch_seconds(time_col) / BLOCK_SECONDS), lit(_NULL_DATE_BLOCK)
    )


def assign_time_blocks(df: DataFrame) -> DataFrame:
    """Assign rows to time blocks, unless they already have a ``BLOCK`` column.

    This is sufficient for rows on a regular time grid, where the step bounds the block size.
    """
    return df if BLOCK in df.columns else df.withColumn(BLOCK, time_block())


def assign_bounded_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Assign raw rows to time blocks, splitting blocks larger than ``max_rows`` into slices of about that size.

    ``order_by`` must start with ``date``. Slices are range-partitioned on it with a unique tiebreaker,
    so even rows with the same timestamp and exact duplicates are distributed across slices.
    """
    # Reserve the lower 32 bits of the block ID for the slice index.
    blocks = df.withColumn(BLOCK, shiftleft(time_block(), 32))
    block_sizes = blocks.groupBy(*keys, BLOCK).agg(count("*").alias("_size"))
    oversized = Dimension(block_sizes.where(F.col("_size") > max_rows))
    if oversized.is_empty:
        return blocks

    n_slices = oversized.rows.agg(F.sum("_size")).first()[0] // max_rows + 1
    # The row IDs and sampled range boundaries are non-deterministic, so checkpoint both.
    with_ids = lookup(blocks, oversized, [*keys, BLOCK], "left_semi").withColumn(
        "_copy", monotonically_increasing_id()
    )
    partitioned = checkpoint(with_ids).repartitionByRange(
        n_slices, *keys, *order_by, "_copy"
    )
    slices = checkpoint(
        partitioned.withColumn(BLOCK, F.col(BLOCK) + spark_partition_id()).drop("_copy")
    )
    return lookup(blocks, oversized, [*keys, BLOCK], "left_anti").unionByName(slices)


@dataclass(frozen=True)
class RunningFunction:
    """A window function evaluated per block, with a seed row holding the state from other blocks.

    Attributes:
        value: The input expression.
        over: Applies the function to the input over a window.
        summarise: Builds a block's partial aggregates from the input and the sort key.
        seed: Computes a block's seed value from the partial aggregates and a window over the key's blocks.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], list[Column]]
    seed: Callable[[list[Column], WindowSpec], Column]


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, RunningFunction],
    order_by: Sequence[str] = ("date",),
) -> DataFrame:
    """Add or replace ``columns``, evaluating each per key over rows sorted ascending by ``order_by``.

    An existing ``BLOCK`` column must be non-decreasing in that order. ``df`` is read twice, so
    checkpoint it if it is expensive to compute.
    """
    df = assign_time_blocks(df).withColumns(
        {name: running_fn.value for name, running_fn in columns.items()}
    )
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    summary_window = Window.partitionBy(*keys).orderBy(BLOCK)
    block_window = Window.partitionBy(*keys, BLOCK).orderBy("_real", *order_by)

    summaries, seed_values, results = [], [], {}
    for index, (name, running_fn) in enumerate(columns.items()):
        value = column(name)
        partials = {
            f"_part{index}_{n}": agg
            for n, agg in enumerate(running_fn.summarise(value, sort_key))
        }
        summaries += [agg.alias(alias) for alias, agg in partials.items()]
        seed_values.append(
            running_fn.seed([F.col(alias) for alias in partials], summary_window).alias(
                name
            )
        )
        results[name] = running_fn.over(value, block_window)

    seeds = df.groupBy(*keys, BLOCK).agg(*summaries).select(*keys, BLOCK, *seed_values)
    seeded = df.withColumn("_real", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    return seeded.withColumns(results).where("_real").drop(BLOCK, "_real")


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_row_number() -> RunningFunction:
    """Compute the 1-based row number."""
    return RunningFunction(
        lit(1).cast("long"),
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summarise=lambda value, sort_key: [F.sum(value)],
        seed=lambda partials, window: F.sum(partials[0]).over(
            preceding_rows_frame(window)
        ),
    )


def running_lag(col: Column | str) -> RunningFunction:
    """Get the previous row's value, even if it is null."""
    return RunningFunction(
        column(col),
        over=lambda value, window: lag(value).over(window),
        summarise=lambda value, sort_key: [max_by(value, sort_key)],
        seed=lambda partials, window: lag(partials[0]).over(window),
    )


def preceding_max(col: Column | str) -> RunningFunction:
    """Compute the maximum over all preceding rows."""
    return RunningFunction(
        column(col),
        over=lambda value, window: F.max(value).over(preceding_rows_frame(window)),
        summarise=lambda value, sort_key: [F.max(value)],
        seed=lambda partials, window: F.max(partials[0]).over(
            preceding_rows_frame(window)
        ),
    )


def last_non_null(col: Column | str, *, before: bool = False) -> RunningFunction:
    """Forward-fill with the last non-null value up to the current row and its ties, or strictly ``before`` it."""
    return RunningFunction(
        column(col),
        over=lambda value, window: F.last(value, True).over(
            preceding_rows_frame(window) if before else window
        ),
        summarise=lambda value, sort_key: [
            max_by(value, when(value.isNotNull(), sort_key))
        ],
        seed=lambda partials, window: F.last(partials[0], True).over(
            preceding_rows_frame(window)
        ),
    )


def filled(col: Column | str) -> RunningFunction:
    """Forward-fill nulls, then backward-fill leading nulls with the series' first non-null value."""

    def summarise(value: Column, sort_key: Column) -> list[Column]:
        non_null_sort_key = when(value.isNotNull(), sort_key)
        return [max_by(value, non_null_sort_key), min_by(value, non_null_sort_key)]

    def compute_seed(partials: list[Column], window: WindowSpec) -> Column:
        last, first = partials
        return coalesce(
            F.last(last, True).over(preceding_rows_frame(window)),
            F.first(first, True).over(full_partition_frame(window)),
        )

    return replace(last_non_null(col), summarise=summarise, seed=compute_seed)


def as_of_join(
    df: DataFrame, samples: DataFrame, join_keys: Sequence[str], *, on_grid: bool = True
) -> DataFrame:
    """Add the latest non-null value of each ``samples`` column at or before each row's date.

    ``samples`` must have at most one row per join key and date. Pass ``on_grid=False`` for raw rows,
    which can produce oversized blocks.
    """
    fill_columns = {
        name: last_non_null(name)
        for name in samples.columns
        if name not in (*join_keys, "date")
    }
    combined = df.withColumn("_wanted", lit(True)).unionByName(
        samples, allowMissingColumns=True
    )
    if not on_grid:
        combined = assign_bounded_blocks(combined, join_keys, ["date", "_wanted"])
    return (
        with_running_columns(combined, join_keys, fill_columns)
        .where("_wanted")
        .drop("_wanted")
    )
