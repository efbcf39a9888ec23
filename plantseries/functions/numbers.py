"""Numeric helpers for data in which NaN and infinity represent missing values, like null."""

import math
import operator
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    rint,
    shiftright,
    try_divide,
    when,
)

from plantseries.functions.columns import column

EXPORT_DECIMALS = 4
# Median absolute difference between two samples of Gaussian noise, in standard deviations.
MEDIAN_ABS_DIFF_PER_SIGMA = 0.954


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = column(value)
    return when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace NaN and infinity with null in the given columns."""
    return df.withColumns({name: finite_or_null(name) for name in col_names})


def total(cols: Iterable[Column | str]) -> Column:
    """Sum the columns from left to right, returning null if any of them is null."""
    return reduce(operator.add, map(column, cols))


def varies(value: Column | str) -> Column:
    """Return an aggregate expression that checks whether a group has more than one distinct non-null value."""
    value = column(value)
    return coalesce(F.min(value) < F.max(value), lit(False))


def round_half_even(value: Column | str, decimals: int = EXPORT_DECIMALS) -> Column:
    """Round half to even, matching NumPy and pandas.

    ``round`` and ``bround`` use a double's decimal string representation and resolve near-ties differently.
    """
    scale = 10.0**decimals
    return rint(column(value) * scale) / scale


def round_double_columns(df: DataFrame, decimals: int = EXPORT_DECIMALS) -> DataFrame:
    """Round every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: round_half_even(name, decimals) for name in double_cols}
    )


def array_mean(values: Column) -> Column:
    """Return the mean of an array that contains no nulls, or null if it is empty."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, value: acc + value), F.size(values)
    )


def sorted_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its size is even."""
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def sorted_trimmed_mean(sorted_values: Column) -> Column:
    """Return the mean of a sorted array excluding its first and last values, or null with fewer than three values.

    The extremes are sliced off rather than subtracted from the sum, so a large outlier causes no precision loss.
    """
    size = F.size(sorted_values)
    return when(size >= 3, array_mean(F.slice(sorted_values, 2, size - 2)))


def sorted_consensus(sorted_values: Column) -> Column:
    """Return the consensus of redundant sensors: the mean of one or two values, otherwise the trimmed mean.

    For three sensors this equals the median.
    """
    return coalesce(sorted_trimmed_mean(sorted_values), array_mean(sorted_values))


def make_forward_fill_consensus(
    max_values: int,
) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Build a NumPy version of :func:`sorted_consensus` for use in tasks, forward-filling each sensor's values.

    The function is nested so that it is pickled by value and executors do not need this package. It
    processes chunks of about ``max_values`` values at a time.
    """

    def compute_consensus(
        sensors: np.ndarray, time_steps: np.ndarray, values: np.ndarray, n_steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of non-NaN values and their consensus at each time step, starting from 0.

        Each value is forward-filled for its sensor from its time step. ``time_steps`` must be non-decreasing.
        """
        sensor_ids, sensors = np.unique(sensors, return_inverse=True)
        # A sensor with no value yet has index -1, which selects the trailing NaN sentinel.
        values = np.append(values, np.nan)
        latest_idx = np.full((1, len(sensor_ids)), -1)
        n_valid = np.zeros(n_steps, np.int64)
        consensus = np.full(n_steps, np.nan)
        rank = np.arange(len(sensor_ids))
        chunk_size = max(1, max_values // len(sensor_ids))
        for start in range(0, n_steps, chunk_size):
            end = min(start + chunk_size, n_steps)
            update_idx = np.arange(*np.searchsorted(time_steps, [start, end]))
            latest_idx = np.tile(latest_idx[-1], (end - start, 1))
            np.maximum.at(
                latest_idx,
                (time_steps[update_idx] - start, sensors[update_idx]),
                update_idx,
            )
            latest_idx = np.maximum.accumulate(latest_idx)
            sorted_values = np.sort(values[latest_idx])
            counts = (~np.isnan(sorted_values)).sum(axis=1, keepdims=True)
            keep_mask = (rank >= (counts > 2)) & (rank < counts - (counts > 2))
            n_valid[start:end], totals = (
                counts[:, 0],
                np.where(keep_mask, sorted_values, 0).cumsum(axis=1)[:, -1],
            )
            np.divide(
                totals,
                keep_mask.sum(axis=1),
                out=consensus[start:end],
                where=counts[:, 0] > 0,
            )
        return n_valid, consensus

    return compute_consensus
