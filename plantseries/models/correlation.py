"""Pairwise Pearson correlations between frame columns, per unit."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, sqrt, try_divide, when

from plantseries.functions.columns import column
from plantseries.schemas import double_columns_ddl

_MOMENTS = (
    "mean_x",
    "mean_y",
    "sum_xx",
    "sum_yy",
    "sum_xy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)


def correlate_columns(frames: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column pair per unit, using rows where both values are present.

    Each batch is reduced to co-moments with a few matrix products, which is far cheaper than
    one aggregate per column pair. Only these moments are shuffled and merged.
    """
    columns = sorted(columns)
    group_keys = ["unit_id", "x", "y"]
    n_rows = col("n_rows")
    pair_window = Window.partitionBy(group_keys)
    mean_deltas = {
        f"d{axis}": col(f"mean_{axis}")
        - try_divide(
            F.sum(n_rows * col(f"mean_{axis}")).over(pair_window),
            F.sum(n_rows).over(pair_window),
        )
        for axis in "xy"
    }
    xx, yy, xy = (
        F.sum(col(f"sum_{a}{b}") + n_rows * col(f"d{a}") * col(f"d{b}"))
        for a, b in ("xx", "yy", "xy")
    )
    both_vary = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    return (
        _compute_batch_moments(frames.select("unit_id", *map(column, columns)))
        .withColumns(mean_deltas)
        .groupBy(group_keys)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            when(both_vary, try_divide(xy, sqrt(xx) * sqrt(yy))).alias("correlation"),
        )
        .select(
            "unit_id",
            get(lit(columns), "x").alias("feature_x"),
            get(lit(columns), "y").alias("feature_y"),
            "n_rows",
            "correlation",
        )
    )


def _compute_batch_moments(frames: DataFrame) -> DataFrame:
    """Compute pairwise-complete moments per Arrow batch, unit and pair of column indexes ``x < y``."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each batch's moments. Nested so it is pickled by value and executors don't need this package."""
        for batch in batches:
            unit_ids, start_indexes = np.unique(
                batch.column(0).to_numpy(), return_index=True
            )
            matrix = np.column_stack(
                [values.to_numpy(zero_copy_only=False) for values in batch.columns[1:]]
            )
            x, y = (
                index.astype(np.int32) for index in np.triu_indices(matrix.shape[1], 1)
            )
            for unit_id, values in zip(unit_ids, np.split(matrix, start_indexes[1:])):
                is_present = ~np.isnan(values)
                # Centre on the median to keep the sums small even when there is an extreme outlier.
                medians = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
                centred = np.where(is_present, values - medians, 0.0)
                weights = is_present.astype(float)
                counts = weights.T @ weights
                sums = centred.T @ weights
                means = sums / np.maximum(counts, 1)
                sum_squares = (centred**2).T @ weights - sums * means
                cross_products = centred.T @ centred - sums * means.T
                minima = np.array(
                    [
                        np.fmin.reduce(values[mask], initial=np.inf)
                        for mask in is_present.T
                    ]
                )
                maxima = np.array(
                    [
                        np.fmax.reduce(values[mask], initial=-np.inf)
                        for mask in is_present.T
                    ]
                )
                yield pa.record_batch(
                    {
                        "unit_id": np.full(len(x), unit_id),
                        "x": x,
                        "y": y,
                        "n_rows": counts[x, y].astype(np.int64),
                        "mean_x": medians[x] + means[x, y],
                        "mean_y": medians[y] + means[y, x],
                        "sum_xx": sum_squares[x, y],
                        "sum_yy": sum_squares[y, x],
                        "sum_xy": cross_products[x, y],
                        "min_x": minima[y, x],
                        "max_x": maxima[y, x],
                        "min_y": minima[x, y],
                        "max_y": maxima[x, y],
                    }
                )

    schema = (
        f"unit_id BIGINT, x INT, y INT, n_rows BIGINT, {double_columns_ddl(_MOMENTS)}"
    )
    return frames.sortWithinPartitions("unit_id").mapInArrow(compute_moments, schema)
