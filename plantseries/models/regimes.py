"""Cluster mill loading into operating regimes with k-means.

Initialisation is deterministic: rows are sorted by total feed and split into equal-sized bins. The result
is therefore reproducible, and its within-cluster variance is no higher than binning by total feed alone.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from plantseries.errors import NotConverged
from plantseries.functions.columns import column
from plantseries.functions.numbers import total
from plantseries.workspace import checkpoint

Centroids = dict[int, list[float]]


def find_regimes(
    frames: DataFrame,
    columns: Sequence[str],
    n_regimes: int,
    tolerance: float = 0.01,
    max_passes: int = 1_000,
) -> DataFrame:
    """Label each row with a ``regime`` and its ``distance`` from that regime's centroid.

    Each pass is one aggregation. Iteration stops once the fraction of rows closer to another centroid
    is at most ``tolerance``, and either every label is in use or no regime can be split further.

    Raises:
        NotConverged: If these conditions are not met after ``max_passes``.
    """
    vector_columns = [f"x{index}" for index in range(len(columns))]
    vectors = frames.select(
        "unit_id",
        "date",
        *(column(name).alias(alias) for name, alias in zip(columns, vector_columns)),
    )
    sorted_vectors = vectors.orderBy(total(vector_columns), "unit_id", "date")
    df = checkpoint(
        sorted_vectors.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    if df.isEmpty():
        return df.select(
            "unit_id", "date", lit(0).alias("regime"), lit(0.0).alias("distance")
        )

    initial_label = _assign_quantile_bin(df, n_regimes)
    # Rows are assigned to the nearest of ``prev_centroids``; ``means`` holds the resulting cluster means.
    prev_centroids, means = None, _compute_centroids(
        _aggregate_cluster_stats(df, vector_columns, initial_label, initial_label)
    )
    for _ in range(max_passes):
        centroids = means
        if prev_centroids is not None and len(means) < n_regimes:
            centroids = _add_farthest_centroid(means, df, vector_columns, n_regimes)
        cluster_stats = _aggregate_cluster_stats(
            df,
            vector_columns,
            _nearest_centroid(prev_centroids or centroids, vector_columns),
            _nearest_centroid(centroids, vector_columns),
        )
        reassigned_fraction = sum(
            row.n_rows for row in cluster_stats if row.moved
        ) / sum(row.n_rows for row in cluster_stats)
        if (
            prev_centroids is not None
            and len(centroids) == len(means)
            and reassigned_fraction <= tolerance
        ):
            break
        prev_centroids, means = centroids, _compute_centroids(cluster_stats)
    else:
        raise NotConverged(f"The regimes are still moving after {max_passes} passes")

    regime = col("regime")
    squared_distances = [
        when(regime == label, expr(_squared_distance_sql(mean, vector_columns)))
        for label, mean in means.items()
    ]
    return df.withColumn(
        "regime", _nearest_centroid(prev_centroids, vector_columns)
    ).select(
        "unit_id", "date", regime, sqrt(coalesce(*squared_distances)).alias("distance")
    )


def _assign_quantile_bin(df: DataFrame, n_bins: int) -> Column:
    """Split sorted rows into equal-sized bins, assigning any remainder to the first bins.

    Row IDs (``place``) are consecutive within a partition, so bin boundaries follow from the partition sizes.
    """
    _, max_row_ids, partition_sizes = zip(
        *sorted(df.groupBy("part").agg(F.max("place"), count("*")).collect())
    )
    cumulative_sizes = np.cumsum(partition_sizes)
    bin_size, remainder = divmod(sum(partition_sizes), n_bins)
    bin_ends = [
        bin_number * bin_size + min(bin_number, remainder)
        for bin_number in range(1, n_bins + 1)
    ]
    boundaries = [
        max_row_ids[partition] - int(cumulative_sizes[partition] - end)
        for partition, end in zip(cumulative_sizes.searchsorted(bin_ends), bin_ends)
    ]
    return total((col("place") > boundary).cast("int") for boundary in boundaries)


def _squared_distance_sql(centroid: Sequence[float], columns: Sequence[str]) -> str:
    """Build the squared distance as SQL, which is much faster to pass to Spark than hundreds of Column operations."""
    return " + ".join(
        f"({name} - {value!r}D) * ({name} - {value!r}D)"
        for name, value in zip(columns, centroid)
    )


def _nearest_centroid(centroids: Centroids, columns: Sequence[str]) -> Column:
    distances = expr(
        f"array({', '.join(_squared_distance_sql(centroid, columns) for centroid in centroids.values())})"
    )
    return element_at(
        lit(list(centroids)),
        array_position(distances, array_min(distances)).cast("int"),
    )


def _aggregate_cluster_stats(
    df: DataFrame, columns: Sequence[str], prev_label: Column, label: Column
) -> list[Row]:
    """Collect the count, sums, minima and maxima, grouped by label and whether the row was reassigned."""
    aggregations = {"sums": F.sum, "lows": F.min, "highs": F.max}
    return (
        df.withColumn("label", label)
        .groupBy("label", (col("label") != prev_label).alias("moved"))
        .agg(
            count("*").alias("n_rows"),
            *(
                array(*map(agg_func, columns)).alias(name)
                for name, agg_func in aggregations.items()
            ),
        )
        .collect()
    )


def _compute_centroids(cluster_stats: Sequence[Row]) -> Centroids:
    """Compute each cluster's mean, clipped to its value range so that identical rows match it exactly."""
    centroids = {}
    for label in sorted({row.label for row in cluster_stats}):
        label_stats = [row for row in cluster_stats if row.label == label]
        mean = np.sum([row.sums for row in label_stats], axis=0) / sum(
            row.n_rows for row in label_stats
        )
        minima = np.min([row.lows for row in label_stats], axis=0)
        maxima = np.max([row.highs for row in label_stats], axis=0)
        centroids[label] = np.clip(mean, minima, maxima).tolist()
    return centroids


def _add_farthest_centroid(
    centroids: Centroids, df: DataFrame, columns: Sequence[str], n_regimes: int
) -> Centroids:
    """Reseed an empty cluster with the row farthest from its nearest centroid, unless all distances are zero."""
    nearest_distance = array_min(
        array(
            *(
                expr(_squared_distance_sql(centroid, columns))
                for centroid in centroids.values()
            )
        )
    )
    max_distance, *vector = df.agg(F.max(struct(nearest_distance, *columns))).first()[0]
    unused_label = min(set(range(n_regimes)) - set(centroids))
    return {**centroids, unused_label: vector} if max_distance > 0 else centroids
