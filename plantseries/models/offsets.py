"""Estimate calibration offsets for redundant sensors that cover different time ranges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    inline,
    md5,
    sort_array,
    struct,
)

from plantseries.functions.numbers import array_mean


def estimate_offsets(levels: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Model each member's hourly ``value`` as its feature's level in that hour plus a constant ``bias``.

    The fit is least squares with an L2 (ridge) ``penalty`` on the biases, which makes the solution unique.
    Hourly levels are determined by the biases, so the sufficient statistics are which members
    co-occur and how far each deviates from their mean. Spark aggregates the history to these, then
    solves one small linear system per feature, with one unknown per member, on the executors.
    """
    pattern_stats = (
        levels.groupBy("feature_id", "date")
        .agg(sort_array(collect_list(struct("point", "value"))).alias("present"))
        .select(
            "feature_id",
            md5(array_join("present.point", " ")).alias("pattern"),
            array_mean(col("present.value")).alias("mean"),
            "present",
        )
        .select("feature_id", "pattern", "mean", inline("present"))
        .groupBy("feature_id", "pattern", "point")
        .agg(
            count("*").alias("n_hours"),
            F.sum(col("value") - col("mean")).alias("excess"),
        )
    )

    def solve_biases(table: pa.Table) -> pa.Table:
        """Solve for one feature's biases. Nested so it is pickled by value and executors don't need this package."""
        table = table.sort_by("pattern")
        points, point_indexes = np.unique(
            table["point"].to_numpy(), return_inverse=True
        )
        hour_counts = table["n_hours"].to_numpy()
        hours_per_point = np.bincount(point_indexes, hour_counts).astype(np.int64)
        system_matrix = np.diag(hours_per_point + float(penalty))
        start_indexes = np.unique(table["pattern"].to_numpy(), return_index=True)[1]
        for pattern_members, pattern_hours in zip(
            np.split(point_indexes, start_indexes[1:]), hour_counts[start_indexes]
        ):
            system_matrix[
                np.ix_(pattern_members, pattern_members)
            ] -= pattern_hours / len(pattern_members)
        biases = np.linalg.solve(
            system_matrix, np.bincount(point_indexes, table["excess"].to_numpy())
        )
        feature_ids = table["feature_id"][: len(points)]
        result = pa.table(
            {
                "feature_id": feature_ids,
                "point": points,
                "n_hours": hours_per_point,
                "bias": biases,
            }
        )
        return result if len(points) > 1 else result.slice(0, 0)

    schema = "feature_id BIGINT, point STRING, n_hours BIGINT, bias DOUBLE"
    return pattern_stats.groupBy("feature_id").applyInArrow(solve_biases, schema)
