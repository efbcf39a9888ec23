"""Join a large, skewed fact table to a dimension table.

Catalogs, bounds and per-unit statistics grow with the fleet, so their size must be measured
each time to decide whether they can be broadcast.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from plantseries.functions.columns import column
from plantseries.functions.numbers import total
from plantseries.operators.shuffles import repartition_by_keys
from plantseries.workspace import checkpoint

SALT = "_salt"
# Minimum number of salts. Up to one per shuffle partition is used if the replicated dimension stays small.
NUM_SALTS = 16

_FIELD_BYTES = 8
_REPLICATED_BYTES_PER_PARTITION = 4 << 20


class Dimension:
    """A dimension table, checkpointed and measured once for reuse across joins."""

    def __init__(self, df: DataFrame) -> None:
        observation = Observation()
        size_metric = F.sum(total(map(_estimate_field_bytes, df.schema))).alias("bytes")
        self.rows = checkpoint(df.observe(observation, size_metric))
        self.size_bytes = observation.get["bytes"] or 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.size_bytes <= _get_broadcast_threshold(self.rows.sparkSession)


def lookup(
    df: DataFrame,
    dimension: DataFrame | Dimension,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    spread: str = "date",
) -> DataFrame:
    """Join ``df`` to ``dimension`` on ``join_keys`` without sending a hot key to a single task.

    A dimension within the broadcast threshold is broadcast, so ``df`` is not shuffled. A larger one
    uses a salted shuffle join. The salt is derived from the ``spread`` column and the source
    partition ID, so even duplicate rows can be distributed across tasks.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        where: An additional join condition.
    """
    bucket_id = F.hash(spread).cast("long") + spark_partition_id()
    return lookup_by_bucket(df, dimension, join_keys, how, bucket_id, where=where).drop(
        SALT
    )


def lookup_by_bucket(
    df: DataFrame,
    dimension: DataFrame | Dimension,
    join_keys: Sequence[str],
    how: str,
    bucket_id: Column,
    *,
    where: Column | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join as in :func:`lookup`, co-locating rows with the same join key and integer ``bucket_id``.

    Adds ``SALT``. A later aggregation whose keys include ``join_keys`` and ``SALT`` reuses the join's shuffle.
    If ``n_partitions`` is set, buckets are hashed into that many partitions even if the dimension is broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if not isinstance(dimension, Dimension):
        dimension = Dimension(dimension)
    if dimension.fits_broadcast:
        joined = _join(df, dimension.rows.hint("broadcast"), join_keys, how, where)
        if n_partitions:
            return repartition_by_keys(
                joined.withColumn(SALT, bucket_id), [*join_keys, SALT], n_partitions
            )
        return joined.withColumn(SALT, lit(0))

    shuffle_partitions = n_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_replicas = (
        shuffle_partitions
        * _REPLICATED_BYTES_PER_PARTITION
        // max(dimension.size_bytes, 1)
    )
    n_salts = max(NUM_SALTS, min(shuffle_partitions, max_replicas))
    replicated = dimension.rows.withColumn(
        SALT, explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted = df.withColumn(SALT, pmod(bucket_id, lit(n_salts)).cast("int"))
    if n_partitions:
        salted, replicated = (
            repartition_by_keys(side, [*join_keys, SALT], n_partitions)
            for side in (salted, replicated)
        )
    # When dimension partitions are small, a shuffle hash join avoids sorting the large side.
    return _join(
        salted,
        replicated.hint("shuffle_hash" if n_salts <= max_replicas else "merge"),
        [*join_keys, SALT],
        how,
        where,
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if not isinstance(field.dataType, AtomicType):
        raise TypeError(
            f"Cannot measure the nested column {field.name}; flatten it first"
        )
    if isinstance(field.dataType, StringType):
        return coalesce(octet_length(column(field.name)), lit(0)) + _FIELD_BYTES
    return lit(_FIELD_BYTES)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
