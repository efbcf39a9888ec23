"""Updatable tables that support series replacement, upserts by key, and appends.

The Parquet reader can push down filters on dates but not on TIMESTAMP_NTZ columns. Rows are therefore
stored with a day column, and sorted by it, to enable data skipping.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id
from pyspark.sql.types import StructType

from plantseries import schemas
from plantseries.errors import raise_if_not_empty
from plantseries.functions.times import calendar_date, calendar_day
from plantseries.operators.lookup import Dimension, lookup
from plantseries.sources.layers import MAX_LAYERS, Layer, LayeredTable

FILE_BYTES = 64 << 20

_MAX_SHARDS = 256
_WRITERS_PER_SHARD = 6
_MAX_PUSHED_KEYS = 1_000
_MAX_LATE_KEYS = 100

# Which older series a layer replaces: all that occur in it, those with a placeholder row in it, or none.
_ALL, _MARKED, _NONE = "all", "marked", "none"


class Compaction(NamedTuple):
    """The number of active data files in a store before and after compaction."""

    files_before: int
    files_after: int


class SeriesStore(LayeredTable):
    """A store of time series, such as a point's readings, that can be replaced, appended to and read by key.

    Partitioning by series would create millions of small files. Series are hash-partitioned by ``shard``
    instead and sorted by day and series within each file, so reading one series scans one shard,
    and reading a date range skips the other days. A long series is spread over several files.

    Args:
        n_shards: Number of shards for new writes. Defaults to one per core, up to 256.
        clustered: Whether the input is already clustered by series and can be written without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: str = "point",
        n_shards: int | None = None,
        max_layers: int = MAX_LAYERS,
        clustered: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, max_layers)
        self.key = key
        self._clustered = clustered
        self._n_shards = (
            1
            if clustered
            else n_shards or min(spark.sparkContext.defaultParallelism, _MAX_SHARDS)
        )

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Replace the series that occur in ``df`` or ``keys``; those only in ``keys`` become empty.

        Returns:
            The new rows, read back from storage.
        """
        layer = self._write_shards(self._with_placeholders(df, keys), _ALL)
        self._add(layer, "")
        return self._visible(self._scan_shards(layer))

    def append(self, df: DataFrame, batch_label: str) -> None:
        """Append the rows of ``df`` to their series, unless this batch is already committed."""
        if not self.has(batch_label):
            self._add(
                self._write_shards(df.select(self.schema.names), _NONE), batch_label
            )

    def read(
        self,
        keys: Sequence[str | int] | None = None,
        days: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by series keys and an inclusive date range."""
        return self._resolve(self._layers(), keys, days)

    def read_listed(self, keys_df: DataFrame) -> DataFrame:
        """Read the series whose key occurs in ``keys_df``. Small key sets are pushed down to the scan."""
        keys = keys_df.select(self.key).distinct()
        key_rows = keys.take(_MAX_PUSHED_KEYS + 1)
        if len(key_rows) <= _MAX_PUSHED_KEYS:
            return self.read([key for (key,) in key_rows])
        return lookup(self.read(), keys, [self.key], "left_semi")

    def keys(self) -> DataFrame:
        """Return the key of every series ever written, including empty series."""
        layer_keys = [
            self._scan_shards(layer).select(self.key) for layer in self._layers()
        ]
        return _union([self._no_rows().select(self.key), *layer_keys]).distinct()

    def others_in(self, base_df: DataFrame) -> DataFrame:
        """Return the rows of ``base_df`` whose series key is not in this store."""
        return lookup(
            base_df.select(self.schema.names), self.keys(), [self.key], "left_anti"
        )

    def laid_over(self, base_df: DataFrame) -> DataFrame:
        """Overlay this store on ``base_df``. Stored series take precedence, even when empty."""
        return self.others_in(base_df).union(self.read())

    def compact(self, target_file_bytes: int = FILE_BYTES) -> Compaction:
        """Rewrite the layers that consist of small files, skipping those that are already compact.

        New files are committed only if the row count of every series is unchanged, so a failed or
        interrupted compaction has no effect and is safe to retry. The old files are retained
        until :meth:`remove_superseded` is called.
        """
        file_counts = {
            layer.number: self._count_files(layer) for layer in self._layers()
        }

        def is_compact(layer: Layer) -> bool:
            return (
                layer.facts.get("compact", False)
                or 0 < file_counts[layer.number] <= 4 * layer.size / target_file_bytes
            )

        for already_compact, group in groupby(self._layers(), is_compact):
            old_layers = list(group)
            n_writers = max(
                math.ceil(
                    sum(layer.size for layer in old_layers)
                    / self._n_shards
                    / target_file_bytes
                ),
                1,
            )
            if already_compact or (
                len(old_layers) == 1
                and file_counts[old_layers[0].number] <= self._n_shards * n_writers
            ):
                continue
            new_layer = self._merged(old_layers, n_writers, compact=True)
            signed_dfs = (
                self._resolve(layers).withColumn("n", lit(sign))
                for layers, sign in ((old_layers, -1), ([new_layer], 1))
            )
            count_diffs = (
                _union(signed_dfs)
                .groupBy(self.key)
                .agg(F.sum("n").alias("gained"))
                .where("gained != 0")
            )
            raise_if_not_empty(
                count_diffs, f"Compacting {self.path} would change its row counts"
            )
            self._substitute(old_layers, new_layer)
        return Compaction(
            sum(file_counts.values()), sum(map(self._count_files, self._layers()))
        )

    def _resolve(
        self,
        layers: Sequence[Layer],
        keys: Sequence[str | int] | None = None,
        days: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read consecutive layers, dropping rows that a later one of them supersedes."""
        scans = [
            self._scan_shards(layer, keys).withColumn("_place", lit(i))
            for i, layer in enumerate(layers)
        ]
        replace_indices = [
            i
            for i, layer in enumerate(layers)
            if i > 0 and layer.facts["replaces"] != _NONE
        ]
        dfs = (
            [
                scan.where(col("_day").between(*map(calendar_date, days)))
                for scan in scans
            ]
            if days
            else scans
        )
        if replace_indices:
            replacements = _union(
                self._replacing_rows(layers[i], scans[i]) for i in replace_indices
            )
            latest_by_key = replacements.groupBy(self.key).agg(
                F.max("_place").alias("_newest")
            )
            older_df = _union(dfs[: replace_indices[-1]])
            newer_dfs = dfs[replace_indices[-1] :]
            dfs = [
                lookup(
                    older_df,
                    latest_by_key,
                    [self.key],
                    "left_anti",
                    where=col("_place") < col("_newest"),
                ),
                *newer_dfs,
            ]
        return self._visible(_union(dfs)) if dfs else self._no_rows()

    def _merged(
        self,
        layers: Sequence[Layer],
        n_writers: int = _WRITERS_PER_SHARD,
        **metadata: bool,
    ) -> Layer:
        replace_layers = [layer for layer in layers if layer.facts["replaces"] != _NONE]
        if not replace_layers:
            return self._write_shards(
                self._resolve(layers), _NONE, n_writers, **metadata
            )
        keys = _union(
            self._replacing_rows(layer, self._scan_shards(layer))
            for layer in replace_layers
        ).select(self.key)
        df = self._with_placeholders(self._resolve(layers), keys.distinct())
        return self._write_shards(df, _MARKED, n_writers, **metadata)

    def _replacing_rows(self, layer: Layer, scan: DataFrame) -> DataFrame:
        return (
            scan.where("_placeholder") if layer.facts["replaces"] == _MARKED else scan
        )

    def _with_placeholders(self, df: DataFrame, keys: DataFrame | None) -> DataFrame:
        df = df.select(self.schema.names)
        if keys is None:
            return df
        return df.unionByName(
            keys.select(self.key, lit(True).alias("_placeholder")),
            allowMissingColumns=True,
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.where(col("_placeholder").isNull()).select(self.schema.names)

    def _shard(self, key: Column, n_shards: int) -> Column:
        return pmod(F.hash(key.cast(self.schema[self.key].dataType)), lit(n_shards))

    def _count_files(self, layer: Layer) -> int:
        return len(self._scan_shards(layer).inputFiles())

    def _scan_shards(
        self, layer: Layer, keys: Sequence[str | int] | None = None
    ) -> DataFrame:
        df = self._scan(layer, "_placeholder BOOLEAN, _day DATE, shard INT")
        if keys is None:
            return df
        n_shards = layer.facts["shards"]
        if len(keys) < n_shards:
            df = df.where(
                col("shard").isin([self._shard(lit(key), n_shards) for key in keys])
            )
        return df.where(col(self.key).isin(list(keys)))

    def _write_shards(
        self,
        df: DataFrame,
        replaces: str,
        n_writers: int = _WRITERS_PER_SHARD,
        **metadata: bool,
    ) -> Layer:
        metadata |= {"replaces": replaces, "shards": self._n_shards}
        if self._clustered:
            return self._write(
                df.withColumn("_day", calendar_day("date")).write, **metadata
            )
        salt = pmod(F.hash("date").cast("long") + spark_partition_id(), lit(n_writers))
        shuffle_cols = {
            "shard": self._shard(col(self.key), self._n_shards),
            "_writer": salt,
        }
        sorted_df = (
            df.withColumns(shuffle_cols)
            .hint("rebalance", *shuffle_cols)
            .drop("_writer")
            .withColumn("_day", calendar_day("date"))
            .sortWithinPartitions("shard", "_day", self.key, "date")
        )
        return self._write(sorted_df.write.partitionBy("shard"), **metadata)


class UpsertTable(LayeredTable):
    """A table that supports row-level upserts on a unique, non-null key.

    Args:
        key: The key columns. The first identifies the series that a row belongs to.
        merge: Aggregate expressions that merge all rows written for a key, one per non-key
            column and aliased to its name. If omitted, the most recently written row is kept.
        time: The timestamp column used for data skipping by day. An update must not decrease it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        merge: Sequence[Column] = (),
        time: str | None = None,
        max_layers: int = MAX_LAYERS,
    ) -> None:
        super().__init__(spark, path, schema, max_layers)
        self.key = list(key)
        self._merge = list(merge)
        self._time = time

    def upsert(self, df: DataFrame, batch_label: str = "") -> None:
        """Upsert ``df``, which must have one row per key, unless this batch is already committed."""
        if not self.has(batch_label):
            self._add(self._write_sorted(df.select(self.schema.names)), batch_label)

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current rows, optionally only those whose ``time`` is on or after ``since``."""
        scans = self._scans(self._layers())
        return self._resolve(
            [scan.where(col("_day") >= calendar_date(since)) for scan in scans]
            if since
            else scans
        )

    def read_from(self, df: DataFrame, since: Column | str | None = None) -> DataFrame:
        """Read the current rows of each series in ``df``, from the day of its earliest ``since`` if given.

        The series with the earliest start days get their own pushdown predicates, so that one
        late-arriving series does not widen the scanned date range for all the others.
        """
        series_key = col(self.key[0])
        day = col("_day")
        first_day = (
            calendar_date(date.min) if since is None else calendar_day(F.min(since))
        )
        start_days = Dimension(df.groupBy(series_key).agg(first_day.alias("_since")))
        if start_days.is_empty:
            return self._no_rows()
        earliest = start_days.rows.orderBy("_since").take(_MAX_LATE_KEYS + 1)
        predicate = (
            day >= calendar_date(earliest[-1][1])
            if len(earliest) > _MAX_LATE_KEYS
            else lit(False)
        )
        for start_day, group in groupby(earliest, key=lambda row: row[1]):
            predicate |= series_key.isin([name for name, _ in group]) & (
                day >= calendar_date(start_day)
            )

        def filter_scan(scan: DataFrame) -> DataFrame:
            in_range = day >= col("_since")
            return lookup(
                scan.where(predicate),
                start_days,
                self.key[:1],
                "left_semi",
                where=in_range,
                spread=self._time,
            )

        return self._resolve(self._scans(self._layers()), filter_scan)

    def _scans(self, layers: Sequence[Layer]) -> list[DataFrame]:
        return [
            self._scan(layer, "_day DATE").withColumn("_place", lit(i))
            for i, layer in enumerate(layers)
        ]

    def _resolve(
        self,
        scans: list[DataFrame],
        filter_scan: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge the scans into one row per key, applying ``filter_scan`` before the merge."""
        if len(scans) < 2:
            return (
                filter_scan(scans[0]).select(self.schema.names)
                if scans
                else self._no_rows()
            )
        if self._merge:
            return (
                filter_scan(_union(scans))
                .groupBy(self.key)
                .agg(*self._merge)
                .select(self.schema.names)
            )
        # An anti join avoids shuffling the bulk of the table as long as the updates are small.
        older_df = filter_scan(_union(scans[:-1])).alias("older")
        newer_df = (
            filter_scan(_union(scans[1:])).select(*self.key, "_place").alias("newer")
        )
        same_key = [col(f"older.{name}") == col(f"newer.{name}") for name in self.key]
        is_superseded = [*same_key, col("older._place") < col("newer._place")]
        return (
            older_df.join(newer_df, is_superseded, "left_anti")
            .union(filter_scan(scans[-1]))
            .select(self.schema.names)
        )

    def _merged(self, layers: Sequence[Layer]) -> Layer:
        return self._write_sorted(self._resolve(self._scans(layers)))

    def _write_sorted(self, df: DataFrame) -> Layer:
        if self._time is not None:
            df = df.withColumn("_day", calendar_day(self._time)).sortWithinPartitions(
                "_day", self.key[0]
            )
        return self._write(df.write)


class AppendTable(LayeredTable):
    """An append-only table whose writes are idempotent per batch label."""

    def append(self, df: DataFrame, batch_label: str) -> None:
        """Append ``df``, unless this batch is already committed."""
        if not self.has(batch_label):
            self._add(self._write(df.write), batch_label)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._rows(self._layers())

    def _rows(self, layers: Sequence[Layer]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(self._folder(layer.number) for layer in layers)
        )

    def _merged(self, layers: Sequence[Layer]) -> Layer:
        return self._write(self._rows(layers).hint("rebalance").write)


def readings_store(spark: SparkSession, folder: str) -> SeriesStore:
    """Return the store of raw readings, keyed by point, at ``<folder>/readings``."""
    return SeriesStore(spark, f"{folder}/readings", schemas.STORED_READINGS)


def resampled_store(spark: SparkSession, folder: str) -> SeriesStore:
    """Return the store of cleaned, resampled series, keyed by point, at ``<folder>/series``."""
    return SeriesStore(spark, f"{folder}/series", schemas.RESAMPLED_SERIES)


def filtered_series_store(spark: SparkSession, folder: str) -> SeriesStore:
    """Return the store of series filtered by range rules, at ``<folder>/ruled_series``."""
    return SeriesStore(spark, f"{folder}/ruled_series", schemas.SERIES)


def feature_store(spark: SparkSession, folder: str) -> SeriesStore:
    """Return the store of feature series, keyed by ``feature_id``, at ``<folder>/features``."""
    return SeriesStore(
        spark,
        f"{folder}/features",
        schemas.FEATURE_SERIES,
        "feature_id",
        clustered=True,
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
