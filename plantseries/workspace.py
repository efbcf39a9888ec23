"""Helpers for persisting intermediate results on shared storage so that they survive executor loss."""

import gc
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Write options for internal Parquet files. Timestamps are delta-encoded, as deltas are constant on a regular time grid.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#date": "false",
}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="plantseries-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path on shared storage."""
    return output_dir or scratch_folder(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, for results reused by several downstream branches."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet files that are deleted when the application exits.

    Long, narrow results are much smaller and faster to read this way, and Spark gets accurate size statistics.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, "stash")
    df.write.options(**COMPACT_PARQUET).parquet(scratch_dir)
    fs, path = hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` that Spark would use for ``path``, and the fully qualified ``Path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(jvm_path)


def release_intermediates(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark's ContextCleaner removes unreferenced shuffle files and checkpoints.

    The cleaner only detects them after a garbage collection, which an idle driver runs every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that tasks can open with Arrow's file systems."""
    return (
        hadoop_path(spark, path)[1]
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
