"""Streaming ingestion of export files into the readings store."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plantseries import schemas
from plantseries.operators.delivery import bad_lines, good_readings, parse_lines
from plantseries.sources.split_files import (
    hidden_files,
    read_hidden_files,
    read_split_files,
)
from plantseries.sources.stores import AppendTable, readings_store
from plantseries.streaming.live import LiveTable, per_batch
from plantseries.workspace import checkpoint


def quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of invalid lines quarantined by :func:`ingest_file_stream`."""
    return AppendTable(
        spark,
        f"{folder}/streamed_quarantine",
        "file_name STRING, point STRING, line STRING",
    )


def ingest_file_stream(
    spark: SparkSession, landing_dir: str, folder: str, schema: str = schemas.SPLIT_LINE
) -> LiveTable:
    """Watch ``landing_dir`` and append each new file's lines to the ``readings`` store or the quarantine table.

    Spark's file source ignores names that start with ``_`` or ``.``. These hidden files are ingested after
    each micro-batch and at the end of each catch-up run.
    """
    store = readings_store(spark, folder)
    quarantine = quarantine_table(spark, folder)
    file_log = AppendTable(
        spark, f"{folder}/checkpoints/hidden_files", "path STRING, label STRING"
    )

    def ingest_lines(lines: DataFrame, batch_label: str) -> None:
        if not store.has(batch_label):
            parsed_df = checkpoint(parse_lines(lines.drop("file_part"), schema))
            quarantine.append(bad_lines(parsed_df), batch_label)
            store.append(good_readings(parsed_df), batch_label)

    def ingest_pending_files() -> None:
        if (batch_label := file_log.last_label()) and not store.has(batch_label):
            paths = [
                row.path
                for row in file_log.read().where(col("label") == batch_label).collect()
            ]
            ingest_lines(read_hidden_files(spark, paths), batch_label)

    def ingest_hidden_files() -> None:
        """Log new hidden files before ingesting them, so a failure in between neither loses nor duplicates data."""
        ingest_pending_files()
        if paths := hidden_files(spark, landing_dir):
            batch_label = f"hidden-{uuid.uuid4().hex}"
            listed_files = spark.createDataFrame(
                [(path, batch_label) for path in paths], file_log.schema
            )
            if not (
                new_files := listed_files.join(file_log.read(), "path", "left_anti")
            ).isEmpty():
                file_log.append(new_files, batch_label)
                ingest_pending_files()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        ingest_lines(batch_df, batch_label)
        ingest_hidden_files()

    # By default Spark would skip a file that is copied in with a modification time more than a week old.
    lines = read_split_files(
        spark.readStream.option("maxFileAge", "36500d"), landing_dir
    )
    return LiveTable(
        [per_batch(lines.drop("file_part"), folder, "readings", process_batch)],
        store.read,
        ingest_hidden_files,
    )
