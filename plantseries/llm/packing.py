"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. Spark builds a histogram of chunk lengths, a cutting-stock
plan determines how many sequences use each combination of lengths, and each chunk is assigned to a sequence
by its rank within its size class. Only the histogram is collected to the driver.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from plantseries.llm.common.scratch import materialise
from plantseries.llm.common.skew import with_rank
from plantseries.llm.common.tokens import TOKEN_TYPE, token_count
from plantseries.llm.cutting_stock import Pattern, plan_bins

SEQUENCE_LENGTH = 4096

_ASSIGNMENT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
)


def split_into_chunks(
    documents: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split each document's ``token_ids`` into chunks of ``sequence_length`` plus any remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, the chunk's
    ``token_ids`` and ``doc_tokens``. Null or empty ``token_ids`` produce no chunks; other columns are ignored.
    """
    with_counts = documents.select(
        "doc_id", "token_ids", token_count().alias("doc_tokens")
    )
    starts = when(
        col("doc_tokens") > 0,
        sequence(lit(0), col("doc_tokens") - 1, lit(sequence_length)),
    )
    token_bytes = TOKEN_TYPE.itemsize
    return with_counts.withColumn("start", explode(starts)).select(
        "doc_id",
        "start",
        least(col("doc_tokens") - col("start"), lit(sequence_length)).alias("length"),
        substring(
            "token_ids", col("start") * token_bytes + 1, sequence_length * token_bytes
        ).alias("token_ids"),
        "doc_tokens",
    )


def pack_chunks(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, size_classes: int = 512
) -> DataFrame:
    """Assign each chunk from :func:`split_into_chunks` a ``sequence_id`` and an ``offset`` in that sequence.

    Sequence ids are consecutive from 0. Every row is assigned, including duplicates and rows with a null
    ``doc_id``. Chunks in a size class are ordered by a hash of ``doc_id``, ``start`` and ``length``,
    regardless of partitioning. Other columns pass through, and existing ``sequence_id`` and ``offset``
    columns are overwritten. Empty input produces empty output.

    Args:
        size_classes: Number of buckets that lengths are rounded up to for planning. Each chunk wastes half
            a bucket width on average, and planning time is roughly cubic in this value.
    """
    spark = chunks.sparkSession
    size_classes = min(size_classes, sequence_length)
    keyed_chunks = materialise(
        chunks.select(
            monotonically_increasing_id().alias("piece"), struct("*").alias("row")
        )
    )
    chunk_sizes = keyed_chunks.select(
        "piece",
        "row.length",
        ceil(col("row.length") * size_classes / sequence_length).alias("size"),
        xxhash64("row.doc_id", "row.start", "row.length").alias("lot"),
    )
    size_if_valid = when(col("size").between(1, size_classes), col("size"))
    histogram = dict(chunk_sizes.groupBy(size_if_valid).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have a length from 1 to {sequence_length}")

    assignments = _build_sequence_assignments(spark, plan_bins(histogram, size_classes))
    ranked = with_rank(chunk_sizes, "size", ["lot", "piece"], "rank")
    matched = ranked.join(broadcast(assignments), "size").where(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = matched.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    positions = assigned.select(
        "piece", "sequence_id", (cumulative_length - col("length")).alias("offset")
    )

    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        keyed_chunks.join(positions, "piece").select(row.alias("row")).select("row.*")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the ``token_ids`` of packed chunks into one row per sequence, padded to ``sequence_length``.

    ``pieces`` lists each chunk's ``offset``, ``length``, ``doc_id`` and ``start`` for building attention masks.
    """
    chunk = struct("offset", "length", "doc_id", "start", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = np.full(sequence_length, pad_id, TOKEN_TYPE).tobytes()
    return sequences.select(
        "sequence_id",
        substring(concat(token_ids, lit(padding)), 1, len(padding)).alias("token_ids"),
        "n_tokens",
        transform("pieces", lambda entry: entry.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _build_sequence_assignments(
    spark: SparkSession, plan: dict[Pattern, int]
) -> DataFrame:
    """Map rank ranges in each size class to sequences. A plan has at most a few patterns per size class."""
    assignments = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        for size, per_sequence in Counter(pattern).items():
            end_rank = next_rank[size] + per_sequence * n_sequences
            assignments.append(
                (size, next_rank[size], end_rank, per_sequence, first_sequence)
            )
            next_rank[size] = end_rank
        first_sequence += n_sequences
    columns = np.array(assignments, np.int64).reshape(-1, len(_ASSIGNMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_ASSIGNMENT_COLUMNS, columns))))
