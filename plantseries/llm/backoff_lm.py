"""Stupid-backoff language-model scoring (Brants et al., 2007) using joins with hash-partitioned count tables.

A word's score is ``count(context word) / count(context)`` for the longest context observed with that word,
multiplied by ``backoff`` for each word dropped from the context. An out-of-vocabulary word backs off once
more, to a count of one. Words are lower-cased runs of letters and digits; n-grams are 64-bit hashes.

One Spark row per n-gram would use many times the corpus size on disk. N-grams are therefore
pre-aggregated per block of documents and shuffled as one packed row per hash partition, so even
the most frequent n-gram needs only one entry per block. Partitions are processed in ``waves``
(sequential passes), and each wave's shuffle data is released before the next begins.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, monotonically_increasing_id, try_divide

from plantseries.llm.common.ragged import (
    Ragged,
    find_key_indices,
    concat_ranges,
    find_run_starts,
    stable_argsort,
)
from plantseries.llm.common.scratch import ScratchSpace, materialise
from plantseries.llm.common.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
)
from plantseries.llm.common.words import (
    extend_hashes,
    hash_alphanumeric_tokens,
    text_or_empty,
)

_BLOCK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, vocabulary BINARY, words BINARY"
)
_PARTITION_COUNTS_SCHEMA = (
    "partition BIGINT, block BIGINT, ngrams BINARY, counts BINARY"
)
_SCORE_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_unknown BIGINT, log10_score DOUBLE"
# Sentinel hash for positions with too few preceding words in the document to form an n-gram.
_NO_NGRAM = 0


@dataclass(frozen=True)
class NgramLayout:
    """N-gram order and partitioning settings. Only ``order`` affects the scores.

    Attributes:
        order: Number of words in the longest n-gram.
        partition_ngrams: Approximate number of n-gram occurrences per partition, which a task holds in memory.
        waves: Number of passes. More waves reduce peak disk usage but scan the hashed corpus more often.
    """

    order: int = 3
    partition_ngrams: int = 1 << 19
    waves: int = 4

    def __post_init__(self) -> None:
        if min(self.order, self.partition_ngrams, self.waves) < 1:
            raise ValueError("order, partition_ngrams and waves must be at least 1")


@dataclass(frozen=True)
class NgramCounts:
    """An n-gram model: one table per wave, with sorted ``ngrams`` and their ``counts`` packed by hash ``partition``."""

    tables: tuple[DataFrame, ...]
    layout: NgramLayout
    total_words: int


def count_ngrams(
    docs_df: DataFrame, layout: NgramLayout = NgramLayout()
) -> NgramCounts:
    """Count all n-grams in the full ``text`` of every row. N-grams do not cross document boundaries."""
    with ScratchSpace(docs_df.sparkSession) as scratch:
        blocks_df, total_words = _encode_blocks(docs_df, scratch)
        return NgramCounts(
            tuple(
                map(materialise, _build_count_tables(blocks_df, layout, total_words, 1))
            ),
            layout,
            total_words,
        )


def score_documents(
    docs_df: DataFrame, model: NgramCounts, backoff: float = 0.4
) -> DataFrame:
    """Score every row with a precomputed n-gram model.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` (the sum over all words) and
    ``perplexity``. A null text, or one without words, scores 0 and has a null perplexity. Duplicate rows
    and rows with a null id are scored normally. Other columns are ignored; empty input produces empty output.
    """
    with ScratchSpace(docs_df.sparkSession) as scratch:
        blocks_df, _ = _encode_blocks(docs_df, scratch)
        return _aggregate_scores(
            blocks_df,
            _join_model_counts(blocks_df, model, scratch),
            model,
            backoff,
            leave_out=False,
        )


def score_corpus(
    docs_df: DataFrame, layout: NgramLayout = NgramLayout(), backoff: float = 0.4
) -> DataFrame:
    """Score every row with leave-one-out counts, so that a document's own n-grams do not inflate its score.

    The output is as in :func:`score_documents`. Duplicate rows still contribute to each other's counts.
    """
    with ScratchSpace(docs_df.sparkSession) as scratch:
        blocks_df, total_words = _encode_blocks(docs_df, scratch)
        with ScratchSpace(docs_df.sparkSession) as model_scratch:
            # A singleton n-gram appears in no other row, so pruning it does not affect any score.
            tables = tuple(
                map(
                    model_scratch.keep,
                    _build_count_tables(blocks_df, layout, total_words, 2),
                )
            )
            model = NgramCounts(tables, layout, total_words)
            counts_df = _join_model_counts(blocks_df, model, scratch)
        return _aggregate_scores(blocks_df, counts_df, model, backoff, leave_out=True)


def _encode_blocks(docs_df: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, int]:
    """Return one row of dictionary-encoded word hashes per batch of documents, and the total word count."""

    def encode_block(batch: pa.RecordBatch) -> Columns:
        words = hash_alphanumeric_tokens(batch["text"])
        encoded = pa.array(words.values).dictionary_encode()
        packed = [
            [part.to_numpy().tobytes()]
            for part in (encoded.dictionary, encoded.indices)
        ]
        return [batch["doc_id"].to_pylist()], [words.lengths], *packed

    blocks_df = map_batches(
        docs_df.select(col("doc_id").cast("long"), text_or_empty()),
        encode_block,
        _BLOCK_SCHEMA,
    )
    blocks_df = scratch.keep(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    return (
        blocks_df,
        blocks_df.select(explode("lengths").alias("words"))
        .agg(F.sum("words"))
        .first()[0]
        or 0,
    )


def _hash_ngrams(block: pa.RecordBatch, order: int) -> tuple[Ragged, np.ndarray]:
    """Return a block's words and a matrix whose row ``n`` hashes each word with its ``n`` preceding words."""
    vocabulary = Ragged.of_binary(block["vocabulary"], np.uint64)
    word_ids = Ragged.of_binary(block["words"], np.int32)
    ngrams = np.empty((order, len(word_ids.values)), np.uint64)
    ngrams[0] = vocabulary.values[word_ids.values]
    words = Ragged.of_lengths(ngrams[0], block["lengths"].flatten().to_numpy())
    for context_len in range(1, order):
        ngrams[context_len, 1:] = extend_hashes(
            ngrams[context_len - 1, :-1], words.values[1:]
        )
        ngrams[
            context_len,
            concat_ranges(words.offsets[:-1], np.minimum(words.lengths, context_len)),
        ] = _NO_NGRAM
    return words, ngrams


def _explode_ngrams(
    blocks_df: DataFrame, layout: NgramLayout, total_words: int, wave: int
) -> DataFrame:
    """Return the distinct n-grams and their counts for one wave, with one row per block and partition.

    Partitions are hash ranges, so a block's rows in partition order list its n-grams in ascending order.
    """
    partitions_per_wave = max(
        math.ceil(total_words * layout.order / layout.partition_ngrams / layout.waves),
        1,
    )
    low, high = (
        -(-(boundary << 32) // layout.waves) << 32 for boundary in (wave, wave + 1)
    )

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            hashes = _hash_ngrams(block, layout.order)[1].ravel()
            ngrams, counts = np.unique(
                hashes.compress((hashes >= low) & (hashes <= high - 1)),
                return_counts=True,
            )
            partitions = (
                (ngrams >> 32) * (layout.waves * partitions_per_wave) >> 32
            ).view(np.int64)
            starts = find_run_starts(partitions)
            offsets = np.append(starts, len(ngrams))
            block_ids = np.full(len(starts), block["block"][0].as_py())
            yield partitions[starts], block_ids, Ragged(
                ngrams, offsets
            ).to_binary(), Ragged(counts, offsets).to_varints()

    return map_partitions(
        blocks_df.drop("doc_ids"), explode_blocks, _PARTITION_COUNTS_SCHEMA
    )


def _build_count_tables(
    blocks_df: DataFrame, layout: NgramLayout, total_words: int, min_count: int
) -> Iterator[DataFrame]:
    """Yield one table per wave of n-gram counts summed across blocks, pruning those below ``min_count``."""

    def sum_counts(
        key: tuple[int, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        ngrams = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            ngrams = np.concatenate(
                [ngrams, Ragged.of_binary(batch["ngrams"], np.uint64).values]
            )
            counts = np.concatenate([counts, Ragged.of_varints(batch["counts"]).values])
            sort_idx = stable_argsort(ngrams)
            starts = find_run_starts(ngrams[sort_idx])
            ngrams = ngrams[sort_idx[starts]]
            counts = np.add.reduceat(counts[sort_idx], starts)
        frequent_idx = np.flatnonzero(counts >= min_count)
        yield key, [ngrams[frequent_idx].tobytes()], Ragged.of_lengths(
            counts[frequent_idx], [len(frequent_idx)]
        ).to_varints()

    for wave in range(layout.waves):
        ngrams_df = _explode_ngrams(blocks_df, layout, total_words, wave).drop("block")
        yield map_groups(
            ngrams_df,
            ["partition"],
            sum_counts,
            "partition BIGINT, ngrams BINARY, counts BINARY",
        )


def _join_model_counts(
    blocks_df: DataFrame, model: NgramCounts, scratch: ScratchSpace
) -> DataFrame:
    """Left-join the exploded n-grams to the model partition by partition, and keep only the counts."""

    def lookup_counts(
        _: tuple[int, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        model_ngrams = np.empty(0, np.uint64)
        model_counts = np.zeros(1, np.int64)
        for batch in batches:
            # The model row has a null block id, so it sorts first.
            if batch["block"].null_count:
                model_ngrams = Ragged.of_binary(batch["ngrams"][:1], np.uint64).values
                model_counts = np.append(
                    Ragged.of_varints(batch["counts"][:1]).values, 0
                )
                batch = batch[1:]
            join_keys = Ragged.of_binary(batch["ngrams"], np.uint64)
            joined_counts = Ragged(
                model_counts[find_key_indices(model_ngrams, join_keys.values)],
                join_keys.offsets,
            )
            yield batch["block"], batch["partition"], joined_counts.to_varints()

    wave_dfs = []
    for wave, table in enumerate(model.tables):
        ngrams_df = _explode_ngrams(
            blocks_df, model.layout, model.total_words, wave
        ).drop("counts")
        combined_df = ngrams_df.unionByName(table, allowMissingColumns=True)
        schema = "block BIGINT, partition BIGINT, counts BINARY"
        wave_dfs.append(
            scratch.keep(
                map_groups(
                    combined_df, ["partition"], lookup_counts, schema, order=["block"]
                )
            )
        )
    return reduce(DataFrame.unionByName, wave_dfs)


def _aggregate_scores(
    blocks_df: DataFrame,
    counts_df: DataFrame,
    model: NgramCounts,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    if not 0 < backoff <= 1:
        raise ValueError("backoff must lie in (0, 1]")
    score_fn = partial(
        _score_block, model.layout.order, model.total_words, backoff, leave_out
    )
    combined_df = blocks_df.unionByName(counts_df, allowMissingColumns=True)
    scores_df = map_groups(
        combined_df, ["block"], score_fn, _SCORE_SCHEMA, order=["partition"]
    )
    return materialise(
        scores_df.withColumn(
            "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
        )
    )


def _score_block(
    order: int,
    total_words: int,
    backoff: float,
    leave_out: bool,
    _: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Sum the log word scores of each document in a block. Expects the block row first, then its count rows."""
    rows = pa.concat_batches(list(batches))
    words, ngrams = _hash_ngrams(rows[:1], order)
    doc_idx = words.row_numbers()
    sort_idx = stable_argsort(ngrams.ravel())
    sorted_ngrams = ngrams.ravel()[sort_idx]
    model_counts = np.repeat(
        Ragged.of_varints(rows["counts"]).values,
        np.diff(find_run_starts(sorted_ngrams), append=len(sort_idx)),
    )
    corpus_words = np.full(len(words), total_words)
    if leave_out:
        # The sort is stable, so a document's occurrences of an n-gram are contiguous.
        in_doc_counts = np.diff(
            find_run_starts(sorted_ngrams, doc_idx.take(sort_idx, mode="wrap")),
            append=len(sort_idx),
        )
        model_counts -= np.repeat(in_doc_counts, in_doc_counts)
        corpus_words -= words.lengths
    counts = np.empty(ngrams.shape, np.int64)
    counts.put(sort_idx, model_counts)

    is_unknown = counts[0] <= 0
    scores = (
        np.where(is_unknown, backoff, counts[0]) / np.maximum(corpus_words, 1)[doc_idx]
    )
    for context_len in range(1, order):
        has_context = ngrams[context_len] != _NO_NGRAM
        np.multiply(scores, backoff, out=scores, where=has_context)
        seen_idx = np.flatnonzero(has_context & (counts[context_len] > 0))
        scores[seen_idx] = (
            counts[context_len, seen_idx] / counts[context_len - 1, seen_idx - 1]
        )
    yield (
        rows["doc_ids"][:1].flatten(),
        words.lengths,
        np.bincount(doc_idx[is_unknown], minlength=len(words)),
        np.bincount(doc_idx, np.log10(scores), len(words)),
    )
