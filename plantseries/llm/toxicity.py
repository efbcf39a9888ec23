"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxic content is often a few words in a long text, so neighbours over the full vocabulary would match on
topic instead. The vocabulary is therefore limited to terms associated with the toxic label by a
likelihood-ratio test. Neighbour votes are weighted by squared similarity and converted to probabilities by
Platt scaling (Platt, 1999), fitted on the training examples' leave-one-out votes.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    broadcast,
    col,
    count_if,
    first,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from plantseries.llm.block_max import BlockMaxIndex
from plantseries.llm.common.ragged import Ragged, find_key_indices, find_run_starts
from plantseries.llm.common.scratch import ScratchSpace
from plantseries.llm.common.tasks import Columns, map_batches, map_column
from plantseries.llm.common.words import hash_alphanumeric_tokens, text_or_empty

# Minimum ratio of a term's occurrence rate in toxic examples to its rate in clean examples.
_MIN_LIFT = 4
# Minimum likelihood-ratio statistic for a term, as a multiple of log(number of examples).
_SIGNIFICANCE_THRESHOLD = 2.5
# Prior weight for the clean class in every vote, so a few low-similarity neighbours cannot decide the result.
_PRIOR_WEIGHT = 0.5

_EVIDENCE_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.bool_())]
)
_RESULT_SCHEMA = "STRUCT<score: DOUBLE, evidence: ARRAY<STRUCT<doc_id: BIGINT, similarity: DOUBLE, toxic: BOOLEAN>>>"


@dataclass(frozen=True)
class TermSpace:
    """TF-IDF vocabulary: the sorted hashes of the selected terms and their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's term indices and L2-normalised ``(1 + ln count) * idf`` weights."""
        row_indices, term_indices, counts = _count_terms(self.terms, texts)
        weights = (1 + np.log(counts)) * self.idf[term_indices]
        weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        lengths = np.bincount(row_indices, minlength=len(texts))
        return Ragged.of_lengths(term_indices, lengths), Ragged.of_lengths(
            weights, lengths
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: indexed examples, their ids and labels, and the Platt scaling parameters."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def vote(self, example_indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted fraction of neighbours that are toxic."""
        weights = similarities**2
        return weights @ self.toxic[example_indices] / (weights.sum() + _PRIOR_WEIGHT)

    def assess(self, texts: pa.Array, n_evidence: int) -> pa.StructArray:
        """Return each text's ``score``, with its nearest examples as ``evidence``."""
        terms, weights = self.space.vectors(texts)
        votes = np.zeros(len(texts))
        evidence = [[]] * len(texts)
        for row in np.flatnonzero(terms.lengths):
            example_indices, similarities = self.index.nearest(
                terms[row], weights[row], self.neighbours
            )
            votes[row], evidence_indices = (
                self.vote(example_indices, similarities),
                example_indices[:n_evidence],
            )
            evidence[row] = list(
                zip(
                    self.doc_ids[evidence_indices],
                    similarities,
                    self.toxic[evidence_indices],
                )
            )
        scores = _logistic(self.slope * votes + self.intercept)
        return pa.StructArray.from_arrays(
            [scores, pa.array(evidence, pa.list_(_EVIDENCE_TYPE))],
            ["score", "evidence"],
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_postings: int = 2_000_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model on ``documents`` joined to ``labels`` by ``doc_id``, where ``toxic`` is non-zero or 0 (clean).

    Document frequencies are computed over all ``documents``. Null labels and labels with no matching document
    are ignored. Identical texts are deduplicated into one example, which is toxic if at least half of their
    labels are. If there are no toxic examples, every score is below 0.5.

    Args:
        neighbours: Number of nearest examples used in each vote.
        max_examples, max_postings: Limits on the hash-based training sample of labelled rows: the maximum
            number of examples and of postings (distinct terms per example, summed over all examples).
        max_terms: Maximum vocabulary size. With the defaults, a model stays below 50 MB.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        examples = scratch.keep(_sample_examples(documents, labels, max_examples))
        terms = _select_discriminative_terms(examples, max_terms)
        space = TermSpace(terms, _compute_idf(documents, terms))

        def vectorise_batch(batch: pa.RecordBatch) -> Columns:
            vectors = (part.to_lists() for part in space.vectors(batch["text"]))
            return batch["lot"], batch["doc_id"], batch["toxic"], *vectors

        schema = "lot BIGINT, doc_id BIGINT, toxic BOOLEAN, terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>"
        sample = _limit_examples(
            scratch.keep(map_batches(examples, vectorise_batch, schema)),
            max_examples,
            max_postings,
        )
        model, text_hashes = _build_uncalibrated_model(sample, space, neighbours)
        return _calibrate_model(model, sample, text_hashes)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, n_evidence: int = 3
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and the nearest examples as ``evidence``.

    The score depends only on the text, so duplicate rows get the same score and no shuffle is needed. A text
    with no vocabulary terms, such as a null or empty one, gets no evidence and the minimum score.
    Similarity ties are broken by index order. All rows and columns pass through, and existing
    ``score`` and ``evidence`` columns are overwritten.
    """
    score_texts = partial(model.assess, n_evidence=n_evidence)
    scored = documents.withColumn(
        "score",
        map_column(
            documents.sparkSession, text_or_empty(), score_texts, _RESULT_SCHEMA
        ),
    )
    return scored.withColumns(
        {"score": col("score.score"), "evidence": col("score.evidence")}
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled texts. The text hash, ``lot``, is both an id and a pseudorandom sort key."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("mark")
    ).dropna()
    matched_labels = binary_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = matched_labels.groupBy("doc_id").agg(avg("mark").alias("mark"))
    sampled_labels = mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        documents.select(col("doc_id").cast("long"), text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text").alias("lot"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg("mark") >= 0.5).alias("toxic"),
            first("text").alias("text"),
        )
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of terms that are significantly overrepresented in toxic examples."""

    def count_documents_by_label(batch: pa.RecordBatch) -> Columns:
        token_hashes = hash_alphanumeric_tokens(batch["text"])
        encoded = pa.array(token_hashes.values.view(np.int64)).dictionary_encode()
        pair_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) * len(batch)
            + token_hashes.row_numbers()
        )
        term_indices, row_indices = np.divmod(
            pair_keys[find_run_starts(pair_keys)], len(batch)
        )
        is_toxic = np.asarray(batch["toxic"])[row_indices]
        n_terms = len(encoded.dictionary)
        return encoded.dictionary, *(
            np.bincount(term_indices[mask], minlength=n_terms)
            for mask in (is_toxic, ~is_toxic)
        )

    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    if not (n_toxic and n_clean):
        return np.empty(0, np.uint64)
    partial_counts = map_batches(
        examples.select("text", "toxic"),
        count_documents_by_label,
        "term BIGINT, toxic BIGINT, clean BIGINT",
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_count = col("toxic")
    clean_count = col("clean")
    alt_log_likelihood = _log_likelihood(toxic_count, clean_count) + _log_likelihood(
        n_toxic - toxic_count, n_clean - clean_count
    )
    statistic = 2 * (alt_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_clean)))
    significant_terms = totals.where(
        toxic_count * n_clean >= clean_count * n_toxic * _MIN_LIFT
    ).where(statistic >= _SIGNIFICANCE_THRESHOLD * math.log(n_toxic + n_clean))
    top_terms = (
        significant_terms.orderBy(statistic.desc(), "term").limit(max_terms).collect()
    )
    return np.sort(np.array([row.term for row in top_terms], np.int64).view(np.uint64))


def _log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the toxic and clean counts at their observed rate."""
    return sum(
        when(count > 0, count * log(count / (n_toxic + n_clean))).otherwise(0)
        for count in (n_toxic, n_clean)
    )


def _count_terms(
    terms: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term frequencies as parallel arrays of row index, term index and count."""
    token_hashes = hash_alphanumeric_tokens(texts)
    term_indices = find_key_indices(terms, token_hashes.values)
    pair_keys, counts = np.unique(
        (token_hashes.row_numbers() * len(terms) + term_indices)[term_indices >= 0],
        return_counts=True,
    )
    return *np.divmod(pair_keys, max(len(terms), 1)), counts


def _compute_idf(documents: DataFrame, terms: np.ndarray) -> np.ndarray:
    def count_documents(batch: pa.RecordBatch) -> Columns:
        return np.unique(_count_terms(terms, batch["text"])[1], return_counts=True)

    partial_counts = map_batches(
        documents.select(text_or_empty()),
        count_documents,
        "term BIGINT, documents BIGINT",
    )
    doc_frequencies = np.zeros(len(terms))
    for term, count in partial_counts.groupBy("term").sum("documents").collect():
        doc_frequencies[term] = count
    return 1 + np.log((1 + documents.count()) / (1 + doc_frequencies))


def _limit_examples(
    vectors: DataFrame, max_examples: int, max_postings: int
) -> DataFrame:
    """Keep the first examples in text hash order that fit within ``max_examples`` and ``max_postings``."""
    sizes = (
        vectors.select("lot", size("terms").alias("size"))
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    text_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_postings
    ]
    return (
        vectors.where(col("lot") <= int(text_hashes[-1]))
        if len(text_hashes)
        else vectors.limit(0)
    )


def _build_uncalibrated_model(
    sample: DataFrame, space: TermSpace, neighbours: int
) -> tuple[ToxicityModel, list[int]]:
    """Return an uncalibrated model and the text hashes of its examples in index order."""
    # Cluster examples into blocks by their top term and its weight to keep the block-max bounds tight.
    top_term = array_max(arrays_zip("weights", "terms"))
    examples = sample.where(size("terms") > 0).withColumns(
        {"top": top_term["terms"], "peak": top_term["weights"]}
    )
    table = examples.toArrow().sort_by(
        [("top", "ascending"), ("peak", "descending"), ("lot", "ascending")]
    )
    terms, weights = (
        Ragged.of_lists(table[name].combine_chunks()) for name in ("terms", "weights")
    )
    index = BlockMaxIndex(
        terms.row_numbers(), terms.values, weights.values, len(space.terms)
    )
    model = ToxicityModel(
        space, index, table["doc_id"].to_numpy(), table["toxic"].to_numpy(), neighbours
    )
    return model, table["lot"].to_pylist()


def _calibrate_model(
    model: ToxicityModel, sample: DataFrame, text_hashes: list[int]
) -> ToxicityModel:
    index_by_hash = {text_hash: i for i, text_hash in enumerate(text_hashes)}

    def compute_leave_one_out_votes(batch: pa.RecordBatch) -> Columns:
        terms, weights = (Ragged.of_lists(batch[name]) for name in ("terms", "weights"))
        votes = np.zeros(len(batch))
        for row in np.flatnonzero(terms.lengths):
            held_out_index = index_by_hash[batch["lot"][row].as_py()]
            votes[row] = model.vote(
                *model.index.nearest(
                    terms[row], weights[row], model.neighbours, held_out_index
                )
            )
        return votes, batch["toxic"]

    vote_table = map_batches(
        sample, compute_leave_one_out_votes, "vote DOUBLE, toxic BOOLEAN"
    ).toArrow()
    # Sort so that the fitted parameters are exactly reproducible across runs.
    vote_table = vote_table.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    slope, intercept = _fit_platt_scaling(
        vote_table["vote"].to_numpy(), vote_table["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def _fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a non-decreasing sigmoid using Newton's method with step halving.

    Label smoothing keeps the parameters finite even when the votes separate the classes perfectly.
    """
    # Add a clean pseudo-example with a zero vote so the model defaults to clean when there is no data.
    votes = np.append(votes, 0)
    is_toxic = np.append(is_toxic, False)
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    intercept_only = np.array([0, math.log(targets.mean() / (1 - targets.mean()))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    params, step = intercept_only, np.ones(2)
    while np.abs(step).max() > 1e-6:
        scores = _logistic(design @ params)
        hessian = (design.T * scores * (1 - scores)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - scores))
        while loss(params + step) > loss(params):
            step /= 2
        params = params + step
    return tuple((params if params[0] > 0 else intercept_only).tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
