"""Test Stupid Backoff scores against a recursive, Counter-based reference implementation."""

import math
from collections import Counter

import pytest
import regex

from plantseries.llm import jobs
from plantseries.llm.backoff_lm import (
    NgramLayout,
    count_ngrams,
    score_corpus,
    score_documents,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_tuples


def ngrams(words, order):
    return Counter(
        words[end - size : end]
        for size in range(1, order + 1)
        for end in range(size, len(words) + 1)
    )


def compute_reference_scores(rows, order):
    """Yield leave-one-out scores, scoring each row with the n-gram counts of all other rows."""
    tokenized_docs = [
        tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        for _, text in rows
    ]
    corpus_counts = Counter()
    for words in tokenized_docs:
        corpus_counts.update(ngrams(words, order))

    def score(ngram, doc_counts, total):
        count = corpus_counts[ngram] - doc_counts[ngram]
        if len(ngram) == 1:
            return (count or 0.4) / total
        return (
            count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            if count
            else 0.4 * score(ngram[1:], doc_counts, total)
        )

    for (doc_id, _), words in zip(rows, tokenized_docs):
        doc_counts, total = ngrams(words, order), max(
            sum(map(len, tokenized_docs)) - len(words), 1
        )
        log_scores = [
            math.log10(score(words[max(end - order, 0) : end], doc_counts, total))
            for end in range(1, len(words) + 1)
        ]
        n_unknown = sum(corpus_counts[word,] == doc_counts[word,] for word in words)
        yield doc_id, len(words), n_unknown, sum(log_scores), (
            10 ** -(sum(log_scores) / len(words)) if words else None
        )


def assert_scores(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: str(row[:3]))
        for rows in (actual.collect(), expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row[:3] == expected_row[:3]
        assert row[3:] == (
            pytest.approx(expected_row[3:], rel=1e-9) if expected_row[1] else (0, None)
        )


def test_score_documents_matches_hand_computed_scores(spark):
    model = count_ngrams(
        make_documents_df(spark, [(1, "a b c"), (2, "A, b; d!"), (3, "c b")]),
        NgramLayout(waves=1),
    )
    scored_df = score_documents(
        make_documents_df(spark, [(1, "a b c"), (2, "c b d"), (3, "c a z")]), model
    )
    expected = [
        2 / 8 * 2 / 2 * 1 / 2,
        2 / 8 * 1 / 2 * (0.4 * 1 / 3),
        2 / 8 * (0.4 * 2 / 8) * (0.4**3 / 8),
    ]
    assert [
        10**score
        for _, score in collect_sorted_tuples(scored_df, "doc_id", "log10_score")
    ] == pytest.approx(expected)
    assert collect_sorted_tuples(scored_df, "doc_id", "n_words", "n_unknown") == [
        (1, 3, 0),
        (2, 3, 0),
        (3, 3, 1),
    ]


@pytest.mark.parametrize(
    "layout", [NgramLayout(1, waves=1), NgramLayout(5, partition_ngrams=900, waves=3)]
)
def test_handles_edge_cases_and_skewed_bigram(spark, layout):
    rows = [
        *edge_case_documents(40_000),
        *((n, f"{random_text(n, n % 30, 6)} of the " * (n % 3)) for n in range(400)),
    ]
    assert_scores(
        score_corpus(make_documents_df(spark, rows), layout),
        compute_reference_scores(rows, layout.order),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")], [(1, "all alone")]])
def test_handles_empty_leave_one_out_counts(spark, rows):
    assert_scores(
        score_corpus(make_documents_df(spark, rows), NgramLayout(waves=1)),
        compute_reference_scores(rows, 3),
    )


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    expected = compute_reference_scores(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 3
    )
    assert_scores(jobs.score_fluency(spark, sample_dir), expected)
