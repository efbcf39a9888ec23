"""Test the block-max index against dense dot products, and toxicity scores against held-out labels."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plantseries.llm import jobs
from plantseries.llm.block_max import BlockMaxIndex
from plantseries.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import physical_plan, collect_sorted_tuples

# Made-up placeholders for toxic terms.
INSULTS = ["grobnik", "snarfle", "zlünk", "blarg"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_labelled_corpus():
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        toxic_terms = (
            rng.choices(INSULTS, k=rng.randint(1, 5)) if doc_id % 5 == 0 else []
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 60, 300)} {', '.join(toxic_terms).title()}",
                int(bool(toxic_terms)),
            )
        )
    return [row[:2] for row in rows], [row[::2] for row in rows]


def test_index_returns_exact_top_k_and_skips_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3_000, 30)) * (rng.random((3_000, 30)) < 0.1) / 4
    dense[1_000:1_020] *= 8
    vector_ids, term_ids = np.nonzero(dense)
    index = BlockMaxIndex(
        vector_ids, term_ids, dense[vector_ids, term_ids], n_terms=31, block_size=16
    )
    for query_id, query in enumerate(dense[:200]):
        dot_products = np.where(np.arange(3_000) == query_id, 0, dense @ query)
        expected = np.argsort(-dot_products, kind="stable")[
            : min(7, np.count_nonzero(dot_products))
        ]
        top_ids, scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 7, without=query_id
        )
        assert (top_ids.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )
    assert not len(index.nearest(np.array([30]), np.array([1.0]), 7)[0])

    scanned_blocks, score_blocks = [], index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scanned_blocks.extend(args[-1]) or score_blocks(*args),
    )
    index.nearest(dense[1_000:1_020].max(axis=0).argsort()[-2:], np.ones(2), 2)
    assert len(scanned_blocks) < 20


def test_evidence_matches_exact_tf_idf_cosine_similarity(spark):
    rows, labels = make_labelled_corpus()
    model = fit_toxicity(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels[:300], LABELS_SCHEMA),
    )
    counts = np.array(
        [[text.lower().count(word) for word in INSULTS] for _, text in rows]
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    scored_df = score_toxicity(
        make_documents_df(spark, rows[300:]), model, n_evidence=5
    )
    for row in scored_df.collect():
        cosines = vectors[:300] @ vectors[row.doc_id]
        assert [example.similarity for example in row.evidence] == pytest.approx(
            sorted(cosines[cosines > 0])[:-6:-1]
        )
        assert all(
            example.toxic
            and example.similarity == pytest.approx(cosines[example.doc_id])
            for example in row.evidence
        )
        assert (row.score > 0.9) if row.doc_id % 5 == 0 else (row.score < 0.05)


def test_handles_edge_cases_with_capped_training_sample(spark):
    rows, labels = make_labelled_corpus()
    toxic_suffix_row = (500, random_text(1, 200_000, 300) + " snarfle")
    corpus_df = make_documents_df(
        spark, [*rows, *edge_case_documents(), toxic_suffix_row]
    )
    edge_case_labels = [
        (900_001, 0),
        (900_002, None),
        (900_007, 0),
        (900_008, 0),
        (None, 1),
        (12_345, 1),
        labels[0],
    ]
    model = fit_toxicity(
        corpus_df,
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
        max_examples=300,
        max_postings=60,
    )
    assert 15 < len(model.doc_ids) <= 60

    actual = score_toxicity(
        corpus_df.withColumns({"score": lit("x"), "evidence": lit(1)}), model
    ).collect()
    assert_clashing_columns_preserved(actual)
    assert {row.doc_id for row in actual if row.score >= 0.5} == {
        *range(0, 400, 5),
        500,
    }
    edge_case_rows = [row for row in actual if row.doc_id not in range(501)]
    assert Counter((row.doc_id, row.text) for row in edge_case_rows) == Counter(
        edge_case_documents()
    )
    assert {(row.score, len(row.evidence)) for row in edge_case_rows} == {
        (min(row.score for row in actual), 0)
    }


@pytest.mark.parametrize(
    ("n_documents", "labels"), [(0, [(1, 1)]), (10, []), (10, [(1, 0), (2, 0)])]
)
def test_flags_no_documents_without_toxic_training_examples(spark, n_documents, labels):
    corpus_df = make_documents_df(spark, make_labelled_corpus()[0][:n_documents])
    scores = collect_sorted_tuples(
        score_toxicity(
            corpus_df,
            fit_toxicity(corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
        ),
        "score",
    )
    assert len(scores) == n_documents and all(0 < score < 0.5 for (score,) in scores)


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, samples_root):
    data_dir = os.path.join(samples_root, "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    result_df = jobs.classify_toxicity(spark, data_dir)
    assert "Exchange" not in physical_plan(result_df)
    actual = result_df.collect()
    held_out_ids = {
        row.doc_id for row in actual if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert all(
        row.held_out == (row.doc_id in held_out_ids)
        and row.predicted == (row.score >= 0.5)
        for row in actual
    )
    assert not held_out_ids & {
        example.doc_id for row in actual for example in row.evidence
    }

    labelled_scores = [
        (labels[row.doc_id], row.score)
        for row in actual
        if row.held_out and labels.get(row.doc_id) is not None
    ]
    y_true, scores = np.array(labelled_scores).T
    assert (
        y_true[scores >= 0.5].mean() > 0.9 and (scores[y_true == 1] >= 0.5).mean() > 0.8
    )
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)
