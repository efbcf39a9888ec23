"""Test that each corpus pipeline stage handles its target rows and leaves the others unchanged."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    unpack_token_ids,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, make_labelled_corpus


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows, labels):
        extra_columns = {
            "n_chars": length("text").cast("long"),
            "score": lit("own"),
            "removed_lines": lit("own"),
        }
        make_documents_df(spark, rows).withColumns(extra_columns).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_produces_expected_output(spark, tmp_path, write_corpus, plain_ids):
    rows, labels = make_labelled_corpus()
    passage = random_text("passage", 60)
    original = random_text("original", 200)
    clean_rows = [*(row for row in rows if row[0] % 5), *edge_case_documents(8_000)]
    clean_rows += [(1_000, f"first\n{passage}"), (1_001, original)]
    duplicate_rows = [
        (1_002, f"second\n{passage}\nthird"),
        (1_003, original),
        (1_004, f"{original} and more"),
    ]
    data_dir = write_corpus([*clean_rows, *rows[::5], *duplicate_rows], labels[:300])
    expected = {
        "toxicity": [*clean_rows, *duplicate_rows],
        "line_dedup": [*clean_rows, (1_002, "second\nthird"), duplicate_rows[2]],
        "minhash_near_dedup": [*set(clean_rows), (1_002, "second\nthird")],
    }

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        actual = docs_df.collect()
        if name != "packing":
            assert docs_df.schema == source_df.schema
            assert Counter((row.doc_id, row.text) for row in actual) == Counter(
                expected[name]
            )
            assert all(
                row.n_chars == len(row.text) for row in actual if row.text is not None
            )
            assert {(row.score, row.removed_lines) for row in actual} == {
                ("own", "own")
            }
            assert_clashing_columns_preserved(actual)

    expected_tokens = Counter(
        (doc_id, token_id)
        for doc_id, text in expected["minhash_near_dedup"]
        for token_id in (*plain_ids(text), 2)
    )
    assert (
        Counter(
            (row.doc_id, token_id)
            for row in actual
            for token_id in unpack_token_ids(row.token_ids)
        )
        == expected_tokens
    )


def test_empty_corpus_produces_empty_output(spark, write_corpus):
    result_df = corpus_pipeline.run(spark, write_corpus([], []))
    assert result_df.isEmpty() and {"doc_id", "sequence_id", "token_ids"} < set(
        result_df.columns
    )
