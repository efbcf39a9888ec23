"""Test byte-level BPE against tiktoken run on unchunked text."""

import base64
import hashlib
import random
from collections import Counter
from dataclasses import replace

import pytest
import regex
import tiktoken
from pyspark.sql.functions import col, lit

from plantseries.llm import jobs
from plantseries.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_tokens,
    encode_texts,
    split_at_safe_boundaries,
)
from plantseries.llm.common.tokens import get_vocabulary_path
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    edge_case_documents,
    pack_token_ids,
    read_table_rows,
    unpack_token_ids,
)
from tests.support import physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(get_vocabulary_path(jobs.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def plain(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_chunking_preserves_pretokenization_and_token_ids(vocabulary, plain):
    rng = random.Random(0)
    fragments = [*"ab1日。、' \n\t\xa0\x1c\x85.-_́🙂", "  ", "'ll", "'s"]
    for _ in range(1_500):
        text = "".join(rng.choices(fragments, k=40))
        size = rng.randrange(1, 9)
        chunks = list(split_at_safe_boundaries(text, size))
        assert sum(
            (regex.findall(SPLIT_PATTERN, chunk) for chunk in chunks), []
        ) == regex.findall(SPLIT_PATTERN, text)
        assert unpack_token_ids(
            replace(vocabulary, chunk_chars=size).encode(text)
        ) == plain.encode_ordinary(text)
    assert max(map(len, split_at_safe_boundaries("日本語。" * 1_000, 50))) < 60


@pytest.mark.parametrize("ending", ["", "x", "\nx"])
def test_encodes_very_long_whitespace_runs(vocabulary, plain, ending):
    text = "a" + " " * 100_000 + ending
    assert unpack_token_ids(vocabulary.encode(text)) == plain.encode_ordinary(text)
    too_long_for_tiktoken = "a" + " " * 1_200_000 + ending
    assert (
        plain.decode(unpack_token_ids(vocabulary.encode(too_long_for_tiktoken)))
        == too_long_for_tiktoken
    )


def test_edge_case_documents_round_trip_exactly(spark, vocabulary, plain):
    rows = edge_case_documents()
    source_df = make_documents_df(spark, rows).withColumns(
        {"token_ids": lit(1), "decoded": lit(2)}
    )
    actual = decode_tokens(encode_texts(source_df, vocabulary), vocabulary).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_clashing_columns_preserved(actual)
    for row in actual:
        assert unpack_token_ids(row.token_ids) == plain.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert decode_tokens(
        encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_partial_utf8_decodes_to_raw_bytes_and_reencodes_as_replacement_character(
    spark, vocabulary, plain
):
    tokens_df = spark.createDataFrame(
        [(pack_token_ids([plain.encode_single_token(b"\xe6")]),), (None,)],
        "token_ids BINARY",
    )
    decoded_df = decode_tokens(tokens_df, vocabulary)
    assert collect_sorted_tuples(decoded_df, "decoded") == [(b"",), (b"\xe6",)]
    reencoded_df = encode_texts(
        decoded_df.select(col("decoded").cast("string").alias("text")), vocabulary
    )
    assert collect_sorted_tuples(reencoded_df, "token_ids") == [
        (b"",),
        (pack_token_ids(plain.encode_ordinary("�")),),
    ]


def test_job_returns_digests_and_encodes_each_text_once(spark, sample_dir, plain):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = plain.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = jobs.encode_and_decode(spark, sample_dir)
    plan = physical_plan(result_df)
    assert plan.count("in_slices(") == 2 and "Exchange" not in plan
    assert collect_sorted_tuples(result_df) == sorted(expected)
