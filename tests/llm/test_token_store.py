"""Test Elias-Fano encoding, and check the token store against reference token IDs from the tokenizer."""

import io
import math
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantseries.llm import jobs
from plantseries.llm.__main__ import main
from plantseries.llm.common.tokens import DocumentEncoder, get_vocabulary_path
from plantseries.llm.elias_fano import EliasFano
from plantseries.llm.token_store import read_token_store, write_token_store
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    pack_token_ids,
    random_text,
    read_table_rows,
    unpack_token_ids,
)
from tests.support import collect_sorted_tuples


def make_encoder(end_id=1):
    return DocumentEncoder.from_file(get_vocabulary_path(jobs.WORD_VOCABULARY), end_id)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)).map(sorted))
def test_elias_fano_round_trips_sorted_sequences(values):
    stream = io.BytesIO(EliasFano.encode(values).to_bytes() + b"rest")
    encoded = EliasFano.read(stream)
    assert encoded.decode(0, len(values)).tolist() == list(encoded) == values
    assert stream.read() == b"rest"


def test_elias_fano_has_near_optimal_size_and_supports_random_access():
    rng = np.random.default_rng(0)
    values = np.cumsum(rng.lognormal(6, 1.2, 20_000).astype(np.int64))
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.2
    )
    for start in (0, 255, 256, 257, 19_700, *rng.integers(19_000, size=50)):
        assert encoded[start] == values[start]
        np.testing.assert_array_equal(
            encoded.decode(start, start + 300), values[start : start + 300]
        )
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_stores_edge_case_documents_contiguously_in_doc_id_order(
    spark, many_tasks, tmp_path, plain_ids, end_id, id_type
):
    rows = [
        *edge_case_documents(),
        *((7 * n, random_text(n, n % 40)) for n in range(600)),
    ]
    path = str(tmp_path / "a store")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        version_dir = write_token_store(
            make_documents_df(spark, rows),
            path,
            make_encoder(end_id),
            shard_tokens=3_000,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    offsets, doc_ids, token_ids = zip(
        *collect_sorted_tuples(
            read_token_store(spark, path), "start", "doc_id", "token_ids"
        )
    )
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (doc_id, pack_token_ids([*plain_ids(text), end_id])) for doc_id, text in rows
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(offsets) == list(
        accumulate((len(packed) // 4 for packed in token_ids[:-1]), initial=0)
    )
    files = sorted(Path(version_dir).glob("shards/*.ids"))
    assert len(files) > 8
    assert np.concatenate(
        [np.memmap(file, id_type, "r") for file in files]
    ).tolist() == unpack_token_ids(b"".join(token_ids))

    rows_in_range = collect_sorted_tuples(
        read_token_store(spark, path, (-5, 700)), "start", "doc_id", "token_ids"
    )
    assert rows_in_range == [
        row for row in zip(offsets, doc_ids, token_ids) if row[1] in range(701)
    ]


def test_ignores_orphan_files_and_detects_truncated_shard(spark, out):
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, out)
    write_token_store(make_documents_df(spark, []), out, make_encoder())
    assert read_token_store(spark, out).isEmpty()

    version_dir = write_token_store(
        make_documents_df(spark, [(5, None)]), out, make_encoder()
    )
    (shard,) = Path(version_dir).glob("shards/*.ids")
    # Simulate orphaned output from a failed task and an incomplete write.
    Path(version_dir, "shards", "000000-lost.ids").write_bytes(b"\x09\x00")
    Path(out, "000009").mkdir()
    assert collect_sorted_tuples(read_token_store(spark, out)) == [
        (5, 0, pack_token_ids([1]))
    ]
    shard.write_bytes(b"\x01")
    with pytest.raises(Exception, match="does not have the length"):
        read_token_store(spark, out).collect()


def test_job_returns_offset_length_and_checksum_per_document(
    spark, sample_dir, plain_ids
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = [*plain_ids(text), 1]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert collect_sorted_tuples(jobs.store_tokens(spark, sample_dir)) == expected


def test_cli_runs_job_by_name(spark, sample_dir, out, capsys):
    main(["store_tokens", sample_dir, out])
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted_tuples(result_df, "doc_id", "start") == collect_sorted_tuples(
        read_token_store(spark, f"{out}/tokens"), "doc_id", "start"
    )
