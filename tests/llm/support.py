"""Helpers for building small test corpora. All texts and vectors defined here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

NAN, INF = float("nan"), float("inf")

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "size",
    "node",
    "rank",
    "count",
    "document",
    "piece",
    "digest",
    "_salt",
    "a.b",
)


def random_words(seed, count, vocab_size=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(seed, count, vocab_size=50_000):
    return " ".join(random_words(seed, count, vocab_size))


def edge_case_documents(long_doc_words=120_000):
    """Return rows with null, empty, blank, non-ASCII and very long texts; extreme, null and duplicate IDs; and a duplicate row."""
    return [
        (-(2**63), "The SMALLEST id"),
        (900_001, None),
        (900_002, ""),
        (900_003, " \t\r\n\x0b\x0c "),
        (
            900_004,
            "Straße ΟΔΟΣ İi é ́x 日本語、中文。🙂 a b\x1cc\x00d it's <|endoftext|> 12,5",
        ),
        (
            900_005,
            "\n".join(
                random_text(line, 40)
                for line in range(10**6, 10**6 + long_doc_words // 40)
            ),
        ),
        (900_006, "x" * 5_000),
        (900_007, "a row that is there twice"),
        (900_007, "a row that is there twice"),
        (900_008, "two texts under one id"),
        (900_008, "and this is the other of them"),
        (None, "a text that has no id at all"),
        (None, None),
        (2**63 - 1, "the largest id"),
    ]


def invalid_vectors(dimensions):
    """Return embedding rows that cannot be compared because the vector is invalid or the ID is null."""
    padding = [0.5] * (dimensions - 1)
    vectors = [
        None,
        [],
        [0.0] * dimensions,
        [NAN, *padding],
        [-INF, *padding],
        [None, *padding],
    ]
    return [
        *((900_000 + 100 * n, vector) for n, vector in enumerate(vectors + vectors)),
        (None, [0.5, *padding]),
    ]


def make_documents_df(spark, rows):
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return _with_clashing_columns(spark, schema, rows)


def make_embeddings_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    return _with_clashing_columns(spark, schema, rows)


def _with_clashing_columns(spark, schema, rows):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit(name) for name in CLASHING_COLUMNS})
    )


def assert_clashing_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def read_table_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def find_component_ids(ids, edges):
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [min(ids[row] for row in component) for component in components]
