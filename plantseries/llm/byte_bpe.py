"""Byte-level BPE with tiktoken and a local rank file: encode texts to token ids and decode ids to raw bytes."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plantseries.llm.common.ragged import Ragged
from plantseries.llm.common.tasks import map_column
from plantseries.llm.common.tokens import TOKEN_TYPE
from plantseries.llm.common.words import text_or_empty

# Pre-tokenization pattern: each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No match or lookahead crosses from non-whitespace into whitespace, or from a word into punctuation.
_SAFE_BOUNDARY = regex.compile(
    r"\P{White_Space}(?=\p{White_Space})|[\p{L}\p{N}](?=\p{P})"
)
# Tiktoken's regex engine overflows its stack on very long whitespace runs, so match those here instead.
_LONG_WHITESPACE = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{4096,})(?!\P{White_Space})"
)
_WHOLE_TEXT_PATTERN = r"(?s).+"


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer whose vocabulary is serialized with each task.

    Attributes:
        rank_file: Contents of a rank file, with a base64 token and its rank on each line.
        chunk_chars: Approximate chunk length for encoding long texts. Does not affect the token ids.
    """

    rank_file: bytes = field(repr=False)
    chunk_chars: int = 1 << 15

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a ``.tiktoken`` rank file."""
        return cls(Path(path).read_bytes())

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids. Special-token strings are treated as ordinary text."""
        return b"".join(
            np.array(
                _load_encoding(self.rank_file, pattern).encode_ordinary(segment),
                TOKEN_TYPE,
            ).tobytes()
            for segment, pattern in self._pieces(text)
        )

    def decode(self, token_ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. A slice of a text's ids may not decode to valid UTF-8."""
        return _load_encoding(self.rank_file, SPLIT_PATTERN).decode_bytes(
            token_ids.tolist()
        )

    def _pieces(self, text: str) -> Iterator[tuple[str, str]]:
        for chunk in split_at_safe_boundaries(text, self.chunk_chars):
            segments = (
                _LONG_WHITESPACE.split(chunk)
                if len(chunk) > 2 * self.chunk_chars
                else [chunk]
            )
            for i, segment in enumerate(segments):
                yield segment, _WHOLE_TEXT_PATTERN if i % 2 else SPLIT_PATTERN


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe pre-token boundary after every ``chunk_chars`` characters."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def encode_texts(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each ``text`` into packed ``token_ids``, without truncation or a shuffle.

    All rows are kept, including duplicates. A null or empty text yields no ids, and invalid UTF-8
    bytes are read as U+FFFD. An existing ``token_ids`` column is replaced; all others pass through.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(map(tokenizer.encode, texts.to_pylist()), pa.binary())

    return docs_df.withColumn(
        "token_ids", map_column(docs_df.sparkSession, text_or_empty(), encode, "binary")
    )


def decode_tokens(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add or replace ``decoded``, the raw bytes of ``token_ids``. Null yields empty bytes; unknown ids raise."""

    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(tokenizer.decode, Ragged.of_binary(packed_ids, TOKEN_TYPE)), pa.binary()
        )

    return df.withColumn(
        "decoded", map_column(df.sparkSession, col("token_ids"), decode, "binary")
    )


@lru_cache(maxsize=2)
def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
