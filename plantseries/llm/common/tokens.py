"""Text tokenization using a ``tokenizers`` file.

All operators store ids in a binary ``token_ids`` column, packed as little-endian unsigned 32-bit
integers. This lets Spark shuffle, slice and checksum the column without processing individual ids.
Decode a value with ``numpy.frombuffer(value, TOKEN_TYPE)``.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import AddedToken, Tokenizer

from plantseries.llm.common.ragged import Ragged
from plantseries.llm.common.tasks import map_column
from plantseries.llm.common.words import extend_hashes, text_or_empty

TOKEN_TYPE = np.dtype("<u4")

# Each worker caches words of up to 16 bytes and 7 token ids in a 96 MB table.
_WORD_BYTES, _WORD_IDS = 16, 7
_CACHE_ENTRY_TYPE = np.dtype(
    [("word", np.uint64, 2), ("count", np.uint32), ("ids", TOKEN_TYPE, _WORD_IDS)]
)
_CACHE_SIZE = 1 << 21
_WORDS_PER_CALL = 24

# Tokenizer steps that neither preserve whitespace nor use context across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def token_count() -> Column:
    """Return the number of ids in each ``token_ids`` value."""
    return (octet_length("token_ids") / TOKEN_TYPE.itemsize).cast("long")


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes whole texts without adding special tokens, then appends ``end_id`` to each.

    The tokenizer ``definition`` is serialized with the tasks, so executors do not need the tokenizer file.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "DocumentEncoder":
        """Load a tokenizer from a JSON file saved by the ``tokenizers`` library."""
        return cls(Path(path).read_text("utf-8"), end_id)

    @property
    def largest_id(self) -> int:
        """The maximum token id across the vocabulary and ``end_id``."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, terminated by ``end_id``."""
        ids = _get_batch_encoder(self.definition)(texts)
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )


def with_token_ids(docs_df: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Add or replace the ``token_ids`` column. A null or empty ``text`` is encoded as just the end id."""
    ids = map_column(
        docs_df.sparkSession,
        text_or_empty(),
        lambda texts: encoder.encode(texts).to_binary(),
        "binary",
    )
    return docs_df.withColumn("token_ids", ids)


@lru_cache(maxsize=1)
def _get_batch_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    """Return the worker process's cached encoder, single-threaded because Spark already runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _encodes_words_independently(json.loads(definition)):
        return _CachingWordEncoder(tokenizer)

    def encode_texts(texts: pa.Array) -> Ragged:
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_TYPE)
            for text in texts.to_pylist()
        ]
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.uint32())))

    return encode_texts


class _CachingWordEncoder:
    """Encodes each distinct word once and caches its ids. Requires a tokenizer that encodes words independently.

    The cache is direct-mapped: each word hashes to a single slot, and a collision evicts the previous entry.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Words never contain a newline, so it can delimit them when many are encoded in one call.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._mark = tokenizer.token_to_id("\n")
        self._table = np.zeros(_CACHE_SIZE, _CACHE_ENTRY_TYPE)

    def __call__(self, texts: pa.Array) -> Ragged:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _look_up(self, words: pa.Array) -> Ragged:
        is_short = pc.binary_length(words).to_numpy() <= _WORD_BYTES
        padded = pc.binary_slice(
            pc.ascii_rpad(words, _WORD_BYTES).cast(pa.binary()), 0, _WORD_BYTES
        )
        keys = Ragged.of_binary(padded, np.uint64).values.reshape(-1, 2)
        slots = (
            extend_hashes(extend_hashes(keys[:, 0], 0), keys[:, 1]) % _CACHE_SIZE
        ).view(np.int64)
        entries = self._table.take(slots)
        is_hit = is_short & (entries["word"] == keys).all(axis=1)
        new_ids = self._encode(words.filter(~is_hit).to_pylist())

        cacheable = np.flatnonzero(is_short[~is_hit] & (new_ids.lengths <= _WORD_IDS))
        self._table[slots[~is_hit][cacheable]] = self._entries(
            keys[~is_hit][cacheable], new_ids.take(cacheable)
        )

        lengths = entries["count"].astype(np.int64) * is_hit
        cached_ids = entries["ids"][np.arange(_WORD_IDS) < lengths[:, None]]
        lengths[~is_hit] = new_ids.lengths
        ids = np.empty(lengths.sum(), TOKEN_TYPE)
        is_cached_id = np.repeat(is_hit, lengths)
        ids[is_cached_id], ids[~is_cached_id] = cached_ids, new_ids.values
        return Ragged.of_lengths(ids, lengths)

    @staticmethod
    def _entries(keys: np.ndarray, ids: Ragged) -> np.ndarray:
        entries = np.zeros(len(keys), _CACHE_ENTRY_TYPE)
        entries["word"], entries["count"] = keys, ids.lengths
        entries["ids"][np.arange(_WORD_IDS) < ids.lengths[:, None]] = ids.values
        return entries

    def _encode(self, words: list[str]) -> Ragged:
        batches = (
            ["\n".join(chunk) + "\n"] for chunk in batched(words, _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encodings), TOKEN_TYPE)
        return Ragged.of_lengths(
            ids[ids != self._mark],
            np.diff(np.flatnonzero(ids == self._mark), prepend=-1) - 1,
        )


def _encodes_words_independently(definition: dict) -> bool:
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = definition.get("added_tokens", [])
    return (
        first_step in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )
