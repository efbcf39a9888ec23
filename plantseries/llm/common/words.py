"""Vectorized tokenization of text batches into 64-bit word hashes, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from plantseries.llm.common.ragged import Ragged

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
_WHITESPACE_TRANSLATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_ALPHANUMERIC_TRANSLATION = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _BYTES
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]+"

# Words up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Split on ASCII whitespace, lowercase ASCII letters and hash each token."""
    return _hash_tokens(texts, _WHITESPACE_TRANSLATION)


def hash_alphanumeric_tokens(texts: pa.Array) -> Ragged:
    """Lowercase the texts and hash each run of Unicode letters, marks and digits."""
    return _hash_tokens(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "),
        _ALPHANUMERIC_TRANSLATION,
    )


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with its next value and return the updated hashes."""
    # Odd multipliers from SplitMix64.
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + next_values
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _hash_tokens(texts: pa.Array, translation: bytes) -> Ragged:
    space_terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    raw = Ragged.of_binary(space_terminated, np.uint8)
    data = raw.values.tobytes().translate(translation) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = lengths.astype(np.uint64)
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = (
            uint64_windows[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = extend_hashes(hashes[pending], chunks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return Ragged(hashes, np.searchsorted(starts, raw.offsets))
