"""Elias-Fano encoding: stores ``n`` sorted integers spanning a range ``u`` in about ``2 + log2(u / n)`` bits each."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Number of set bits per sample in the select index. Each sample is a 32-bit position.
_SAMPLE_RATE = 256
# Header fields: first value, value count, low bits per value, byte length of the upper bits.
_HEADER = struct.Struct("<qIBI")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of 64-bit integers that supports random access without full decoding.

    Values are stored as offsets from the first. Their low bits are packed contiguously in ``lower``. Value ``i``
    sets bit ``i + (value >> low_bits)`` of ``upper``, so finding the ``i``-th set bit recovers its high bits.
    """

    first: int
    count: int
    low_bits: int
    lower: np.ndarray
    upper: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to 2**30 non-decreasing values."""
        values = np.asarray(values, np.int64)
        if len(values) > 1 << 30 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano coding takes at most 2**30 values, in ascending order"
            )
        first, last = map(int, values[[0, -1]]) if len(values) else (0, 0)
        low_bits = max(((last - first) // max(len(values), 1)).bit_length() - 1, 0)
        offsets = (values - first).astype("<u8")

        lower = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        set_positions = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        upper = np.zeros(((last - first) >> low_bits) + len(values), bool)
        upper[set_positions] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (lower, upper))
        return cls(
            first,
            len(values),
            low_bits,
            *packed,
            set_positions[::_SAMPLE_RATE].astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes`, leaving the stream positioned immediately after it."""
        first, count, low_bits, upper_bytes = _HEADER.unpack(stream.read(_HEADER.size))
        lower = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        upper = np.frombuffer(stream.read(upper_bytes), np.uint8)
        samples = np.frombuffer(stream.read(-(-count // _SAMPLE_RATE) * 4), "<u4")
        return cls(first, count, low_bits, lower, upper, samples)

    def to_bytes(self) -> bytes:
        """Serialize the header, lower bits, upper bits and select samples, in that order."""
        header = _HEADER.pack(self.first, self.count, self.low_bits, len(self.upper))
        return (
            header
            + self.lower.tobytes()
            + self.upper.tobytes()
            + self.samples.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, place: int) -> int:
        return int(self.decode(place, place + 1)[0])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``start`` to ``stop - 1``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"Places {start} to {stop} lie outside a sequence of {self.count}"
            )
        if start == stop:
            return np.empty(0, np.int64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack_bits(
            self.lower, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        low = bits @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return (high << np.uint64(self.low_bits) | low).view(np.int64) + self.first

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of set bits ``start`` to ``stop - 1``, scanning only between the enclosing samples."""
        start_sample = start // _SAMPLE_RATE
        stop_sample = -(-stop // _SAMPLE_RATE)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.upper)
        )
        offset = start - start_sample * _SAMPLE_RATE
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.upper, start_bit, stop_bit))[
                offset : offset + stop - start
            ]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
