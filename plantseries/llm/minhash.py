"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from plantseries.llm.common.ragged import Ragged, find_run_starts
from plantseries.llm.common.words import extend_hashes, hash_whitespace_tokens

# Signatures store 16 bits of each minimum hash. Collisions are rare and can only make pruning less aggressive.
SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle.
        threshold: The minimum Jaccard similarity for two shingle sets to be near duplicates.
        bands, band_rows: Documents are candidates if their signatures match in any of ``bands`` bands of
            ``band_rows`` values. The defaults give a false negative rate of 2 in 100,000 at the threshold.
        batch_size: The number of signature values compared between posterior checks.
        miss_probability: A candidate is pruned once the posterior probability that it meets the
            threshold falls below this value divided by the number of checks.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 40
    band_rows: int = 5
    batch_size: int = 40
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.batch_size) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and batch_size must be at least 1"
            )
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must lie in (0, 1] and miss_probability in (0, 1)"
            )

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        word_hashes = hash_whitespace_tokens(texts)
        # Zero-pad the end of each text so that short texts still fill one shingle.
        pad_width = self.shingle_words - 1
        padded = np.insert(
            word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_width), 0
        )
        shingles = padded
        for offset in range(1, self.shingle_words):
            shingles = extend_hashes(shingles[:-1], padded[offset:])

        starts = word_hashes.offsets[:-1] + pad_width * np.arange(len(word_hashes))
        counts = np.maximum(
            word_hashes.lengths - pad_width, np.minimum(word_hashes.lengths, 1)
        )
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        )
        return [
            values[find_run_starts(values)].view(np.int64) for values in sorted_shingles
        ]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the signature of a non-empty set using ``length`` permutations of the odd 32-bit integers."""
        values = shingles.astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(self.length, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = self._multipliers * values[start : start + _SHINGLES_PER_STEP]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 1).astype(SIGNATURE_TYPE).tobytes()

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode a binary column into a matrix with one signature per row."""
        return Ragged.of_binary(signatures, SIGNATURE_TYPE).values.reshape(
            -1, self.length
        )

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        """Return one hash per signature and band; identical bands have identical hashes."""
        hashes = np.zeros((len(signatures), self.bands), np.uint64)
        for row in range(self.band_rows):
            hashes = extend_hashes(hashes, signatures[:, row :: self.band_rows])
        return hashes

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the signature pairs that may still meet the threshold after the last batch.

        Pairs are compared batch by batch, and pruned pairs are skipped in later batches (Satuluri and
        Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", 2012).
        """
        left, right = np.broadcast_arrays(left, right)
        active_indices = np.arange(len(left))
        n_matches = np.zeros(len(left), np.int64)
        for batch, min_matches in self.schedule:
            if not len(active_indices):
                break
            n_matches += (
                left[active_indices, batch] == right[active_indices, batch]
            ).sum(axis=1)
            active_indices = active_indices[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return active_indices

    @cached_property
    def schedule(self) -> list[tuple[slice, int]]:
        """The signature slice for each batch, with the minimum cumulative matches needed to avoid pruning."""
        ends = [*range(self.batch_size, self.length, self.batch_size), self.length]
        min_posterior = self.miss_probability / len(ends)
        return [
            (
                slice(start, end),
                int(np.searchsorted(self.posteriors(end), min_posterior)),
            )
            for start, end in zip([0, *ends], ends)
        ]

    def posteriors(self, n_compared: int) -> np.ndarray:
        """Return the probability that similarity meets the threshold given 0, 1, ... ``n_compared - 1`` matches.

        Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
        """
        n_trials = n_compared + 1
        p = Fraction(str(self.threshold))
        terms = [
            comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
            for k in range(n_compared)
        ]
        return np.cumsum(np.array(terms, float))

    def is_similar[T: (np.ndarray, Column)](
        self, intersection_size: T, size_sum: T
    ) -> T:
        """Check whether the Jaccard similarity of two sets meets the threshold, using exact integer arithmetic."""
        return (
            intersection_size * self._ratio.denominator
            >= (size_sum - intersection_size) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.length, 1), dtype=np.uint32
        ) | np.uint32(1)
