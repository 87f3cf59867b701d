"""Word shingling, MinHash LSH bands, and b-bit signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from kithgraph.llm.tasks import sizes_to_offsets, run_starts, splitmix64
from kithgraph.llm.words import hash_ngrams, hash_whitespace_words

ROWS_PER_BAND = 5
# False negative rate for a pair exactly at the threshold. Applies separately to LSH banding and
# to the signature filter.
MISS_RATE = 1e-7
SHINGLES_PER_PASS = 2048


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection parameters and the MinHash sketch derived from them."""

    threshold: float = 0.8
    shingle_words: int = 5
    bits: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and self.shingle_words >= 1
            and 1 <= self.bits <= 32
        ):
            raise ValueError(
                "threshold must be from 0.5 to 1, words positive, bits from 1 to 32"
            )

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands needed to keep false negatives within ``MISS_RATE``."""
        band_miss_prob = max(1 - self.threshold**ROWS_PER_BAND, MISS_RATE)
        return math.ceil(math.log(MISS_RATE) / math.log(band_miss_prob))

    @cached_property
    def minima(self) -> int:
        """The number of hash functions needed for the bands, rounded up to a multiple of 64."""
        return 64 * math.ceil(self.bands * ROWS_PER_BAND / 64)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair.

        A pair at the threshold falls below this cutoff with probability at most ``MISS_RATE``.
        """
        n = self.minima
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        pmf = np.ones(1)
        for _ in range(n):
            pmf = np.convolve(pmf, [1 - match_prob, match_prob])
        return self._corrected(np.searchsorted(np.cumsum(pmf), MISS_RATE))

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes.

        If a text has fewer than ``shingle_words`` words, they form a single shingle.
        """
        words, offsets = hash_whitespace_words(texts)
        hashes = splitmix64(hash_ngrams(words, self.shingle_words))
        shingle_sets = []
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if stop - start < self.shingle_words:
                shingle_sets.append(
                    splitmix64(hash_ngrams(words[start:stop], max(stop - start, 1)))
                )
            else:
                sorted_hashes = np.sort(hashes[start : stop - self.shingle_words + 1])
                shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
        return shingle_sets

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute LSH band keys and packed signatures, with one row per shingle set.

        A signature stores the low ``bits`` bits of every MinHash value, packed by bit plane.
        """
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            1 << 32, size=(self.minima, 1), dtype=np.uint32
        ) | np.uint32(1)
        minima = np.full(
            (len(shingle_sets), self.minima), np.iinfo(np.uint32).max, np.uint32
        )
        for row_minima, shingles in zip(minima, shingle_sets):
            values = shingles.astype(np.uint32)
            for start in range(0, len(values), SHINGLES_PER_PASS):
                permuted = multipliers * values[start : start + SHINGLES_PER_PASS]
                np.minimum(row_minima, permuted.min(axis=1), out=row_minima)
        # Rehash because multiplicative hashes have weak low bits. Salt with the hash function
        # index so that equal minima from different functions do not match.
        mixed = splitmix64(minima + (np.arange(self.minima, dtype=np.uint64) << 32))
        banded = mixed[:, : self.bands * ROWS_PER_BAND].reshape(
            -1, self.bands, ROWS_PER_BAND
        )
        bit_planes = [
            np.packbits(mixed >> bit & 1 == 1, axis=1) for bit in range(self.bits)
        ]
        return banded.sum(axis=2).view(np.int64), np.hstack(bit_planes).view(np.int64)

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one set and each candidate from signatures."""
        bit_planes = (
            (candidates ^ signature)
            .view(np.uint64)
            .reshape(-1, self.bits, self.minima // 64)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1, dtype=int
        )
        return self._corrected(self.minima - n_mismatches)

    def _corrected(self, n_matches: np.ndarray) -> np.ndarray:
        """Convert match counts to similarity estimates, correcting for b-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (n_matches / self.minima - collision_prob) / (1 - collision_prob)


class ExactSimilarity:
    """Exact Jaccard similarity checks on the full shingle sets of a bounded batch of texts."""

    def __init__(self, method: MinHash, texts: pa.Array) -> None:
        shingle_sets = method.shingles(texts)
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._holder = np.full(len(unique_shingles), -1)
        self._threshold = Fraction(method.threshold).limit_denominator(10_000)

    def reaches(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return whether the text's Jaccard similarity to each candidate meets the threshold."""
        self._holder[self._sets[text_idx]] = text_idx
        owners = self._holder[
            np.concatenate([self._sets[idx] for idx in candidates.tolist()])
        ]
        intersection = np.diff(
            sizes_to_offsets(owners == text_idx)[
                sizes_to_offsets(self._sizes[candidates])
            ]
        )
        union = self._sizes[text_idx] + self._sizes[candidates] - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
