"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from holdfast.llm.batches import lengths_to_offsets, ranges, run_starts
from holdfast.llm.texts import HASH_MULTIPLIER, TextBuffer, mix, random_uint64


@dataclass(frozen=True)
class MinHash:
    """Sketches for finding sets of ``shingle_words``-word shingles with a Jaccard similarity of ``threshold`` or more.

    An LSH band has ``rows`` MinHash values, and a signature keeps the lowest ``bits`` bits of each. The number of
    bands and the minimum estimate worth verifying are derived from ``miss_rate``, each step's false negative rate for
    a pair exactly at the threshold. That rate falls steeply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows: int = 6
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.rows))
        )

    @property
    def size(self) -> int:
        """The number of MinHash values per sketch."""
        return self.bands * self.rows

    @cached_property
    def lowest_estimate(self) -> float:
        """The binomial ``miss_rate`` quantile of the similarity estimate for a pair at the threshold."""
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        log_pmf = (
            math.log(math.comb(self.size, k))
            + k * math.log(match_prob)
            + (self.size - k) * math.log1p(-match_prob)
            for k in range(self.size + 1)
        )
        return self._corrected(
            sum(cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_pmf)))
        )

    def shingle_sets(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, and their offsets.

        Only ASCII letters are lowercased. A text with too few words yields one shingle, and one without words yields none.
        """
        words = texts.words()
        hashes = np.append(
            texts.lowered().hashes(words.starts, words.ends),
            np.zeros(self.shingle_words, np.uint64),
        )
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        shingle_starts = ranges(words.offsets[:-1], shingle_counts)
        available_words = np.repeat(word_counts, shingle_counts)
        shingles = np.zeros(len(shingle_starts), np.uint64)
        for i in range(self.shingle_words):
            shingles = shingles * HASH_MULTIPLIER + hashes[shingle_starts + i] * (
                i < available_words
            )

        shingles, sets = mix(shingles), []
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            sorted_shingles = np.sort(shingles[start:end].view(np.int64))
            sets.append(sorted_shingles[run_starts(sorted_shingles)])
        return np.concatenate(sets), lengths_to_offsets(
            [len(shingle_set) for shingle_set in sets]
        )

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation, rehashed so that the low bits are independent."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        multipliers, increments = (
            random_uint64(self.size, seed).astype(np.uint32) for seed in (1, 2)
        )
        min_hashes = np.zeros((self.size, len(offsets) - 1), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier, increment in zip(
            min_hashes, multipliers | 1, increments, strict=True
        ):
            np.add(
                np.multiply(values, multiplier, out=permuted), increment, out=permuted
            )
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return mix(min_hashes.T + random_uint64(self.size, 3))

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per band from the full-width MinHash values."""
        return (
            min_hashes.reshape(len(min_hashes), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words, with one bit plane per retained bit."""
        planes = (
            min_hashes.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
        ) & 1
        padded = np.pad(planes, ((0, 0), (0, 0), (0, -self.size % 64)))
        return np.ascontiguousarray(np.packbits(padded, axis=2)).view(np.uint64)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate one set's Jaccard similarity to others from the number of MinHash values whose retained bits match."""
        num_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(other_signatures ^ signature, axis=-2)
        ).sum(axis=-1, dtype=np.int64)
        return self._corrected(self.size - num_mismatches)

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity estimate, correcting for random collisions in the retained bits."""
        collision_prob = 0.5**self.bits
        return (num_matches / self.size - collision_prob) / (1 - collision_prob)
