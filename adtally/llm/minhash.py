"""Shingle sets, their b-bit MinHash signatures, and multi-index hashing keys for those signatures."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import group_offsets, mix64
from adtally.llm.words import WordBatch

# A signature keeps b = 16 bits of each minimum hash. Four of these symbols form a chunk, which is one machine word.
SYMBOL = np.dtype("<u2")
_CHUNK = np.dtype("<u8")
_CHUNK_SYMBOLS = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words`` consecutive words have a Jaccard similarity of at
    least ``min_percent``. A pair exactly at the threshold has a false negative probability below ``miss_rate``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_hashes: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.n_hashes % _CHUNK_SYMBOLS
            or self.max_distance >= self.n_hashes - self.n_hashes // _CHUNK_SYMBOLS
        ):
            raise ValueError(
                "n_hashes must be a multiple of 4, and large enough for this similarity"
            )

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, allowed between near-duplicate signatures (a binomial quantile)."""
        n = self.n_hashes
        p_mismatch = 1 - self.min_percent / 100
        cdf = accumulate(
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        )
        return next(
            (
                distance
                for distance, probability in enumerate(cdf)
                if 1 - probability < self.miss_rate
            ),
            n,
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = WordBatch(texts, lower=True)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = words.window_hashes(self.shingle_words)[words.leading(counts)]
        return [
            _sorted_distinct(text_shingles)
            for text_shingles in np.split(shingles, group_offsets(counts)[1:-1])
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per shingle set. An empty set gets all zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = group_offsets(sizes)[:-1][sizes > 0]
        masks, multipliers = (
            mix64(np.arange(1, 2 * self.n_hashes + 1)).astype(np.uint32).reshape(2, -1)
        )
        minima = np.empty((self.n_hashes, len(starts)), np.uint32)
        permuted = np.empty_like(shingles)
        for row, mask, multiplier in zip(minima, masks, multipliers | 1):
            np.multiply(
                np.bitwise_xor(shingles, mask, out=permuted), multiplier, out=permuted
            )
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.zeros((len(sets), self.n_hashes), SYMBOL)
        signatures[sizes > 0] = minima.T
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute a row of bucket keys per signature. Any two signatures within :attr:`max_distance` share a key.

        Each chunk gets a mismatch budget such that exceeding it in every chunk would exceed the maximum distance.
        By the pigeonhole principle, a close pair then has at least one chunk within budget. Each combination of
        mismatch positions in a chunk produces one key, hashed from the remaining symbols.
        """
        n_chunks = self.n_hashes // _CHUNK_SYMBOLS
        per_chunk, remainder = divmod(self.max_distance + 1, n_chunks)
        probes = [
            (
                chunk,
                [
                    0 if position in mismatches else 0xFFFF
                    for position in range(_CHUNK_SYMBOLS)
                ],
            )
            for chunk in range(n_chunks)
            if (max_mismatches := per_chunk + (chunk < remainder) - 1) >= 0
            for mismatches in combinations(range(_CHUNK_SYMBOLS), max_mismatches)
        ]
        chunks, masks = map(list, zip(*probes))
        masked_chunks = (
            signatures.view(_CHUNK).take(chunks, axis=1)
            & np.array(masks, SYMBOL).view(_CHUNK).T
        )
        return mix64(masked_chunks ^ mix64(np.arange(1, len(probes) + 1))).view(
            np.int64
        )

    def is_similar(
        self, overlap: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return (overlap > 0) & (
            100 * overlap >= self.min_percent * (size_sum - overlap)
        )

    def plausible(
        self,
        first: np.ndarray,
        second: np.ndarray,
        sizes: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return a mask of signature pairs within :attr:`max_distance` whose set ``sizes`` could meet the threshold."""
        is_close = (first != second).sum(axis=-1, dtype=np.uint16) <= self.max_distance
        return is_close & (
            100 * np.minimum(*sizes) >= self.min_percent * np.maximum(*sizes)
        )


class ShingleSetIndex:
    """Shingle sets encoded as dense ids for vectorized one-to-many intersections."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        distinct, dense_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(dense_ids, group_offsets(self.sizes)[1:-1])
        self._marks = np.zeros(len(distinct), bool)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles that the set at index ``probe`` shares with each of the ``candidates``."""
        self._marks[self._sets[probe]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._marks[self._sets[probe]] = False
        return np.diff(group_offsets(is_shared)[group_offsets(self.sizes[candidates])])


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )
