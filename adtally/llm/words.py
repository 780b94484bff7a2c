"""Vectorized whitespace tokenization of a batch of texts, with words stored as offsets into one byte buffer."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import (
    group_offsets,
    mix64,
    group_indices,
    positions_in_group,
    concat_text_bytes,
)

_SPACE, _TAB, _CAPITAL_A = np.frombuffer(b" \tA", np.uint8)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordBatch:
    """A batch of texts tokenized on whitespace (space and U+0009 to U+000D). A null text has no words.

    Words are indexed across the batch: text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive),
    and word ``j`` is ``data[starts[j]:ends[j]]``. If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        self.data, self.text_bounds = concat_text_bytes(texts)
        if lower:
            self.data = self.data + (self.data - _CAPITAL_A < 26) * np.uint8(32)
        self._in_word = (self.data != _SPACE) & (self.data - _TAB > 4)
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return group_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        word_lengths = self.ends - self.starts
        chunk_counts = (word_lengths + 7) >> 3
        chunk_offsets = positions_in_group(chunk_counts) * 8
        remaining_bytes = np.repeat(word_lengths, chunk_counts) - chunk_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining_bytes.astype(np.uint64)),
            group_offsets(chunk_counts)[:-1],
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.starts)) + self.text_of * (width - 1)
        size = len(self.starts) + len(self.counts) * (width - 1)
        padded_hashes = np.zeros(size + width, np.uint64)
        padded_hashes[positions] = self.hashes
        ngram_hashes = np.zeros(size, np.uint64)
        for offset in range(width):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded_hashes[offset : offset + size]
        return mix64(ngram_hashes[positions])

    def leading(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the first ``counts[i]`` words of each text ``i``."""
        return np.repeat(self.bounds[:-1], counts) + positions_in_group(counts)

    def single_spaced(self) -> tuple[memoryview, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and word offsets that include that space."""
        data = self.data.copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = _SPACE, True
        return memoryview(data[keep_mask]), group_offsets(self.ends - self.starts + 1)
