"""Bloom filters over 64-bit hashes, stored as binary values sized by the number of hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Each filter is probed with many hashes, so the false positive rate must be very low: these give 1 in 200 million.
_BYTES_PER_HASH, _BITS_SET = 5, 28

# Small filters are oversized because they are probed as often as large ones.
_MIN_BYTES = 256

# The multiplier and increment of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


def bloom_filter(hashes_col: str) -> Column:
    """Build a Bloom filter from each array of longs in ``hashes_col``."""

    @F.arrow_udf("BINARY")
    def build(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [build_bloom_filter(array.values.to_numpy()) for array in arrays],
            pa.binary(),
        )

    return build(hashes_col)


def filter_hashes(bloom_col: str, hashes_col: str) -> Column:
    """Filter an array of longs to those that may be in the Bloom filter. There are no false negatives."""

    @F.arrow_udf("ARRAY<BIGINT>")
    def probe(filters: pa.Array, arrays: pa.Array) -> pa.Array:
        hits = [
            probe_bloom_filter(bloom.as_buffer(), array.values.to_numpy())
            for bloom, array in zip(filters, arrays)
        ]
        return pa.array(hits, pa.list_(pa.int64()))

    return probe(bloom_col, hashes_col)


def build_bloom_filter(hashes: np.ndarray) -> bytes:
    """Build a serialized Bloom filter containing ``hashes``."""
    bits = np.zeros(8 * max(_BYTES_PER_HASH * len(hashes), _MIN_BYTES), bool)
    states = hashes.view(np.uint64)
    for _ in range(_BITS_SET):
        states, positions = _next_bit_positions(states, len(bits))
        bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def probe_bloom_filter(bloom: bytes | pa.Buffer, hashes: np.ndarray) -> np.ndarray:
    """Return the hashes whose bits are all set in the filter.

    Each bit test eliminates about half of the absent hashes, so an absent hash costs two tests on average.
    """
    bits = np.frombuffer(bloom, np.uint8)
    states = hashes.view(np.uint64)
    for _ in range(_BITS_SET):
        states, positions = _next_bit_positions(states, 8 * len(bits))
        is_set = (bits[positions >> 3] >> (positions & 7)) & 1 == 1
        states, hashes = states[is_set], hashes[is_set]
    return hashes


def _next_bit_positions(
    states: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    states = states * _MULTIPLIER + _INCREMENT
    return states, (states >> 32) * n_bits >> 32
