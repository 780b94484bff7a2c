"""Hamming-distance similarity join on 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a start
segment from which every chain of l consecutive segments contains at most ``l * d / m`` differing bits.

Each chain's prefix is checked with an equi-join. The distance budgets allow only a few placements of the differing
bits, and each placement determines the segments that must match, which form a join key. Candidate pairs that share a
key are then filtered on the rest of the chain, and the full distance is computed only for pairs within every budget.

A large cluster of near-duplicates produces a few hot keys. Their remaining bits are split into d + 1 parts, at least
one of which must match for a close pair, and each part extends the key. This repeats until no oversized bucket
remains, so the number of comparisons per fingerprint is bounded regardless of cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.llm.arrays import (
    group_offsets,
    value_lengths,
    group_indices,
    chunk_slices,
    positions_in_group,
)
from adtally.llm.steps import Columns, SaveFn, map_chunks

FINGERPRINT_BITS = 64

_BUCKET_KEYS = ("start", "mask", "key")
_PAIRS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class PigeonringConfig:
    """Settings for linking fingerprints within Hamming distance ``max_distance``. Other fields affect only performance.

    The defaults give 24 keys of 32 bits, so unrelated fingerprints rarely collide, even among billions.

    Attributes:
        n_segments: Number of segments in the ring.
        keyed_segments: Number of segments per chain checked by the join. Higher values give more and longer keys.
        block_size: Larger buckets are hash-partitioned into blocks of about this size, which are compared pairwise.
        crowd_size: Buckets above this size are split by extending the key instead, provided enough bits remain for
            that to reduce comparisons. This always holds with the defaults.
    """

    max_distance: int = 3
    n_segments: int = 8
    keyed_segments: int = 5
    block_size: int = 512
    crowd_size: int = 8192

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.n_segments <= FINGERPRINT_BITS:
            raise ValueError(
                f"n_segments must be above max_distance, which is not negative, and at most {FINGERPRINT_BITS}"
            )
        if (
            not 1 <= self.keyed_segments <= self.n_segments
            or min(self.block_size, self.crowd_size) < 1
        ):
            raise ValueError(
                "keyed_segments must lie from 1 to n_segments, and both sizes be positive"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    @cached_property
    def patterns(self) -> list[tuple[int, int]]:
        """Pairs of start segment and mask of bits that must match, one per valid placement of the differing bits."""
        prefix_steps = range(self.keyed_segments)
        placements = [
            placement
            for placement in combinations(
                prefix_steps, self.budget(self.keyed_segments)
            )
            if all(
                n_diffs <= self.budget(step + 1)
                for n_diffs, step in enumerate(placement, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    self._segments_from(start)[step]
                    for step in prefix_steps
                    if step not in placement
                ),
            )
            for start in range(self.n_segments)
            for placement in placements
        ]

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned XOR ``differences`` whose chains from ``starts`` satisfy every budget."""
        candidate_idx = np.arange(len(differences))
        for length in range(1, self.n_segments):
            # Among chains with the same budget, only the longest needs checking.
            if self.budget(length) < self.budget(length + 1):
                in_budget = np.bitwise_count(
                    differences & self._chains[length - 1][starts]
                ) <= self.budget(length)
                candidate_idx = candidate_idx[in_budget]
                differences = differences[in_budget]
                starts = starts[in_budget]
        return candidate_idx

    @cached_property
    def _chains(self) -> np.ndarray:
        """Chain bitmasks, indexed by ``[length - 1][start]``."""
        return np.array(
            [
                [*accumulate(self._segments_from(start))]
                for start in range(self.n_segments)
            ],
            np.uint64,
        ).T

    def _segments_from(self, start: int) -> list[int]:
        bounds = [
            FINGERPRINT_BITS * i // self.n_segments for i in range(self.n_segments + 1)
        ]
        segments = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        return segments[start:] + segments[:start]


def find_spanning_links(
    fingerprints: DataFrame, config: PigeonringConfig, save: SaveFn
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct fingerprints with the same connectivity as all close pairs.

    Close pairs are reduced to star graphs locally, so a large cluster of similar fingerprints never emits all its pairs.
    """
    blocks = reduce(DataFrame.union, _blocks_by_key_length(fingerprints, config, save))
    # Pair each block with the next half of its bucket's blocks, wrapping around, to balance the load across blocks.
    target_blocks_expr = "explode(transform(sequence(1, n_blocks DIV 2), step -> (block + step) % n_blocks)) AS block"
    probes = blocks.filter("n_blocks > 1").selectExpr(
        *_BUCKET_KEYS, target_blocks_expr, "members AS visitors"
    )
    cross_block_pairs = blocks.join(
        probes.hint("merge"), [*_BUCKET_KEYS, "block"]
    ).select("members", "visitors", "start")

    def link_chunk(
        left_blocks: pa.Array, right_blocks: pa.Array, starts: pa.Array
    ) -> Columns:
        return _link_blocks(left_blocks, right_blocks, starts.to_numpy(), config)

    block_pairs = blocks.selectExpr("members", "members AS visitors", "start").union(
        cross_block_pairs
    )
    return map_chunks(block_pairs, link_chunk, "one LONG, other LONG").distinct()


def _blocks_by_key_length(
    fingerprints: DataFrame, config: PigeonringConfig, save: SaveFn
) -> Iterator[DataFrame]:
    """Yield the blocks of the initial buckets, then those from each round of splitting oversized buckets."""
    starts, masks = zip(*config.patterns)
    masks = F.lit(np.array(masks, np.uint64).view(np.int64)).alias("mask")
    masked = fingerprints.select(
        "fingerprint", F.inline(F.arrays_zip(F.lit(list(starts)).alias("start"), masks))
    )
    n_parts = config.max_distance + 1
    # Splitting replicates a bucket once per part, so each part needs more possible values than there are parts.
    should_split = F.expr(
        f"count > {config.crowd_size} AND bit_count(~mask) >= {n_parts * n_parts.bit_length()}"
    )
    while True:
        keyed = masked.selectExpr(
            "fingerprint", "start", "mask", "fingerprint & mask AS key"
        )
        buckets = save(keyed.groupBy(*_BUCKET_KEYS).count().filter("count > 1"))
        final_buckets = buckets.filter(~should_split).select(
            *_BUCKET_KEYS, F.ceil(F.col("count") / config.block_size).alias("n_blocks")
        )
        yield save(
            lookup_join(keyed, final_buckets, _BUCKET_KEYS, "inner")
            .groupBy(
                *_BUCKET_KEYS,
                "n_blocks",
                F.expr("pmod(xxhash64(fingerprint), n_blocks) AS block"),
            )
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        oversized_buckets = buckets.filter(should_split).select(
            *_BUCKET_KEYS, _extend_masks(n_parts).alias("longer")
        )
        if oversized_buckets.isEmpty():
            return
        masked = save(
            lookup_join(keyed, oversized_buckets, _BUCKET_KEYS, "inner")
        ).withColumn("mask", F.explode("longer"))


def _extend_masks(n_parts: int) -> Column:
    """Extend ``mask`` with each part of its unset bits, assigned round-robin to spread out runs of varying bits."""
    unset_bits = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> bit_get(mask, bit) = 0)"
    )
    part_bits = f"filter({unset_bits}, (bit, turn) -> turn % {n_parts} = part)"
    extended_mask = (
        f"aggregate({part_bits}, mask, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {n_parts - 1}), part -> {extended_mask})")


def _link_blocks(
    left_blocks: pa.Array,
    right_blocks: pa.Array,
    starts: np.ndarray,
    config: PigeonringConfig,
) -> Columns:
    """Link close fingerprints between each row's left and right blocks, comparing pairs in bounded chunks."""
    left_values, right_values = (
        side.flatten().to_numpy() for side in (left_blocks, right_blocks)
    )
    row_idx = group_indices(value_lengths(left_blocks))
    right_sizes = value_lengths(right_blocks)[row_idx]
    right_offsets = group_offsets(value_lengths(right_blocks))[row_idx]
    edges = []
    for chunk in chunk_slices(right_sizes, _PAIRS_PER_CHUNK):
        sizes = right_sizes[chunk]
        left = np.repeat(left_values[chunk], sizes)
        right = right_values[
            np.repeat(right_offsets[chunk], sizes) + positions_in_group(sizes)
        ]
        differences = (left ^ right).view(np.uint64)
        candidate_idx = config.viable(
            differences, np.repeat(starts[row_idx[chunk]], sizes)
        )
        match_idx = candidate_idx[
            np.bitwise_count(differences[candidate_idx]) <= config.max_distance
        ]
        edges.append(_reduce_to_stars(left[match_idx], right[match_idx]))
    return _reduce_to_stars(*np.concatenate(edges, axis=1))


def _reduce_to_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with one edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (src, dst), root = np.split(endpoints, 2), np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]
