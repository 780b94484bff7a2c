"""An approximate nearest-neighbour graph over all vectors, built by NN-descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour. The graph is initialized from nodes that share a random
projection cell. Each iteration joins every node's forward and reverse neighbours to their vectors and proposes them
as candidates for each other, until few edges change. A pair is considered only if at least one member is new to the
neighbourhood. Nodes are partitioned into :mod:`~adtally.llm.blocks`, so a vector is shuffled to a block only once,
however many neighbourhoods there contain it. Vectors are sent in half precision, which is sufficient for selecting
edges. The similarity metric is the inner product.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import (
    to_list_array,
    group_indices,
    positions_in_group,
    find_runs,
)
from adtally.llm.blocks import (
    SMALL_BATCH_CONF,
    BlockPartitioner,
    BlockMessage,
    map_blocks,
    with_row_index,
    pending,
    unpack_messages,
)
from adtally.llm.steps import Columns, Layout, save_result, map_chunks, workspace
from adtally.llm.vectors import (
    vectors_to_matrix,
    top_k_distinct,
    is_finite,
    join_on_vector,
    kth_scores,
)
from adtally.session import overridden
from adtally.sources.files import TemporaryFolder
from adtally.sources.scratch import scratch_folder, written_to

logger = logging.getLogger(__name__)

_EDGES = "node LONG, neighbour LONG, score DOUBLE"

# Maximum number of nodes and total vector components per block.
_BLOCK_NODES, _BLOCK_COMPONENTS = 16_384, 1 << 20
_NEIGHBOURHOODS_AT_ONCE = 32
_NEIGHBOURHOODS_PER_PARCEL = 512


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building the graph.

    A node keeps up to ``degree`` neighbours and as many reverse neighbours. It is initialized with its top
    ``offers`` candidates from each of ``partitions`` random partitionings of the space into cells of about
    ``cell_nodes`` nodes. The descent converges once an iteration replaces no more than ``settled_share`` of the
    maximum number of edges.
    """

    degree: int = 32
    offers: int = 8
    partitions: int = 6
    cell_nodes: int = 256
    settled_share: float = 0.05


@dataclass(frozen=True)
class RandomProjectionCells:
    """Random partitionings of the vector space. A vector's cell is determined by its closest random directions."""

    width: int
    n_cells: int
    partitions: int

    def of(self, vectors: DataFrame) -> DataFrame:
        """Assign each ``node`` and its ``vector`` to a ``cell``, returning one row per node and partitioning."""

        def assign_cells(vectors: pa.Array, nodes: pa.Array) -> Columns:
            rows = np.tile(np.arange(len(nodes)), self.partitions)
            return (
                self._numbers(vectors_to_matrix(vectors, self.width)).ravel(),
                nodes.take(rows),
                vectors.take(rows),
            )

        schema = f"cell LONG, node LONG, vector {vectors.schema['vector'].dataType.simpleString()}"
        return map_chunks(vectors.select("vector", "node"), assign_cells, schema)

    def _numbers(self, vectors: np.ndarray) -> np.ndarray:
        n_levels = max(1, ceil(log(self.n_cells, 256)))
        n_directions = ceil(self.n_cells ** (1 / n_levels))
        cell_ids = np.arange(self.partitions)[:, None]
        for directions in np.random.default_rng(0).normal(
            size=(n_levels, self.partitions, self.width, n_directions)
        ):
            directions /= np.linalg.norm(directions, axis=1, keepdims=True)
            cell_ids = cell_ids * n_directions + (vectors @ directions).argmax(axis=2)
        return cell_ids


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index stored in the shared folder. Equal vectors share a node, numbered in order of smallest id."""

    nodes: DataFrame  # node, vector
    members: DataFrame  # node, vec_id
    links: DataFrame  # node, neighbours
    entries: DataFrame  # cell, node
    cells: RandomProjectionCells
    n_nodes: int
    blocks: BlockPartitioner


def select_searchable_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``."""
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite(F.col("embedding"))
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )


def build_graph(
    vectors: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Index every row returned by :func:`select_searchable_vectors`.

    Other columns are ignored, and empty input produces an empty graph.
    """
    spark = vectors.sparkSession
    searchable = select_searchable_vectors(vectors)
    with workspace(spark, "nn-descent") as save, overridden(spark, SMALL_BATCH_CONF):
        distinct = searchable.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
        nodes = save_result(
            with_row_index(distinct, ["first_id", "vector"], "node", save).drop(
                "first_id"
            ),
            "graph-nodes",
        )
        n_nodes, dim = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
        cells = RandomProjectionCells(
            dim or 1, max(1, ceil(n_nodes / config.cell_nodes)), config.partitions
        )
        max_block_size = min(_BLOCK_NODES, ceil(_BLOCK_COMPONENTS / cells.width))
        blocks = BlockPartitioner.of(
            n_nodes, max_block_size, spark.sparkContext.defaultParallelism
        )
        assignments = save(cells.of(nodes))
        entries = save_result(
            assignments.groupBy("cell").agg(
                F.min("node").alias("node"), F.count("*").alias("size")
            ),
            "cells",
        )
        quantized = save(
            blocks.packed(
                nodes,
                "node",
                lambda table: _quantize_to_half(
                    vectors_to_matrix(table["vector"], cells.width)
                ),
            )
        )
        links = _run_nn_descent(
            _initial_neighbours(assignments, entries, cells.width, config),
            quantized,
            blocks,
            config,
        )
    members = save_result(
        join_on_vector(searchable, nodes).select("node", "vec_id"), "graph-members"
    )
    return NeighbourGraph(
        nodes, members, links, entries.drop("size"), cells, n_nodes, blocks
    )


def _quantize_to_half(vectors: np.ndarray) -> list[np.ndarray]:
    """Return each vector's maximum absolute value, and the vector divided by that scale so it fits in float16."""
    scales = np.abs(vectors).max(axis=1)
    return [scales, (vectors / scales[:, None]).astype(np.float16)]


def _run_nn_descent(
    initial_edges: DataFrame,
    quantized: DataFrame,
    blocks: BlockPartitioner,
    config: NNDescentConfig,
) -> DataFrame:
    """Refine the initial edges until convergence and return each node's forward and reverse ``neighbours``.

    A block's edges are parallel arrays: the node's offset in the block, the neighbour, the score and an is-new flag.
    """

    def pack_initial_edges(table: pa.Table) -> list[np.ndarray]:
        node, neighbour, score = (
            table[name].to_numpy() for name in ("node", "neighbour", "score")
        )
        edges = (
            blocks.narrow(node % blocks.size),
            neighbour.astype(blocks.dtype),
            score,
            np.ones(len(node), bool),
        )
        return top_k_distinct([edges], blocks.size, config.degree)

    def to_adjacency_lists(
        block: int, centre: np.ndarray, member: np.ndarray, _: np.ndarray
    ) -> Columns:
        starts, sizes = find_runs(centre)
        return blocks.numbers(block, centre[starts]).astype(np.int64), to_list_array(
            member.astype(np.int64), sizes
        )

    spark = quantized.sparkSession
    max_edges = blocks.n_rows * min(config.degree, blocks.n_rows - 1)
    with scratch_folder(spark, "edges") as folder:
        current_dir, n_new = TemporaryFolder(spark, folder, "iteration"), max_edges
        edges = written_to(
            blocks.packed(initial_edges, "node", pack_initial_edges),
            f"{current_dir.path}/edges",
        )
        while n_new > config.settled_share * max_edges:
            previous_dir, current_dir = current_dir, TemporaryFolder(
                spark, folder, "iteration"
            )
            neighbourhoods = written_to(
                _add_reverse_edges(edges, blocks, config),
                f"{previous_dir.path}/neighbourhoods",
            )
            candidates = _propose_candidates(
                neighbourhoods, edges, quantized, blocks, config
            )
            edges = written_to(
                _keep_top_edges(edges, candidates, blocks, config),
                f"{current_dir.path}/edges",
            )
            n_new = pending(edges)
            logger.info("Replaced %d of %d edges", n_new, max_edges)
            previous_dir.remove()
        links = unpack_messages(
            _add_reverse_edges(edges, blocks, config),
            to_adjacency_lists,
            "node LONG, neighbours ARRAY<LONG>",
        )
        return save_result(links, "graph-links")


def _keep_top_edges(
    edges: DataFrame,
    candidates: DataFrame,
    blocks: BlockPartitioner,
    config: NNDescentConfig,
) -> DataFrame:
    """Keep the top ``degree`` of each node's current and candidate edges. New edges are counted as pending."""

    def select_top_k(
        block: int, messages: Iterator[BlockMessage]
    ) -> Iterator[BlockMessage]:
        flagged = (
            [*message.arrays[:3], np.full(len(message.arrays[0]), i > 0)]
            for i, message in enumerate(messages)
        )
        top_edges = top_k_distinct(flagged, blocks.size, config.degree)
        yield BlockMessage(block, top_edges, top_edges[3].sum())

    return blocks.joined(select_top_k, edges, candidates)


def _add_reverse_edges(
    edges: DataFrame, blocks: BlockPartitioner, config: NNDescentConfig
) -> DataFrame:
    """Combine each node's edges with its top ``degree`` incoming edges, reversed. The limit bounds the degree of hubs.

    The resulting neighbourhoods are parallel arrays: the centre's offset in the block, the member and an is-new flag.
    """

    def reverse_edges(
        block: int, messages: Iterator[BlockMessage]
    ) -> Iterator[BlockMessage]:
        offset, neighbour, *values = next(messages).arrays
        return blocks.addressed(neighbour, blocks.numbers(block, offset), *values)

    def merge_edges(
        block: int, messages: Iterator[BlockMessage]
    ) -> Iterator[BlockMessage]:
        outgoing = next(messages).arrays
        incoming = chain(
            [[array[:0] for array in outgoing]],
            (message.arrays for message in messages),
        )
        top_incoming = top_k_distinct(incoming, blocks.size, config.degree)
        centre, member, _, is_new = map(np.concatenate, zip(outgoing, top_incoming))
        _, first_indices = np.unique(
            centre.astype(np.int64) * blocks.n_rows + member, return_index=True
        )
        yield BlockMessage(
            block, [centre[first_indices], member[first_indices], is_new[first_indices]]
        )

    return blocks.joined(merge_edges, edges, map_blocks(reverse_edges, edges))


def _initial_neighbours(
    assignments: DataFrame, cells: DataFrame, dim: int, config: NNDescentConfig
) -> DataFrame:
    """Return each node's top ``offers`` neighbours in each of its cells.

    Oversized cells are split by a hash salt that differs in each partitioning.
    """
    schema = Layout(_EDGES)

    def find_cell_neighbours(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        nodes = cell["node"].to_numpy()
        vectors = vectors_to_matrix(cell["vector"], dim)
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        k = min(config.offers, len(nodes) - 1)
        rows = np.repeat(np.arange(len(nodes)), k)
        columns = np.argpartition(-scores, k, axis=1)[:, :k].ravel()
        return schema.table([nodes[rows], nodes[columns], scores[rows, columns]])

    salt = F.pmod(
        F.xxhash64("cell", "node"), F.ceil(F.col("size") / (2 * config.cell_nodes))
    )
    salted = assignments.join(cells.select("cell", "size"), "cell").withColumn(
        "part", salt
    )
    return salted.groupBy("cell", "part").applyInArrow(
        find_cell_neighbours, schema.spark
    )


def _propose_candidates(
    neighbourhoods: DataFrame,
    edges: DataFrame,
    quantized: DataFrame,
    blocks: BlockPartitioner,
    config: NNDescentConfig,
) -> DataFrame:
    """Return the neighbours of neighbours that score higher than a node's worst current neighbour."""

    def request_vectors(
        _: int, messages: Iterator[BlockMessage]
    ) -> Iterator[BlockMessage]:
        members = np.sort(_updated_neighbourhoods(*next(messages).arrays)[1])
        return blocks.addressed(members[find_runs(members)[0]])

    def send_vectors(
        _: int, messages: Iterator[BlockMessage]
    ) -> Iterator[BlockMessage]:
        scales, scaled_vectors = next(messages).arrays
        scaled_vectors = scaled_vectors.reshape(len(scales), -1)
        thresholds = np.full(blocks.size, -np.inf)
        for sender, (offset, *edge_arrays), _ in messages:
            if edge_arrays:
                thresholds = kth_scores(
                    offset, edge_arrays[1], blocks.size, config.degree
                )
            else:
                yield BlockMessage(
                    sender, [thresholds[offset], scales[offset], scaled_vectors[offset]]
                )

    def emit_candidates(
        _: int, messages: Iterator[BlockMessage]
    ) -> Iterator[BlockMessage]:
        sizes, member, is_new = _updated_neighbourhoods(*next(messages).arrays)
        if len(member):
            nodes, member = np.unique(member, return_inverse=True)
            responses = list(
                map(np.concatenate, zip(*(message.arrays for message in messages)))
            )
            for row, column, score in _local_join(
                sizes, member, is_new, *responses, config.degree
            ):
                yield from blocks.addressed(nodes[row], nodes[column], score)

    return blocks.joined(
        emit_candidates,
        neighbourhoods,
        blocks.joined(
            send_vectors, quantized, edges, map_blocks(request_vectors, neighbourhoods)
        ),
    )


def _updated_neighbourhoods(
    centre: np.ndarray, member: np.ndarray, is_new: np.ndarray
) -> list[np.ndarray]:
    """Return the sizes, members and is-new flags of the neighbourhoods that have a new member."""
    has_changed = np.isin(centre, centre[is_new])
    return [find_runs(centre[has_changed])[1], member[has_changed], is_new[has_changed]]


def _local_join(
    sizes: np.ndarray,
    member: np.ndarray,
    is_new: np.ndarray,
    thresholds: np.ndarray,
    scales: np.ndarray,
    scaled_vectors: np.ndarray,
    degree: int,
) -> Iterator[list[np.ndarray]]:
    """Score member pairs within each neighbourhood of a block, yielding each member's top candidates in batches."""
    scaled_vectors, indices = scaled_vectors.reshape(len(scales), -1), (
        group_indices(sizes),
        positions_in_group(sizes),
    )
    # Status is 0 for padding, 1 for an old member and 2 for a new one. A pair is eligible if its sum is at least 3.
    members = np.zeros((len(sizes), sizes.max()), np.int32)
    status = np.zeros((len(sizes), sizes.max()), np.int8)
    members[indices], status[indices] = member, 1 + is_new
    off_diagonal = ~np.eye(sizes.max(), dtype=bool)

    def score_batch(batch_start: int) -> list[np.ndarray]:
        batch, batch_status = (
            matrix[batch_start : batch_start + _NEIGHBOURHOODS_AT_ONCE]
            for matrix in (members, status)
        )
        vectors = scaled_vectors.take(batch, axis=0).astype(np.float32)
        scale = scales[batch]
        scores = (
            vectors
            @ vectors.transpose(0, 2, 1)
            * (scale[:, :, None] * scale[:, None, :])
        )
        is_candidate = (
            (scores > thresholds[batch][:, :, None])
            & (batch_status[:, :, None] + batch_status[:, None, :] > 2)
            & off_diagonal
        )
        centre, row, column = np.unravel_index(
            np.flatnonzero(is_candidate), is_candidate.shape
        )
        return [batch[centre, row], batch[centre, column], scores[centre, row, column]]

    for start in range(0, len(sizes), _NEIGHBOURHOODS_PER_PARCEL):
        batch_starts = range(
            start,
            min(start + _NEIGHBOURHOODS_PER_PARCEL, len(sizes)),
            _NEIGHBOURHOODS_AT_ONCE,
        )
        yield top_k_distinct(map(score_batch, batch_starts), len(scales), degree)
