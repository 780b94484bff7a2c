"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a *beam* of the best nodes seen so far. A hop joins the beam's unvisited nodes to their adjacency
lists, sends the query to the blocks that hold those neighbours, and merges the scores into the beam. Neither the graph
nor the queries are ever collected or broadcast. Searches are also partitioned into :mod:`~adtally.llm.blocks`, here
called groups.

The required beam width depends on the number and structure of the vectors, so a sample of queries is validated
against an exact search. While recall is below target, the search is retried with twice the beam width and that many
extra entry points, which cover the components of a disconnected graph. For large query sets, only the validation
sample is searched until the width has been tuned.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import (
    to_list_array,
    group_offsets,
    value_lengths,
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
from adtally.llm.exact_search import exact_top_k
from adtally.llm.neighbour_graph import NeighbourGraph, select_searchable_vectors
from adtally.llm.steps import Columns, SaveFn, save_result, workspace
from adtally.llm.vectors import (
    vectors_to_matrix,
    top_k_per_group,
    top_k_distinct,
    inner_product,
    join_on_vector,
    kth_scores,
)
from adtally.session import overridden
from adtally.sources.files import TemporaryFolder
from adtally.sources.scratch import scratch_folder, written_to

logger = logging.getLogger(__name__)

# Per-group limits on the number of searches and on the total number of nodes in their beams.
_GROUP_SEARCHES, _GROUP_NODES = 1024, 1 << 19

# Above this many queries per validation query, a wasted full search costs more than a trial run on the sample.
_VALIDATION_RATIO = 16


@dataclass(frozen=True)
class RecallTarget:
    """The :func:`recall` that a search must reach on a hash-based sample of at most ``n_queries`` queries.

    The search fails rather than increase the beam width beyond ``max_beam``.
    """

    min_recall: float = 0.93
    n_queries: int = 256
    max_beam: int = 16_384

    def __post_init__(self) -> None:
        if not 0 <= self.min_recall <= 1 or self.n_queries < 1:
            raise ValueError(
                "min_recall must lie from 0 to 1, and n_queries be positive"
            )


class RecallTooLowError(RuntimeError):
    """Raised instead of returning low-quality results when a search cannot reach its recall target."""


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 192,
    target: RecallTarget = RecallTarget(),
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries have ``vec_id`` and ``embedding``, like the indexed rows, and need not be in the index. A query never
    matches its own id, ties go to the smaller id, and scores are exact doubles. Beams start at ``beam_width`` and widen
    until ``target`` is met; if it cannot be met, :class:`RecallTooLowError` is raised. Queries with fewer than ``k``
    results from the graph fall back to exact search.

    Queries with a null id, or with a null, zero or non-finite vector, produce no rows. Shorter vectors are zero-padded.
    Rows are deduplicated, different queries with the same id are ranked together, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = select_searchable_vectors(queries).distinct()
    beam_width = max(beam_width, 2 * (k + 1))
    indexed = (
        graph.members.distinct()
        .join(graph.nodes, "node")
        .selectExpr("vec_id", "vector AS embedding")
    )
    spark = queries.sparkSession
    with workspace(spark, "graph-search") as save, overridden(spark, SMALL_BATCH_CONF):
        validation_queries = queries.orderBy(F.xxhash64("vec_id", "vector")).limit(
            target.n_queries
        )
        validation_queries = save(
            validation_queries.withColumnRenamed("vector", "embedding")
        )
        indexed = save(indexed)
        ground_truth = save(exact_top_k(indexed, validation_queries, k))

        vectors = save(
            graph.blocks.packed(
                graph.nodes, "node", partial(_pack_vectors, graph.cells.width)
            )
        )
        links = graph.nodes.select("node").join(graph.links, "node", "left")
        links = save(
            graph.blocks.packed(links, "node", partial(_pack_links, graph.blocks.dtype))
        )
        is_trial, n_entries = queries.count() > _VALIDATION_RATIO * target.n_queries, 0
        while True:
            active_queries = (
                validation_queries.withColumnRenamed("embedding", "vector")
                if is_trial
                else queries
            )
            distinct_vectors = active_queries.groupBy("vector").agg(
                F.min("vec_id").alias("first_id")
            )
            searches = with_row_index(
                distinct_vectors, ["first_id", "vector"], "search", save
            ).drop("first_id")
            entries = _entry_points(graph, searches)
            if n_entries:
                entries = entries.union(
                    _sample_entry_points(graph, searches, n_entries)
                )
            beam_search = _BeamSearch.of(
                graph, vectors, links, searches, beam_width, save
            )
            # Beams are ordered by double-precision scores. Over-fetch to cover ties broken only by rounding.
            candidates = beam_search.leaders(entries, 2 * (k + 1), save)
            results = save(
                _rescore_results(candidates, searches, active_queries, graph, k)
            )
            measured_recall = _compute_recall(ground_truth, results)
            logger.info("Recall %s with a beam of %d", measured_recall, beam_width)
            # If every node was an entry point, the search was exhaustive.
            if (
                measured_recall is None
                or measured_recall >= target.min_recall
                or n_entries >= graph.n_nodes
            ):
                if not is_trial:
                    return save_result(
                        _fall_back_to_exact(results, queries, indexed, k, save),
                        "neighbours",
                    )
                is_trial = False
            elif 2 * beam_width > target.max_beam:
                raise RecallTooLowError(
                    f"recall is {measured_recall:.3f} with a beam of {beam_width}; try a graph of higher degree"
                )
            else:
                n_entries = beam_width = 2 * beam_width


def recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 20
) -> float | None:
    """Return recall@k of ``results`` against an exact search of ``vectors``, or None if that search has no matches.

    The exact search compares each query with every row, so pass a sample of the queries for large tables.
    """
    ground_truth = exact_top_k(
        *(
            select_searchable_vectors(df).withColumnRenamed("vector", "embedding")
            for df in (vectors, queries)
        ),
        k,
    )
    return _compute_recall(ground_truth, results)


def _compute_recall(ground_truth: DataFrame, results: DataFrame) -> float | None:
    hits = results.selectExpr("query_id", "vec_id", "true AS is_found").distinct()
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.isnotnull("is_found").cast("int")))
        .first()[0]
    )


def _fall_back_to_exact(
    results: DataFrame, queries: DataFrame, indexed: DataFrame, k: int, save: SaveFn
) -> DataFrame:
    """Replace the results of queries that have fewer than ``k`` rows with exact search results."""
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete = save(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti").withColumnRenamed(
            "vector", "embedding"
        )
    )
    return (
        results
        if incomplete.isEmpty()
        else results.join(complete_ids, "query_id", "semi").union(
            exact_top_k(indexed, incomplete, k)
        )
    )


def _entry_points(graph: NeighbourGraph, searches: DataFrame) -> DataFrame:
    """Return each search's entry points: a node per query cell, any node equal to the query, and the lowest node id."""
    truncated = searches.select(
        F.col("search").alias("node"),
        F.slice("vector", 1, graph.cells.width).alias("vector"),
    )
    cell_entries = (
        graph.cells.of(truncated)
        .selectExpr("cell", "node AS search")
        .join(graph.entries, "cell")
    )
    exact_matches = join_on_vector(searches, graph.nodes, "left")
    min_node = F.lit(graph.entries.agg(F.min("node")).first()[0]).cast("long")
    entries = cell_entries.select("search", F.array("node").alias("nodes"))
    return entries.union(
        exact_matches.select("search", F.array_compact(F.array("node", min_node)))
    )


def _sample_entry_points(
    graph: NeighbourGraph, searches: DataFrame, n_entries: int
) -> DataFrame:
    """Sample ``n_entries`` nodes by hash as entry points shared by every search."""
    sampled = (
        graph.nodes.select("node")
        .orderBy(F.xxhash64("node", F.lit(n_entries)))
        .limit(n_entries)
    )
    nodes = sampled.agg(F.collect_list("node")).scalar()
    return searches.select("search", nodes.alias("nodes"))


@dataclass(frozen=True)
class _BeamSearch:
    """Beam search whose hops join packed messages: each block's ``vectors`` and ``links``, and each group's ``queries``.

    A group's beams are parallel arrays of search index, node, score and visited flag.
    """

    blocks: BlockPartitioner
    groups: BlockPartitioner
    width: int
    beam_width: int
    vectors: DataFrame
    links: DataFrame
    queries: DataFrame

    @classmethod
    def of(
        cls,
        graph: NeighbourGraph,
        vectors: DataFrame,
        links: DataFrame,
        searches: DataFrame,
        beam_width: int,
        save: SaveFn,
    ) -> _BeamSearch:
        width = graph.cells.width
        n_cores = searches.sparkSession.sparkContext.defaultParallelism
        groups = BlockPartitioner.of(
            searches.count(),
            min(_GROUP_SEARCHES, ceil(_GROUP_NODES / beam_width)),
            n_cores,
        )
        truncated = searches.withColumn("vector", F.slice("vector", 1, width))
        queries = save(
            groups.packed(truncated, "search", partial(_pack_vectors, width))
        )
        return cls(graph.blocks, groups, width, beam_width, vectors, links, queries)

    def leaders(self, entries: DataFrame, n_nodes: int, save: SaveFn) -> DataFrame:
        """Run each ``search`` from its entry ``nodes`` and return one row for each of its top ``n_nodes`` nodes.

        A beam has converged once its top half has been visited.
        """
        spark, groups = entries.sparkSession, self.groups

        def unpack_top_nodes(
            group: int, search: np.ndarray, node: np.ndarray, *_: np.ndarray
        ) -> Columns:
            is_top = positions_in_group(find_runs(search)[1]) < n_nodes
            return groups.numbers(group, search[is_top]).astype(np.int64), node[
                is_top
            ].astype(np.int64)

        with scratch_folder(spark, "beams") as folder:
            current_dir = TemporaryFolder(spark, folder, "hop")
            beams = written_to(self._entered(entries), f"{current_dir.path}/beams")
            while pending(beams):
                previous_dir, current_dir = current_dir, TemporaryFolder(
                    spark, folder, "hop"
                )
                updated_beams = self._hopped(beams.filter("pending > 0"))
                beams = written_to(
                    updated_beams.union(beams.filter("pending = 0")),
                    f"{current_dir.path}/beams",
                )
                previous_dir.remove()
            return save(
                unpack_messages(beams, unpack_top_nodes, "search LONG, node LONG")
            )

    def _entered(self, entries: DataFrame) -> DataFrame:
        """Initialize the beams from the entry points."""
        blocks = self.blocks
        groups = self.groups
        width = self.width

        def pack_entries(rows: pa.Table) -> list[np.ndarray]:
            search = np.repeat(
                rows["search"].to_numpy() % groups.size, value_lengths(rows["nodes"])
            )
            return [np.bincount(search), pc.list_flatten(rows["nodes"]).to_numpy()]

        def request_scores(
            _: int, messages: Iterator[BlockMessage]
        ) -> Iterator[BlockMessage]:
            (queries,), (sizes, nodes) = (message.arrays for message in messages)
            candidates = enumerate(
                nodes[start:end] for start, end in pairwise(group_offsets(sizes))
            )
            return _build_requests(
                candidates,
                queries.reshape(-1, width),
                np.full(groups.size, -np.inf),
                blocks,
            )

        requests = groups.joined(
            request_scores, self.queries, groups.packed(entries, "search", pack_entries)
        )
        return self._narrowed([self._scored(requests)], after_hop=False)

    def _hopped(self, beams: DataFrame) -> DataFrame:
        """Advance the beams by one hop, expanding every frontier node."""
        blocks = self.blocks
        groups = self.groups
        width = self.width
        beam_width = self.beam_width

        def request_links(
            _: int, messages: Iterator[BlockMessage]
        ) -> Iterator[BlockMessage]:
            search, node, _, visited = next(messages).arrays
            return blocks.addressed(_distinct(node[_due(search, visited, beam_width)]))

        def look_up_links(
            _: int, messages: Iterator[BlockMessage]
        ) -> Iterator[BlockMessage]:
            sizes, neighbours = next(messages).arrays
            links = to_list_array(neighbours, sizes)
            for sender, (positions,), _ in messages:
                yield BlockMessage(
                    sender,
                    [sizes[positions], links.take(positions).flatten().to_numpy()],
                )

        def request_scores(
            _: int, messages: Iterator[BlockMessage]
        ) -> Iterator[BlockMessage]:
            (queries,), active_beams = next(messages).arrays, next(messages, None)
            if active_beams is None:
                return
            search, node, score, visited = active_beams.arrays
            sizes, neighbours = map(
                np.concatenate, zip(*(message.arrays for message in messages))
            )
            links = to_list_array(neighbours, sizes)
            in_frontier = _due(search, visited, beam_width)
            frontier_search = search[in_frontier]
            link_idx = np.unique(node[in_frontier], return_inverse=True)[1]
            candidates = (
                (
                    frontier_search[start],
                    links.take(link_idx[start : start + size]).flatten().to_numpy(),
                )
                for start, size in zip(*find_runs(frontier_search))
            )
            thresholds = kth_scores(search, score, groups.size, beam_width)
            yield from _build_requests(
                candidates, queries.reshape(-1, width), thresholds, blocks
            )

        requests = groups.joined(
            request_scores,
            self.queries,
            beams,
            blocks.joined(look_up_links, self.links, map_blocks(request_links, beams)),
        )
        return self._narrowed([beams, self._scored(requests)], after_hop=True)

    def _scored(self, requests: DataFrame) -> DataFrame:
        """Score each search's candidate nodes and return those that could enter its beam."""
        blocks, width = self.blocks, self.width

        def score_block(
            block: int, messages: Iterator[BlockMessage]
        ) -> Iterator[BlockMessage]:
            # The block's vectors arrive first and its requests are streamed, so a hot block needs no extra memory.
            vectors = next(messages).arrays[0].reshape(-1, width).astype(np.float64)
            for sender, (search, queries, thresholds, sizes, positions), _ in messages:
                query_ranges = zip(
                    queries.reshape(-1, width).astype(np.float64),
                    pairwise(group_offsets(sizes).tolist()),
                )
                scores = np.concatenate(
                    [
                        vectors.take(positions[start:end], 0) @ query
                        for query, (start, end) in query_ranges
                    ]
                )
                selected = np.flatnonzero(scores >= np.repeat(thresholds, sizes))
                yield BlockMessage(
                    sender,
                    [
                        np.repeat(search, sizes)[selected],
                        blocks.numbers(block, positions[selected]),
                        scores[selected],
                    ],
                )

        return blocks.joined(score_block, self.vectors, requests)

    def _narrowed(self, seen: list[DataFrame], after_hop: bool) -> DataFrame:
        """Prune each search to its top ``beam_width`` nodes and count the frontier nodes as pending.

        If ``after_hop`` is true, the previous beams must come first in ``seen``.
        """
        groups, beam_width = self.groups, self.beam_width

        def add_visited_flags(
            messages: Iterator[BlockMessage],
        ) -> Iterator[list[np.ndarray]]:
            if after_hop:
                search, node, score, visited = next(messages).arrays
                yield [search, node, score, visited | _due(search, visited, beam_width)]
            for message in messages:
                yield [*message.arrays[:3], np.zeros(len(message.arrays[0]), bool)]

        def prune_beams(
            group: int, messages: Iterator[BlockMessage]
        ) -> Iterator[BlockMessage]:
            search, _, _, visited = beams = top_k_distinct(
                add_visited_flags(messages), groups.size, beam_width
            )
            yield BlockMessage(group, beams, _due(search, visited, beam_width).sum())

        return groups.joined(prune_beams, *seen)


def _pack_vectors(width: int, rows: pa.Table) -> list[np.ndarray]:
    is_float32 = pa.types.is_float32(rows["vector"].type.value_type)
    return [
        vectors_to_matrix(
            rows["vector"], width, np.float32 if is_float32 else np.float64
        )
    ]


def _pack_links(dtype: type, rows: pa.Table) -> list[np.ndarray]:
    return [
        value_lengths(rows["neighbours"]),
        pc.list_flatten(rows["neighbours"]).to_numpy().astype(dtype),
    ]


def _due(search: np.ndarray, visited: np.ndarray, beam_width: int) -> np.ndarray:
    """Return the frontier mask: all unvisited nodes of each beam that has an unvisited node in its top half."""
    in_top_half = positions_in_group(find_runs(search)[1]) < beam_width // 2
    return ~visited & np.isin(search, search[~visited & in_top_half])


def _distinct(nodes: np.ndarray) -> np.ndarray:
    sorted_nodes = np.sort(nodes)
    return sorted_nodes[np.diff(sorted_nodes, prepend=sorted_nodes[:1] - 1) != 0]


def _build_requests(
    candidates: Iterable[tuple[int, np.ndarray]],
    queries: np.ndarray,
    thresholds: np.ndarray,
    blocks: BlockPartitioner,
) -> Iterator[BlockMessage]:
    """Yield one scoring request per block, listing the searches with candidates in it and those nodes' positions."""
    requests_by_block: dict[int, dict[int, np.ndarray]] = {}
    for search, candidate_nodes in candidates:
        nodes = _distinct(candidate_nodes)
        block_ids = nodes // blocks.size
        positions = blocks.narrow(nodes - block_ids * blocks.size)
        starts = find_runs(block_ids)[0]
        for block_id, (start, end) in zip(
            block_ids[starts].tolist(), pairwise([*starts.tolist(), len(nodes)])
        ):
            requests_by_block.setdefault(block_id, {})[search] = positions[start:end]
    for block_id, positions in requests_by_block.items():
        search = np.array(list(positions), np.uint16)
        sizes = np.array(list(map(len, positions.values())))
        yield BlockMessage(
            block_id,
            [
                search,
                queries[search],
                thresholds[search],
                sizes,
                np.concatenate(list(positions.values())),
            ],
        )


def _rescore_results(
    beam: DataFrame,
    searches: DataFrame,
    queries: DataFrame,
    graph: NeighbourGraph,
    k: int,
) -> DataFrame:
    """Rescore the candidate nodes exactly, and map nodes and searches back to vector ids and query ids."""
    candidates = beam.select("search", "node").join(graph.nodes, "node")
    candidates = candidates.join(
        searches.withColumnRenamed("vector", "query"), "search"
    )
    candidates = candidates.select(
        "search", "node", inner_product(F.col("query"), F.col("vector")).alias("score")
    )
    # Duplicate vectors tie, so each node needs only its first k rows, plus one in case of a self-match.
    first_members = top_k_per_group(
        graph.members.distinct().withColumn("score", F.lit(0)), "node", "vec_id", k + 1
    )
    matches = top_k_per_group(
        candidates.join(first_members.select("node", "vec_id"), "node"),
        "search",
        "vec_id",
        k + 1,
    )
    query_ids = join_on_vector(queries, searches).selectExpr(
        "search", "vec_id AS query_id"
    )
    results = top_k_per_group(
        query_ids.join(matches, "search").filter("vec_id != query_id"),
        "query_id",
        "vec_id",
        k,
    )
    return results.select("query_id", "rank", "vec_id", "score")
