"""Near-duplicate detection using a multi-index Hamming join over MinHash signatures.

1. Documents with the same shingle set are collapsed into one *node*.
2. Each node is indexed under the keys of its signature. Nodes with close signatures share at least one *bucket*.
3. Every member of a bucket is compared only with the bucket's *hub*. This connects a cluster of near duplicates of
   any size in a linear number of comparisons.
4. Some members remain *outside* their hub's component. Those whose signature may be close to another in a bucket
   are compared with the other members of the same hub. Buckets and hubs are processed in tiles of bounded size,
   and candidate pairs stay local to a tile: it returns only nodes, or the edges that merge components.

A pair is linked only after its full shingle sets have been compared, and skipped only if it is already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.llm.arrays import matrix_to_binary, binary_to_matrix
from adtally.llm.components import connected_components
from adtally.llm.minhash import SYMBOL, MinHash, ShingleSetIndex
from adtally.llm.steps import (
    Columns,
    SaveFn,
    iter_chunks,
    save_result,
    map_chunks,
    filter_by_ids,
    text_column,
    temp_column_name,
    workspace,
)
from adtally.llm.tiles import TILE_CAPACITY, map_tiles

_PAIR_SCHEMA = "first LONG, second LONG"

# Approximate number of nodes on each side of a tile; fewer if their texts are long.
TILE_SIDE = 1024


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the smallest id reachable through near-duplicate edges, and the document with that id is
    kept. Words are compared after ASCII lowercasing, and texts are never truncated.

    A null text, or one without words, has no shingles and no edges. A row with a null id has no edges or component
    and is kept. Rows that share an id each get an output row, and those with words are linked regardless of their
    text. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(text_column(), F.col("doc_id").cast("long"))
    with workspace(docs.sparkSession, "near-duplicates") as save:
        schema = "doc_id LONG, n_shingles LONG, digest BINARY, signature BINARY"
        sketches = save(map_chunks(texts, partial(_sketch, minhash), schema))
        linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        nodes = save(
            linkable.groupBy("digest", "n_shingles", "signature").agg(
                F.min("doc_id").alias("node")
            )
        )

        members = _bucket_members(nodes, minhash, save)
        hub_pairs = save(
            members.groupBy("node", "hub").agg(F.max("count").alias("count"))
        )
        candidates = save(
            _filter_by_signature(
                hub_pairs.selectExpr("node AS first", "hub AS second"), nodes, minhash
            )
        )
        roots = connected_components(
            _verify_pairs(candidates, texts, minhash, save).union(
                _link_shared_ids(linkable, nodes)
            ),
            save,
        )

        # In a bucket of two, the only pair includes the hub and has already been checked.
        classified = save(
            _classify_hub_members(hub_pairs.filter("count > 2"), roots, candidates)
        )
        unresolved = save(
            _find_unresolved_members(
                members.filter("count > 2"), classified, nodes, minhash, tile_side, save
            )
        )
        if unresolved.count():
            edges = _links_between_groups(
                unresolved, _get_node_texts(unresolved, texts, save), minhash, tile_side
            )
            roots = connected_components(roots.union(edges), save)

        digest_roots = nodes.join(roots, "node", "left").selectExpr(
            "digest", "coalesce(root, node) AS root"
        )
        component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
        result = lookup_join(sketches, digest_roots, ["digest"]).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return save_result(result, "near-duplicate-groups")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated by keeping the one whose text sorts last.
    """
    by_id = (
        near_duplicates(docs, minhash).filter("doc_id IS NOT NULL").groupBy("doc_id")
    )
    id_summary = by_id.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_ids = save_result(
        id_summary.filter("NOT kept OR n_rows > 1"), "near-duplicate-ids"
    )
    doc_id = F.col("doc_id").cast("long")
    rank_col = temp_column_name()
    duplicates = filter_by_ids(
        docs, doc_id, affected_ids.filter("kept").select("doc_id")
    )
    duplicates = duplicates.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(doc_id).orderBy(F.desc("text"))),
    )
    return filter_by_ids(docs, doc_id, affected_ids.select("doc_id"), "anti").union(
        duplicates.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def _sketch(minhash: MinHash, texts: pa.Array, doc_ids: pa.Array) -> Columns:
    sets = minhash.shingle_sets(texts)
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return (
        doc_ids,
        [len(shingles) for shingles in sets],
        digests,
        matrix_to_binary(minhash.signatures(sets)),
    )


def _link_shared_ids(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges from each id with multiple distinct shingle sets to the node of each set."""
    digests_differ = F.expr("min(xxhash64(digest)) != max(xxhash64(digest)) AS differ")
    conflicting = sketches.join(
        sketches.groupBy("doc_id").agg(digests_differ).filter("differ"),
        "doc_id",
        "semi",
    )
    return conflicting.join(nodes, "digest").select("doc_id", "node")


def _bucket_members(nodes: DataFrame, minhash: MinHash, save: SaveFn) -> DataFrame:
    """Return ``key``, ``count``, ``hub`` and ``node`` for each non-hub member of every bucket with multiple members.

    The hub is the member with the largest total bucket size, typically the original of a heavily copied document.
    """

    def build_postings(blobs: pa.Array, ids: pa.Array) -> Columns:
        keys = minhash.keys(binary_to_matrix(blobs, SYMBOL, minhash.n_hashes))
        return keys.ravel(), np.repeat(ids.to_numpy(), keys.shape[1])

    postings = map_chunks(
        nodes.select("signature", "node"), build_postings, "key LONG, node LONG"
    )
    buckets = save(postings.groupBy("key").count().filter("count > 1"))
    collisions = save(postings.join(buckets, "key"))
    weighted = lookup_join(
        collisions,
        collisions.groupBy("node").agg(F.sum("count").alias("met")),
        ["node"],
        "inner",
    )
    hubs = weighted.groupBy("key").agg(
        F.max(F.struct("met", "node"))["node"].alias("hub")
    )
    return save(
        lookup_join(collisions, hubs, ["key"], "inner")
        .filter("node != hub")
        .select("key", "count", "hub", "node")
    )


def _join_pair_columns(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` of both nodes onto each pair.

    The second node may be a hub, so it is joined last to avoid shuffling its replicated values.
    """
    for side in ("first", "second"):
        pairs = pairs.join(
            nodes.selectExpr(
                f"node AS {side}", *(f"{name} AS {side}_{name}" for name in columns)
            ),
            side,
        )
    return pairs.select(
        *(f"{side}_{name}" for name in columns for side in ("first", "second")),
        "first",
        "second",
    )


def _filter_by_signature(
    pairs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs that pass the signature distance and set size filters."""

    def filter_chunk(*columns: pa.Array) -> Columns:
        first, second = (
            binary_to_matrix(blobs, SYMBOL, minhash.n_hashes) for blobs in columns[:2]
        )
        is_candidate = minhash.plausible(
            first, second, (columns[2].to_numpy(), columns[3].to_numpy())
        )
        return [ids.filter(is_candidate) for ids in columns[4:]]

    return map_chunks(
        _join_pair_columns(pairs, nodes, "signature", "n_shingles"),
        filter_chunk,
        _PAIR_SCHEMA,
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash, save: SaveFn
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold."""

    def verify_chunk(
        first_texts: pa.Array, second_texts: pa.Array, *ids: pa.Array
    ) -> Columns:
        encoded = pa.concat_arrays([first_texts, second_texts]).dictionary_encode()
        sets = minhash.shingle_sets(encoded.dictionary)
        set_pairs = [
            (sets[first], sets[second])
            for first, second in encoded.indices.to_numpy().reshape(2, -1).T
        ]
        is_match = [
            minhash.is_similar(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
            for a, b in set_pairs
        ]
        return [side.filter(is_match) for side in ids]

    nodes = pairs.select(F.explode(F.array("first", "second")).alias("node"))
    return map_chunks(
        _join_pair_columns(pairs, save(_get_node_texts(nodes, texts, save)), "text"),
        verify_chunk,
        _PAIR_SCHEMA,
    )


def _get_node_texts(nodes: DataFrame, texts: DataFrame, save: SaveFn) -> DataFrame:
    """Look up the ``text`` of each ``node``, dropping duplicate rows."""
    node_texts = filter_by_ids(
        texts, F.col("doc_id"), save(nodes.select("node").distinct())
    )
    return node_texts.selectExpr("doc_id AS node", "text").distinct()


def _classify_hub_members(
    hub_pairs: DataFrame, roots: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Annotate each (``hub``, ``node``) pair with the node's component ``root`` and two flags.

    ``outside`` means the node is not in the hub's component. ``stranger`` means it also failed the signature
    filter against the hub.
    """
    hub_roots = roots.selectExpr("node AS hub", "root AS hub_root")
    candidates = candidates.selectExpr(
        "first AS node", "second AS hub", "true AS is_near"
    ).distinct()
    members = (
        hub_pairs.join(roots, "node", "left")
        .join(hub_roots, "hub", "left")
        .join(candidates, ["node", "hub"], "left")
    )
    members = members.withColumn("root", F.coalesce("root", "node"))
    members = members.withColumn(
        "outside", F.col("root") != F.coalesce("hub_root", "hub")
    )
    return members.selectExpr(
        "hub", "node", "root", "outside", "outside AND is_near IS NULL AS stranger"
    )


def _find_unresolved_members(
    members: DataFrame,
    classified: DataFrame,
    nodes: DataFrame,
    minhash: MinHash,
    tile_side: int,
    save: SaveFn,
) -> DataFrame:
    """Return, per ``hub``, the members that still need pairwise comparison.

    These are the ``outside`` members that may be close to another component in a bucket, plus the in-component
    members of their hubs. An outside member whose signature is close to its hub's is always included; the rest are
    outliers (``stranger``). A bucket with many outliers, such as texts that share only one passage, is searched for
    those with a close signature match. If a bucket has few outliers, all are included.
    """

    def find_close_outliers(tile: pa.Table) -> Columns:
        is_close = np.zeros(tile.num_rows, bool)
        for probe, candidates in _close_pairs(tile, tile["root"].to_numpy(), minhash):
            is_close[probe] = is_close[candidates] = True
        close_nodes = np.unique(
            tile["node"].to_numpy()[is_close & tile["outside"].to_numpy()]
        )
        return np.full_like(close_nodes, tile["hub"][0].as_py()), close_nodes

    join_keys = ["hub", "node"]
    signatures = nodes.drop("digest")
    outliers = members.join(classified.filter("stranger"), join_keys, "semi")
    noisy_buckets = (
        outliers.groupBy("key", "count")
        .agg(F.count("*").alias("n_strangers"))
        .filter("4 * n_strangers >= count")
    )
    noisy_buckets = save(noisy_buckets.select("key"))
    to_search = (
        members.join(noisy_buckets, "key", "semi")
        .join(classified, join_keys)
        .withColumn("outside", F.col("stranger"))
    )
    close_outliers = map_tiles(
        to_search,
        signatures,
        "key",
        F.lit(TILE_CAPACITY // tile_side),
        find_close_outliers,
        "hub LONG, node LONG",
    )
    sparse_outliers = outliers.join(noisy_buckets, "key", "anti")
    near_hub = classified.filter("outside AND NOT stranger")
    outside_members = save(
        close_outliers.union(sparse_outliers.select(join_keys))
        .union(near_hub.select(join_keys))
        .distinct()
    )
    inside_members = lookup_join(
        classified.filter("NOT outside"),
        outside_members.select("hub").distinct(),
        ["hub"],
        "semi",
    )
    return (
        classified.join(outside_members, join_keys, "semi")
        .unionByName(inside_members)
        .join(signatures, "node")
    )


def _links_between_groups(
    unresolved: DataFrame, texts: DataFrame, minhash: MinHash, tile_side: int
) -> DataFrame:
    """Return enough verified edges to merge all components with a matching pair, fewer per tile than it has rows."""

    def merge_components(tile: pa.Table) -> Columns:
        nodes = tile["node"].to_numpy()
        roots = tile["root"].to_numpy().copy()
        chunks = iter_chunks(tile.select(["text"]).to_batches())
        index = ShingleSetIndex(
            [
                shingles
                for (chunk_texts,) in chunks
                for shingles in minhash.shingle_sets(chunk_texts)
            ]
        )
        edges = []
        for probe, candidates in _close_pairs(tile, roots, minhash):
            matches = candidates[
                minhash.is_similar(
                    index.overlaps(probe, candidates),
                    index.sizes[probe] + index.sizes[candidates],
                )
            ]
            matched_roots, first_indices = np.unique(roots[matches], return_index=True)
            roots[np.isin(roots, matched_roots)] = roots[probe]
            edges += [(nodes[probe], node) for node in nodes[matches[first_indices]]]
        return np.array(edges, np.int64).reshape(-1, 2).T

    return map_tiles(
        unresolved,
        texts,
        "hub",
        F.col("n_shingles") + TILE_CAPACITY // tile_side,
        merge_components,
        _PAIR_SCHEMA,
    )


def _close_pairs(
    tile: pa.Table, roots: np.ndarray, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row of a tile with the rows that have a close signature and a different root.

    ``roots`` is re-read for each probe, so the caller may update it between iterations.
    """
    node, is_outside, size, is_probe = (
        tile[name].to_numpy() for name in ("node", "outside", "n_shingles", "probing")
    )
    signatures = binary_to_matrix(tile["signature"], SYMBOL, minhash.n_hashes)
    for probe in np.flatnonzero(is_probe):
        # A pair of outside members appears in both orders, so compare it only once.
        candidates = np.flatnonzero(
            ~is_probe & (roots != roots[probe]) & (~is_outside | (node > node[probe]))
        )
        close_rows = candidates[
            minhash.plausible(
                signatures[candidates],
                signatures[probe],
                (size[candidates], size[probe]),
            )
        ]
        if len(close_rows):
            yield probe, close_rows
