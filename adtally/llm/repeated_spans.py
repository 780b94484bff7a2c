"""Remove repeated spans by compacting the corpus's De Bruijn graph.

Each k-mer (a window of k words) is an *edge* from its first k - 1 words to its last k - 1. A text is therefore a path
through the graph, and a span is repeated wherever its edges are traversed more than once.

1. Paths are split into *segments*: runs of edges with the same minimizer, the minimum hash of a shorter window within
   them. Identical edges have identical minimizers, so a segment with a unique minimizer is not repeated. This rules
   out most of the corpus, at about one row per twelve words. When a text cycles through the same segment again, the
   repeats are compacted locally and only the first occurrence is passed downstream.
2. Identical segments are already repeated nonbranching paths. The graph can branch only where different segments
   share a minimizer, so only there is one copy of each distinct segment split into edges.
3. Each repeated path or edge is assigned a *witness*: the document and position of another occurrence. A join merges
   those that are adjacent at both locations into longer spans.
4. A span is removed only if its words match those at its witness's position.

Occurrences are never compared pairwise, so the cost is linear regardless of how often a span occurs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.llm.arrays import (
    value_lengths,
    mix64,
    group_indices,
    positions_in_group,
    find_runs,
)
from adtally.llm.steps import (
    Columns,
    SaveFn,
    with_kernel_columns,
    save_result,
    map_chunks,
    filter_by_ids,
    text_column,
    temp_column_name,
    workspace,
)
from adtally.llm.words import WordBatch

WINDOW_WORDS = 35

_PATH_SCHEMA = "minimizer LONG, path LONG, doc LONG, start INT, n_edges INT"
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    names: tuple[str, str] = ("n_words", "n_removed"),
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs elsewhere, including in the same text.

    All occurrences are removed, including the first, and repeats are detected on the original input. Adds the total
    and removed word counts as the columns in ``names``, replacing any existing ones; other columns are preserved.
    Words are compared without normalization and removed with their trailing whitespace, so a text without repeats
    stays byte-identical.

    A null text stays null and has no words. Texts are never truncated. Every row is treated as a document, even if its
    ``doc_id`` is null or not unique, so duplicate rows count as repeats of each other. Empty input yields empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    doc_col = temp_column_name()
    spans_col = temp_column_name()
    with workspace(docs.sparkSession, "repeated-spans") as save:
        spans_by_doc = save_result(
            _find_repeated_spans(
                docs.select(text_column(), _doc_key().alias("doc")), window, save
            ),
            "spans",
        )
    docs_with_spans = docs.join(
        spans_by_doc.toDF(doc_col, spans_col), _doc_key() == F.col(doc_col), "left"
    )
    deduplicated = with_kernel_columns(
        docs_with_spans,
        [text_column(), F.col(spans_col)],
        _remove_verified_spans,
        f"text STRING, {names[0]} LONG, {names[1]} LONG",
    )
    return deduplicated.drop(doc_col, spans_col)


def _doc_key() -> Column:
    """Return a surrogate document key that tolerates null and duplicate ids."""
    return F.xxhash64("doc_id", F.col("text").cast("string"))


def _find_repeated_spans(texts: DataFrame, window: int, save: SaveFn) -> DataFrame:
    """Return the ``spans`` of each ``doc`` with repeats: ``start``, ``length`` and the witness's ``digest``."""
    all_segments = save(
        map_chunks(texts, partial(_segments, window), f"{_PATH_SCHEMA}, shift INT")
    )
    segments = all_segments.filter("shift = 0").drop("shift")
    cycles = all_segments.filter("shift != 0")
    minimizers = segments.groupBy("minimizer").agg(
        F.count("*").alias("n"), F.expr("min(path) < max(path) AS forks")
    )
    candidates = save(
        segments.join(save(minimizers.filter("n > 1").drop("n")), "minimizer")
    )
    # Duplicate rows have the same document key and positions, so deduplicate only after they have been counted.
    paths = save(_with_witness(candidates).distinct())

    branching_paths = paths.filter("forks AND is_first").withColumn(
        "settled", F.col("witness_doc").isNotNull()
    )
    branching_paths = _join_positions_to_text(
        texts,
        branching_paths.select("doc", "start", "n_edges", "minimizer", "settled"),
        save,
    )
    edges = save(
        map_chunks(
            branching_paths,
            partial(_split_into_edges, window),
            f"{_PATH_SCHEMA}, settled BOOLEAN",
        )
    )
    # Edges of a fully repeated path serve only as witnesses, so matches never overlap.
    matches = paths.drop("forks").unionByName(
        _with_witness(edges).filter("NOT settled").drop("settled")
    )
    matches = matches.filter("witness_doc IS NOT NULL").select(
        "doc", "start", "n_edges", "witness_doc", "witness_start"
    )
    cycles = cycles.selectExpr(
        "doc", "start", f"n_edges + {window - 1}", "doc AS witness_doc", "start + shift"
    )
    spans = save(_merge_into_spans(save(matches), window).union(cycles))

    witness_positions = spans.selectExpr(
        "witness_doc AS doc", "witness_start AS start", "length"
    )
    digests = map_chunks(
        _join_positions_to_text(texts, witness_positions, save),
        _witness_digests,
        "witness_doc LONG, witness_start INT, length INT, digest BINARY",
    )
    spans = spans.join(digests, ["witness_doc", "witness_start", "length"])
    return spans.groupBy("doc").agg(
        F.collect_list(F.struct("start", "length", "digest")).alias("spans")
    )


def _join_positions_to_text(
    texts: DataFrame, positions: DataFrame, save: SaveFn
) -> DataFrame:
    """Return ``text``, ``doc`` and its distinct positions as ``places``, an array bounded by the text's length.

    A single shuffle on ``doc`` serves both the deduplication and the join.
    """
    positions_by_doc = save(
        positions.groupBy("doc").agg(
            F.collect_set(F.struct(*positions.drop("doc").columns)).alias("places")
        )
    )
    matched_texts = filter_by_ids(
        texts.dropDuplicates(["doc"]), F.col("doc"), positions_by_doc.select("doc")
    )
    return matched_texts.join(positions_by_doc, "doc").select("text", "doc", "places")


def _with_witness(occurrences: DataFrame) -> DataFrame:
    """Flag each path's first occurrence with ``is_first`` and add another occurrence's position, or null if none exists."""
    position = F.struct("doc", "start")
    join_keys = ["minimizer", "path"]
    path_stats = occurrences.groupBy("path", "minimizer").agg(
        F.count("*").alias("n"),
        F.min(position).alias("earliest"),
        F.max(position).alias("latest"),
    )
    is_first = position == F.col("earliest")
    witness = F.when(
        F.col("n") > 1, F.when(is_first, F.col("latest")).otherwise(F.col("earliest"))
    )
    return lookup_join(occurrences, path_stats, join_keys, "inner").select(
        *occurrences.columns,
        is_first.alias("is_first"),
        witness["doc"].alias("witness_doc"),
        witness["start"].alias("witness_start"),
    )


def _merge_into_spans(matches: DataFrame, window: int) -> DataFrame:
    """Merge adjacent matches into spans: ``doc``, ``start``, ``length`` in words, ``witness_doc`` and ``witness_start``.

    Two matches are adjacent if one ends at the vertex where the other starts and both have the same witness document
    and shift. The starts and ends left unmatched are the span boundaries, and are paired in sorted order.
    """
    alignment_keys = ["doc", "witness_doc", "shift"]
    matches = matches.withColumn("shift", F.col("witness_start") - F.col("start"))
    starts = matches.selectExpr(*alignment_keys, "start AS vertex", "true AS opens")
    ends = matches.selectExpr(
        *alignment_keys, "start + n_edges AS vertex", "true AS closes"
    )
    boundaries = starts.join(ends, [*alignment_keys, "vertex"], "full").filter(
        "opens IS NULL OR closes IS NULL"
    )
    span_starts, span_ends = (
        F.sort_array(F.collect_set(F.when(F.col(side), F.col("vertex"))))
        for side in ("opens", "closes")
    )
    spans = boundaries.groupBy(*alignment_keys).agg(
        span_starts.alias("head"), span_ends.alias("tail")
    )
    return spans.select(
        *alignment_keys, F.inline(F.arrays_zip("head", "tail"))
    ).selectExpr(
        "doc",
        "head AS start",
        f"tail - head + {window - 1} AS length",
        "witness_doc",
        "head + shift AS witness_start",
    )


def _segments(window: int, texts: pa.Array, docs: pa.Array) -> Columns:
    """Split each text's path wherever the minimizer position changes, so no edge repeats within a segment.

    A text's distinct segments have ``shift`` 0. The remaining rows are runs of segments that recur in the same text
    at an offset of ``shift`` words.
    """
    words = WordBatch(texts)
    seed_length = max(1, window // 3)
    edges = words.leading(np.maximum(words.counts - window + 1, 0))
    seed_hashes = words.window_hashes(seed_length)
    minimizer_idx = _sliding_argmin(seed_hashes, window - seed_length + 1)[edges]
    segment_offsets, sizes = find_runs(minimizer_idx)
    paths = np.add.reduceat(
        mix64(
            words.window_hashes(window)[edges]
            + positions_in_group(sizes).astype(np.uint64)
        ),
        segment_offsets,
    )
    text_idx = words.text_of[edges[segment_offsets]]
    minimizers = seed_hashes[minimizer_idx[segment_offsets]]
    starts = edges[segment_offsets] - words.bounds[text_idx]

    segment_shifts, distinct_idx = _nearest_repeats(text_idx, paths, starts)
    run_starts, _ = find_runs(segment_shifts + (text_idx << 32))
    is_cycle = segment_shifts[run_starts] != 0
    output_idx = np.append(distinct_idx, run_starts[is_cycle])
    n_edges = np.append(
        sizes[distinct_idx], np.add.reduceat(sizes, run_starts)[is_cycle]
    )
    shifts = np.append(
        np.zeros_like(distinct_idx), segment_shifts[run_starts[is_cycle]]
    )
    keys = minimizers[output_idx].view(np.int64), paths[output_idx].view(np.int64)
    return *keys, docs.take(text_idx[output_idx]), starts[output_idx], n_edges, shifts


def _nearest_repeats(
    text_idx: np.ndarray, paths: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's offset to its previous (or else next) duplicate in its text, and first-occurrence indices."""
    order = np.argsort(paths, kind="stable")
    is_duplicate = (np.diff(paths[order]) == 0) & (np.diff(text_idx[order]) == 0)
    earlier = order[:-1][is_duplicate]
    later = order[1:][is_duplicate]
    shifts = np.zeros_like(starts)
    shifts[earlier] = starts[later] - starts[earlier]
    shifts[later] = starts[earlier] - starts[later]
    return shifts, np.delete(np.arange(len(starts)), later)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, comparing their upper 32 bits."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)


def _flatten_positions(
    words: WordBatch, position_lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Flatten per-text position lists into text indices, batch-level start word indices and position structs."""
    text_idx = group_indices(value_lengths(position_lists))
    positions = position_lists.flatten()
    return (
        text_idx,
        words.bounds[text_idx] + positions.field("start").to_numpy(),
        positions,
    )


def _split_into_edges(
    window: int, texts: pa.Array, docs: pa.Array, segments: pa.ListArray
) -> Columns:
    """Split segments into single-edge paths."""
    words = WordBatch(texts)
    text_idx, starts, positions = _flatten_positions(words, segments)
    sizes = positions.field("n_edges").to_numpy()
    segment_idx = group_indices(sizes)
    edges = starts[segment_idx] + positions_in_group(sizes)
    text_idx = text_idx[segment_idx]
    paths = words.window_hashes(window)[edges].view(np.int64)
    minimizers, is_repeated = (
        positions.field(name).take(segment_idx) for name in ("minimizer", "settled")
    )
    return (
        minimizers,
        paths,
        docs.take(text_idx),
        edges - words.bounds[text_idx],
        np.ones_like(edges),
        is_repeated,
    )


def _span_digests(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Compute a 128-bit digest of the words in each span."""
    data, bounds = words.single_spaced()
    spans = zip(
        bounds.take(starts, mode="clip").tolist(),
        bounds.take(ends, mode="clip").tolist(),
    )
    return [xxhash.xxh3_128_digest(data[start:end]) for start, end in spans]


def _witness_digests(texts: pa.Array, docs: pa.Array, spans: pa.ListArray) -> Columns:
    words = WordBatch(texts)
    text_idx, starts, positions = _flatten_positions(words, spans)
    digests = _span_digests(
        words, starts, starts + positions.field("length").to_numpy()
    )
    return (
        docs.take(text_idx),
        positions.field("start"),
        positions.field("length"),
        digests,
    )


def _remove_verified_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    """Verify each span against its witness's digest and remove its words."""
    words = WordBatch(texts)
    _, starts, positions = _flatten_positions(words, spans)
    ends = starts + positions.field("length").to_numpy()
    expected_digests = positions.field("digest").to_pylist()
    verified = np.array(
        [
            actual == expected
            for actual, expected in zip(
                _span_digests(words, starts, ends), expected_digests
            )
        ],
        bool,
    )
    n_words = len(words.starts)
    coverage_deltas = np.bincount(
        starts[verified], minlength=n_words + 1
    ) - np.bincount(ends[verified], minlength=n_words + 1)
    is_removed = np.cumsum(coverage_deltas)[:n_words] > 0
    n_removed = np.bincount(words.text_of[is_removed], minlength=len(texts))

    cleaned_texts = texts.cast(pa.large_binary()).to_pylist()
    for text_idx in np.flatnonzero(n_removed):
        word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
        start = words.text_bounds[text_idx]
        end = words.text_bounds[text_idx + 1] - 1
        keep_mask = np.repeat(
            np.append(True, ~is_removed[word_slice]),
            np.diff(words.starts[word_slice], prepend=start, append=end),
        )
        cleaned_texts[text_idx] = words.data[start:end][keep_mask].tobytes()
    return (
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
    )
