"""Measure how term distributions differ between the sources of each language.

Each term in a language's vocabulary has a *rate* per source and for the language overall: its relative frequency with
add-one smoothing, in parts per billion, rounded down, plus one. A rate p and a reference rate q contribute
``(p - q)**2 // q`` to the chi-squared divergence. Integer arithmetic keeps the results independent of row order.

Counts are kept sparse. Every term missing from a source has that source's ``absent_rate``, so the divergence of two
sources is a baseline that assumes all counts are zero, plus a correction for each nonzero count in either source.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.llm.steps import Columns, Layout, SaveFn, save_result, workspace
from adtally.llm.terms import ALL_DOCUMENTS_TERM, term_counts

RATE_SCALE = 1_000_000_000

_GROUP_KEYS = ("lang", "source")
_TILE_KEYS = ("lang", "shard", "row", "column")
_COUNTS_PER_CHUNK = 8192


@dataclass(frozen=True)
class DivergenceConfig:
    """Reporting and partitioning options for the source comparison. Partitioning does not affect the results.

    Attributes:
        min_docs: Minimum document frequency within a language for a term to be in its vocabulary.
        top_terms: Number of terms reported per source.
        block_sources: Target number of sources per block when hash-partitioning a language's sources.
        tile_counts: Target number of counts per block in each shard when sharding a language's terms.
    """

    min_docs: int = 3
    top_terms: int = 200
    block_sources: int = 64
    tile_counts: int = 65_536

    def __post_init__(self) -> None:
        if min(self.min_docs, self.top_terms, self.block_sources, self.tile_counts) < 1:
            raise ValueError("all numbers of an audit must be positive")


def source_divergence(
    docs: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as rows with ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks every other source in the language by this source's divergence from it over the full
    vocabulary. Part ``term`` ranks the terms that are overrepresented in the source relative to its language, by
    chi-squared contribution. Ranks start at 1 in descending order of value, with ties broken by item in UTF-8 order.

    A null ``text``, ``lang`` or ``source`` is treated as empty. Sources without terms are still compared, and all pairs
    have value 0 if the language's vocabulary is empty. Duplicate rows are each counted, texts are not truncated,
    other columns are ignored, and empty input gives empty output.
    """
    with workspace(docs.sparkSession, "divergence") as save:
        counts = save(
            _filter_to_vocabulary(term_counts(docs, _GROUP_KEYS), config.min_docs)
        )
        sources = _source_totals(counts, config, save)
        rates = lookup_join(
            counts.filter(F.col("term") != ALL_DOCUMENTS_TERM),
            sources,
            _GROUP_KEYS,
            "inner",
        )
        rates = rates.withColumn(
            "rate", _smoothed_rate("n_occurrences", "source_total")
        )
        pairs = _rank_items(_score_source_pairs(rates, sources), "pair")
        terms = _rank_items(_score_overrepresented_terms(rates), "term").filter(
            F.col("rank") <= config.top_terms
        )
        return save_result(pairs.union(terms), "divergence")


def _filter_to_vocabulary(counts: DataFrame, min_docs: int) -> DataFrame:
    # Each term has only one row per source here, so frequent terms do not skew the window.
    term_window = Window.partitionBy("term", "lang")
    totals = {
        "n_in_lang": F.sum("n_occurrences").over(term_window),
        "n_docs": F.sum("n_docs").over(term_window),
    }
    vocabulary_filter = (F.col("n_docs") >= min_docs) | (
        F.col("term") == ALL_DOCUMENTS_TERM
    )
    return counts.withColumns(totals).filter(vocabulary_filter).drop("n_docs")


def _source_totals(
    counts: DataFrame, config: DivergenceConfig, save: SaveFn
) -> DataFrame:
    """Return one row per source with its totals, its language's totals, and its block assignment for tiling."""
    sources = save(
        counts.groupBy(*_GROUP_KEYS).agg(
            F.expr("sum(n_occurrences) AS source_total"), F.expr("count(*) AS n")
        )
    )
    vocabulary_term = F.nullif("term", F.lit(ALL_DOCUMENTS_TERM))
    vocabulary_sizes = counts.groupBy("lang").agg(
        F.count_distinct(vocabulary_term).alias("n_terms")
    )
    lang_totals = sources.groupBy("lang").agg(
        F.expr("sum(source_total) AS lang_total"),
        F.expr(f"ceil(count(*) / {config.block_sources}) AS n_blocks"),
    )
    source_stats = lookup_join(
        sources, lang_totals.join(vocabulary_sizes, "lang"), ["lang"]
    )
    source_stats = source_stats.withColumn(
        "block", F.expr("pmod(xxhash64(source), n_blocks)")
    )
    blocks = source_stats.groupBy("lang", "block").agg(
        F.expr(f"ceil(sum(n) / {config.tile_counts}) AS n_shards")
    )
    sharded = lookup_join(
        source_stats,
        blocks.groupBy("lang").agg(F.expr("max(n_shards) AS n_shards")),
        ["lang"],
    )
    return save(
        sharded.withColumn("absent_rate", _smoothed_rate("0", "source_total")).drop("n")
    )


def _smoothed_rate(count_sql: str, total_sql: str) -> Column:
    # Use DECIMAL because the product overflows a long once a term occurs about ten billion times.
    return F.expr(
        f"1 + CAST({count_sql} + 1 AS DECIMAL(20)) * {RATE_SCALE} DIV greatest({total_sql} + n_terms, 1)"
    )


def _score_overrepresented_terms(rates: DataFrame) -> DataFrame:
    overrepresented = rates.withColumn(
        "usual", _smoothed_rate("n_in_lang", "lang_total")
    ).filter("rate > usual")
    return overrepresented.selectExpr(
        *_GROUP_KEYS,
        "term AS item",
        "(rate - usual) * (rate - usual) DIV usual AS value",
    )


def _score_source_pairs(rates: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute pairwise source divergence. Each tile compares a row block with a column block on one shard of terms."""
    output_schema = Layout("lang STRING, source STRING, item STRING, value LONG")

    def score_tile(tile_sources: pa.Table, tile_rates: pa.Table) -> pa.Table:
        return output_schema.table(_tile_divergences(tile_sources, tile_rates))

    tiles_sql = """inline(array_distinct(flatten(transform(
        sequence(0L, n_blocks - 1),
        other -> array(named_struct('row', block, 'column', other), named_struct('row', other, 'column', block))
    ))))"""
    tile_sources = sources.withColumn(
        "shard", F.expr("explode(sequence(0L, n_shards - 1))")
    )
    tile_sources = tile_sources.selectExpr(
        *_GROUP_KEYS, "shard", tiles_sql, "block", "absent_rate", "n_terms"
    )
    tile_rates = rates.selectExpr(
        *_GROUP_KEYS,
        "pmod(xxhash64(term), n_shards) AS shard",
        tiles_sql,
        "term",
        "rate",
    )
    partial_sums = (
        tile_sources.groupBy(*_TILE_KEYS)
        .cogroup(tile_rates.groupBy(*_TILE_KEYS))
        .applyInArrow(score_tile, output_schema.spark)
    )
    return (
        partial_sums.filter("source != item")
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _tile_divergences(tile_sources: pa.Table, tile_rates: pa.Table) -> Columns:
    """Return one tile's contribution to each pair's divergence. The first shard also adds the zero-count baseline."""
    tile = tile_sources.slice(0, 1).to_pylist()[0]
    row_sources, col_sources = (
        tile_sources.filter(pc.field("block") == tile[side])
        for side in ("row", "column")
    )
    row_absent = row_sources["absent_rate"].to_numpy()
    col_absent = col_sources["absent_rate"].to_numpy()
    terms = pc.unique(tile_rates["term"])
    rates = tile_rates["rate"].to_numpy()
    term_idx = pc.index_in(tile_rates["term"], terms).to_numpy()
    row_idx, col_idx = (
        pc.index_in(tile_rates["source"], side["source"]).fill_null(-1).to_numpy()
        for side in (row_sources, col_sources)
    )
    col_rates = np.tile(col_absent.astype(np.int32), (len(terms), 1))
    col_rates[term_idx[col_idx >= 0], col_idx[col_idx >= 0]] = rates[col_idx >= 0]

    baseline = _chi_square_terms(row_absent[:, None], col_absent)
    scores = baseline * (tile["n_terms"] if tile["shard"] == 0 else 0)
    for chunk in np.array_split(
        np.arange(len(rates)), len(rates) // _COUNTS_PER_CHUNK + 1
    ):
        # Correct the baseline with the observed rates of the column sources first, then those of the row sources.
        idx = chunk[col_idx[chunk] >= 0]
        np.add.at(
            scores.T,
            col_idx[idx],
            _chi_square_terms(row_absent, rates[idx, None]) - baseline.T[col_idx[idx]],
        )
        idx = chunk[row_idx[chunk] >= 0]
        ref_rates = col_rates[term_idx[idx]]
        np.add.at(
            scores,
            row_idx[idx],
            _chi_square_terms(rates[idx, None], ref_rates)
            - _chi_square_terms(row_absent[row_idx[idx], None], ref_rates),
        )
    rows, columns = np.indices(scores.shape).reshape(2, scores.size)
    names = (
        side["source"].take(idx).combine_chunks()
        for side, idx in ((row_sources, rows), (col_sources, columns))
    )
    return [tile["lang"]] * scores.size, *names, scores.ravel()


def _chi_square_terms(rates: np.ndarray, ref_rates: np.ndarray) -> np.ndarray:
    return (rates - ref_rates) ** 2 // ref_rates


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
