"""Exact top-k inner-product search by columnar branch and bound (after BOND, de Vries et al., 2002).

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks (a tile) is one unit of
work. Within a tile, candidates are stored in a columnar layout and scores are accumulated a few dimensions at a
time. The contribution of the remaining dimensions is bounded by the product of the two remaining norms, so after each
step the pairs that cannot reach their query's k-th best score are pruned and the rest are compacted.

Candidate blocks are sorted by descending norm and searched in batches of increasing size. A query's k-th best score
so far is its score threshold (the ``floor`` column) for the next batch. Blocks whose norms are all too small to reach
the threshold are skipped, and the others return only candidates that reach it. The number of intermediate rows per
query therefore grows with the number of batches, not the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adtally.functions.frames import lookup_join, create_literal_df
from adtally.llm.arrays import value_lengths, find_runs
from adtally.llm.steps import Layout, save_result, workspace
from adtally.llm.vectors import (
    vectors_to_matrix,
    top_k_per_group,
    top_k_indices,
    assign_block,
    inner_product,
    is_finite,
)

_DIMENSIONS_PER_STEP = 8
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 1024

# Candidates are range-partitioned by norm into at most this many bands, then assigned to blocks by id within each.
_N_NORM_BANDS = 32

# Each batch has this many times as many blocks as the previous one.
_BATCH_GROWTH_FACTOR = 8

# Below this fraction of unpruned pairs, scoring them individually is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 1 / 16

# Bounds are relaxed by this fraction of the maximum possible score, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9

# Added to squared norms so that they remain upper bounds when squares underflow.
_MIN_SQUARED_NORM = 1e-300

# Integer scores saturate at plus or minus this value, as floating-point scores do at infinity.
_INT64_MAX = 2**63 - 1


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 20,
    block_rows: int = 32_768,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and
    ties go to the smaller id. Scores are exact longs if both inputs hold integers, and doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. All others are searched
    regardless of magnitude, and the search fails only if a score in the result overflows its type. Shorter vectors
    are zero-padded. Duplicate candidates are not deduplicated, queries that share an id are ranked together,
    and an empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (candidates, queries)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type, score_limit = (
        ("LONG", _INT64_MAX) if is_integral else ("DOUBLE", float("inf"))
    )
    spark = candidates.sparkSession
    schema = f"query_id LONG, vec_id LONG, score {score_type}"
    n_cores = spark.sparkContext.defaultParallelism
    with workspace(spark, "exact-search") as save:
        candidates, queries = save(_prepare_vectors(candidates)), save(
            _prepare_vectors(queries)
        )
        bands = NormBands.of(candidates, block_rows, n_cores)
        n_query_blocks = ceil(queries.count() / block_queries)
        top_k = create_literal_df(spark, f"{schema}, rank INT")
        for batch in bands.waves():
            top_k = save(top_k) if batch.start else top_k
            thresholds = top_k.where(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "double(score) AS floor"
            )
            batch_queries = bands.visits(
                lookup_join(queries, thresholds, ["vec_id"]), batch
            )
            n_grid_rows = max(n_query_blocks, ceil(n_cores / len(batch)))
            matches = _search_tiles(
                batch_queries,
                bands.members(candidates, batch),
                n_grid_rows,
                k,
                Layout(schema),
            )
            top_k = top_k_per_group(
                top_k.drop("rank").union(matches), "query_id", "vec_id", k
            )
        top_k = save_result(top_k, "exact-neighbours")
    overflow = F.raise_error(
        F.format_string(
            "the score of query %d and vector %d overflows", "query_id", "vec_id"
        )
    )
    score = (
        F.when(F.abs("score") < score_limit, F.col("score"))
        .otherwise(overflow)
        .alias("score")
    )
    return top_k.select("query_id", "rank", "vec_id", score)


def quantize_embeddings(vectors: DataFrame, scale: int) -> DataFrame:
    """Replace each component x of ``embedding`` with floor(scale * x). Non-finite vectors become null."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.withColumn(
        "embedding", F.when(is_finite(F.col("embedding")), quantized)
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")
    )
    df = df.where(F.col("vec_id").isNotNull() & is_finite(vector))
    return df.withColumn(
        "norm", F.sqrt(inner_product(vector, vector) + _MIN_SQUARED_NORM)
    )


@dataclass(frozen=True)
class NormBands:
    """Partitions candidates by norm into blocks, which form the columns of the tile grid.

    Attributes:
        bands: Each band's minimum norm, maximum norm and grid columns, in descending order of norm.
        n_columns: Total number of grid columns.
    """

    bands: list[tuple[float, float, range]]
    n_columns: int

    @classmethod
    def of(cls, candidates: DataFrame, block_rows: int, min_bands: int) -> NormBands:
        """Build bands from the quantiles of ``norm``. A band skewed by equal norms gets as many columns as it needs."""
        n_bands = min(
            max(ceil(candidates.count() / block_rows), min_bands), _N_NORM_BANDS
        )
        boundaries = candidates.approxQuantile(
            "norm", [i / n_bands for i in range(n_bands)], 0.1 / n_bands
        )
        band = sum(
            ((F.col("norm") < boundary).cast("int") for boundary in boundaries[1:]),
            F.lit(0),
        ).alias("band")
        band_stats = candidates.groupBy(band).agg(
            F.min("norm"), F.max("norm"), F.count("*")
        )
        bands, n_columns = [], 0
        for _, min_norm, max_norm, size in sorted(band_stats.collect()):
            start = n_columns
            n_columns = n_columns + ceil(size / block_rows)
            bands.append((min_norm, max_norm, range(start, n_columns)))
        return cls(bands, n_columns)

    def waves(self) -> Iterator[range]:
        """Yield all grid columns in consecutive batches of increasing size."""
        start, size = 0, 1
        while start < self.n_columns:
            yield range(start, min(start + size, self.n_columns))
            start = start + size
            size = size * _BATCH_GROWTH_FACTOR

    def members(self, candidates: DataFrame, batch: range) -> DataFrame:
        """Return the candidates in ``batch``, each with its grid ``column``."""
        column_by_band = (
            F.when(
                F.col("norm") >= min_norm,
                columns.start + assign_block("vec_id", len(columns)),
            )
            for min_norm, _, columns in self.bands
        )
        return candidates.withColumn("column", F.coalesce(*column_by_band)).where(
            F.col("column").between(batch[0], batch[-1])
        )

    def visits(self, queries: DataFrame, batch: range) -> DataFrame:
        """Replicate each query to every grid ``column`` in ``batch`` that its threshold, if any, does not prune."""
        pruned_starts = (
            F.when(
                F.col("norm") * max_norm * (1 + _BOUND_TOLERANCE) < F.col("floor"),
                columns.start,
            )
            for _, max_norm, columns in self.bands
        )
        last = (F.least(*pruned_starts, F.lit(batch.stop)) - 1).cast("long")
        return queries.where(last >= batch.start).withColumn(
            "column", F.explode(F.sequence(F.lit(batch.start), last))
        )


def _search_tiles(
    queries: DataFrame, candidates: DataFrame, n_grid_rows: int, k: int, schema: Layout
) -> DataFrame:
    """Partition queries into grid rows and return, per tile, each query's top ``k`` candidates at or above ``floor``."""
    dtype = schema.arrow.field("score").type.to_pandas_dtype()

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not candidate_table.num_rows:
            return schema.arrow.empty_table()
        candidate_table = candidate_table.sort_by("vec_id")
        width = max(
            1,
            *(
                value_lengths(table["embedding"]).max()
                for table in (query_table, candidate_table)
            ),
        )
        block = VerticalBlock(
            candidate_table["vec_id"].to_numpy(),
            vectors_to_matrix(candidate_table["embedding"], width, dtype),
        )
        results = []
        for chunk in query_table.to_batches(_QUERIES_AT_ONCE):
            vectors = vectors_to_matrix(chunk["embedding"], width, dtype)
            thresholds = chunk["floor"].fill_null(-np.inf).to_numpy()
            results.append(
                schema.batch(
                    block.search(chunk["vec_id"].to_numpy(), vectors, k, thresholds)
                )
            )
        return pa.Table.from_batches(results)

    all_grid_rows = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_grid_rows - 1)))
    tiled_queries = queries.select(
        "vec_id",
        "embedding",
        "floor",
        "column",
        assign_block("vec_id", n_grid_rows).alias("row"),
    )
    tiled_candidates = candidates.select(
        "vec_id", "embedding", "column", all_grid_rows.alias("row")
    )
    return (
        tiled_queries.groupBy("row", "column")
        .cogroup(tiled_candidates.groupBy("row", "column"))
        .applyInArrow(search_tile, schema.spark)
    )


class VerticalBlock:
    """A block of candidates sorted by id, in columnar layout. ``products`` counts the multiplications performed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.products = 0
        self._columns = np.ascontiguousarray(vectors.T, np.float64)
        self._remaining = _remaining_norms(self._columns)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, candidate ids and scores for each query's top ``k`` candidates at or above its threshold."""
        query_idx = np.empty(0, int)
        candidate_idx = np.empty(0, int)
        scores = np.empty(0, queries.dtype)
        kth_best = np.full(len(queries), thresholds, np.float64)
        # Start with small chunks if any threshold is missing, since nothing can be pruned until there is one.
        start = 0
        size = k + 1 if np.isneginf(kth_best).any() else _CANDIDATES_AT_ONCE
        while start < len(self.ids):
            rows, columns = self._survivors(
                queries.T.astype(np.float64), slice(start, start + size), kth_best
            )
            not_self = query_ids[rows] != self.ids[columns]
            rows, columns = rows[not_self], columns[not_self]
            exact_scores = _row_products(queries[rows], self.vectors[columns])
            query_idx = np.append(query_idx, rows)
            candidate_idx = np.append(candidate_idx, columns)
            scores = np.append(scores, exact_scores)
            selected = np.flatnonzero(scores >= kth_best[query_idx])
            selected = selected[
                top_k_indices(
                    query_idx[selected], candidate_idx[selected], scores[selected], k
                )
            ]
            query_idx = query_idx[selected]
            candidate_idx = candidate_idx[selected]
            scores = scores[selected]
            starts, sizes = find_runs(query_idx)
            kth_best[query_idx[starts[sizes == k]]] = scores[starts[sizes == k] + k - 1]
            start = start + size
            size = min(2 * size, _CANDIDATES_AT_ONCE)
        return query_ids[query_idx], self.ids[candidate_idx], scores

    def _survivors(
        self, queries: np.ndarray, chunk: slice, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the unpruned pairs in ``chunk``. A NaN bound never prunes."""
        query_norms = _remaining_norms(queries)
        candidate_norms = self._remaining
        thresholds = (
            thresholds
            - _BOUND_TOLERANCE * query_norms[0] * candidate_norms[0, chunk].max()
        )
        steps = enumerate(
            (
                slice(i, i + _DIMENSIONS_PER_STEP)
                for i in range(0, len(queries), _DIMENSIONS_PER_STEP)
            ),
            1,
        )

        partial_scores = 0.0
        for step, dimensions in steps:
            partial_scores = (
                partial_scores
                + queries[dimensions].T @ self._columns[dimensions, chunk]
            )
            self.products += partial_scores.size * len(queries[dimensions])
            unpruned = ~(
                partial_scores
                + np.outer(query_norms[step], candidate_norms[step, chunk])
                < thresholds[:, None]
            )
            if np.count_nonzero(unpruned) < _SPARSE_THRESHOLD * unpruned.size:
                break
        rows, columns = np.nonzero(unpruned)
        partial_scores = partial_scores[rows, columns]
        columns = columns + chunk.start
        for step, dimensions in steps:
            partial_scores += (
                queries[dimensions, rows] * self._columns[dimensions, columns]
            ).sum(axis=0)
            self.products += partial_scores.size * len(queries[dimensions])
            unpruned = ~(
                partial_scores
                + query_norms[step, rows] * candidate_norms[step, columns]
                < thresholds[rows]
            )
            rows = rows[unpruned]
            columns = columns[unpruned]
            partial_scores = partial_scores[unpruned]
        return rows, columns


def _row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, saturating at the limits of the score type on overflow."""
    scores = (left * right).sum(axis=1)
    if scores.dtype.kind == "f":
        return np.where(np.isnan(scores), np.inf, scores)
    magnitudes = np.einsum(
        "ij,ij->i", np.abs(left, dtype=float), np.abs(right, dtype=float)
    )
    for i in np.flatnonzero(magnitudes > _INT64_MAX / 2):
        exact_score = sum(x * y for x, y in zip(left[i].tolist(), right[i].tolist()))
        scores[i] = min(max(exact_score, -_INT64_MAX), _INT64_MAX)
    return scores


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Return each vector's norm over its remaining dimensions, for every number of completed steps from zero to all."""
    sq_norms = (
        np.add.reduceat(columns**2, np.arange(0, len(columns), _DIMENSIONS_PER_STEP))
        + _MIN_SQUARED_NORM
    )
    return np.sqrt(
        np.cumsum(np.vstack([sq_norms, np.zeros(columns.shape[1])])[::-1], axis=0)[::-1]
    )
