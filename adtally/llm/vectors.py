"""Shared helpers for vector search."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.arrays import value_lengths, positions_in_group, find_runs

_CHUNK_ROWS = 1 << 18


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def inner_product(left: Column, right: Column) -> Column:
    """Compute the inner product in double precision, summing in order. The shorter vector is zero-padded."""
    products = F.zip_with(
        left,
        right,
        lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0)),
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def join_on_vector(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``vector``, using its hash as the leading join key because sorting by arrays is slow."""
    digest = F.xxhash64(F.col("vector").cast("array<double>"))
    left_df, right_df = (df.withColumn("digest", digest) for df in (left_df, right_df))
    return left_df.join(right_df, ["digest", "vector"], how).drop("digest")


def assign_block(id_col: str, n_blocks: int | Column) -> Column:
    """Hash-partition ids evenly into blocks, regardless of any pattern in their values."""
    return F.pmod(F.xxhash64(id_col), F.lit(n_blocks))


def top_k_per_group(df: DataFrame, group_col: str, item_col: str, k: int) -> DataFrame:
    """Return each group's top ``k`` rows by ``score``, with a 1-based ``rank``. Ties go to the smaller ``item_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a large group is never shuffled in full.
    """
    window = Window.partitionBy(group_col).orderBy(F.desc("score"), item_col)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padded to ``n_dims`` columns."""
    matrix = np.zeros((len(vectors), n_dims), dtype)
    matrix[np.arange(n_dims) < value_lengths(vectors)[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def top_k_indices(
    groups: np.ndarray, items: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the entries that :func:`top_k_per_group` would keep, ordered by group and rank."""
    order = np.lexsort((items, -scores, groups))
    return order[positions_in_group(find_runs(groups[order])[1]) < k]


def top_k_distinct(
    chunks: Iterable[Sequence[np.ndarray]], n_groups: int, k: int
) -> list[np.ndarray]:
    """Return each group's top ``k`` distinct items, ordered by group and rank. Duplicates keep their first occurrence.

    Each chunk holds parallel arrays of group ids (below ``n_groups``), items, scores and any extra values. Chunks are
    merged incrementally.
    """
    buffered = []
    n_pending = 0
    thresholds = np.full(n_groups, -np.inf)
    for chunk in chunks:
        is_candidate = ~(chunk[2] < thresholds[chunk[0]])
        buffered.append([array[is_candidate] for array in chunk])
        n_pending += np.count_nonzero(is_candidate)
        if n_pending > max(_CHUNK_ROWS, 2 * n_groups * k):
            buffered, n_pending = [merged := _merged(buffered, k)], 0
            thresholds = kth_scores(merged[0], merged[2], n_groups, k)
    return _merged(buffered, k)


def kth_scores(
    groups: np.ndarray, scores: np.ndarray, n_groups: int, k: int
) -> np.ndarray:
    """Return each group's ``k``-th score, or ``-inf`` if it has fewer. Inputs must be sorted by group and rank."""
    result = np.full(n_groups, -np.inf)
    is_kth = positions_in_group(find_runs(groups)[1]) == k - 1
    result[groups[is_kth]] = scores[is_kth]
    return result


def _merged(chunks: Sequence[Sequence[np.ndarray]], k: int) -> list[np.ndarray]:
    groups, items, scores, *_ = columns = [
        np.concatenate(arrays) for arrays in zip(*chunks)
    ]
    _, first_indices = np.unique(
        groups.astype(np.int64) * (int(items.max(initial=0)) + 1) + items,
        return_index=True,
    )
    order = first_indices[np.lexsort((-scores[first_indices], groups[first_indices]))]
    top_indices = order[positions_in_group(find_runs(groups[order])[1]) < k]
    return [column[top_indices] for column in columns]
