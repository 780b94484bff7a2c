"""PCA whitening: transforming embeddings into uncorrelated components with unit variance.

The first pass estimates the mean and the second sums the outer products of the centred vectors. Each task emits one
upper triangle of partial sums, regardless of its row count, and only the total is collected to the driver, where
:mod:`~adtally.llm.eigen` decomposes it. Applying the model requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adtally.llm.arrays import to_list_array, value_lengths
from adtally.llm.eigen import eigenpairs
from adtally.llm.steps import (
    Columns,
    Layout,
    with_kernel_columns,
    iter_chunks,
    map_chunks,
    share,
)
from adtally.llm.vectors import vectors_to_matrix, is_finite


@dataclass(frozen=True)
class ShiftedMean:
    """The mean of ``n`` vectors, stored as an approximation ``origin`` and a residual ``excess = sum - n * origin``.

    The split preserves precision far from zero. For integer vectors both parts are integers, exact up to 2**53.
    """

    n: int
    origin: np.ndarray
    excess: np.ndarray

    def subtracted_from(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row."""
        return vectors - self.origin - self.excess / max(self.n, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model. Its size depends only on the dimensionality of the vectors.

    Attributes:
        components: Unit eigenvectors of the covariance as columns, in descending order of eigenvalue.
        variances: The corresponding eigenvalues.
        total_variance: The trace of the covariance, which includes the discarded components.
    """

    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centre each row, project it onto the components and scale to unit variance."""
        return self.centre.subtracted_from(vectors) @ (
            self.components / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder as one Parquet row, so later vectors can be projected into the same space."""
        record = vars(self.centre) | {
            "variances": self.variances,
            "total_variance": self.total_variance,
        }
        record["components"] = self.components.ravel()
        spark.createDataFrame(pa.Table.from_pylist([record])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by :meth:`save`. The round trip is bit-exact."""
        (row,) = spark.read.parquet(path).toArrow().to_pylist()
        origin, residual, variances = (
            np.array(row[name]) for name in ("origin", "excess", "variances")
        )
        components = np.reshape(row["components"], (len(origin), len(variances)))
        return cls(
            ShiftedMean(row["n"], origin, residual),
            components,
            variances,
            row["total_variance"],
        )


def fit_whitening(df: DataFrame, n_components: int | None = None) -> WhiteningModel:
    """Fit the top ``n_components`` (default: all) to the population covariance of the ``embedding`` column.

    Vectors that are null or have a null or non-finite entry are ignored, shorter ones are zero-padded, and duplicates
    are all counted. Zero-variance directions cannot be whitened and are dropped, so an empty table or a single vector
    yields no components. For repeated eigenvalues, the choice of orthogonal components is arbitrary.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be positive")
    mean, covariance = mean_and_covariance(df)
    variances, components = eigenpairs(covariance)
    return WhiteningModel(
        mean,
        components[:, :n_components],
        variances[:n_components],
        float(np.trace(covariance)),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, output_col: str = "whitened"
) -> DataFrame:
    """Add the whitened ``embedding`` as an array of doubles in ``output_col``, replacing any column with that name.

    The result is null if the vector is null or has a null or non-finite entry. Vectors are zero-padded or truncated
    to the model's dimensionality. All rows and other columns are preserved.
    """
    broadcast_model = share(df.sparkSession, model)
    n_dims = len(model.centre.origin)

    def project(embeddings: pa.Array) -> Columns:
        whitened = broadcast_model.value.apply(vectors_to_matrix(embeddings, n_dims))
        rows = to_list_array(
            whitened.ravel(), np.full(len(whitened), whitened.shape[1])
        )
        return [
            pa.ListArray.from_arrays(
                rows.offsets, rows.values, mask=embeddings.is_null()
            )
        ]

    valid_embedding = F.when(
        is_finite(F.col("embedding")), F.slice("embedding", 1, n_dims)
    )
    return with_kernel_columns(
        df, [valid_embedding], project, f"{output_col} ARRAY<DOUBLE>"
    )


def identity_error(df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if it is empty.

    This measures rounding error on the training vectors, and drift on any others.
    """
    _, covariance = mean_and_covariance(whiten(df, model, "embedding"))
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def mean_and_covariance(df: DataFrame) -> tuple[ShiftedMean, np.ndarray]:
    """Compute the mean and population covariance of the finite vectors in ``embedding``. Scans the input twice."""
    finite_df = df.select("embedding").filter(is_finite(F.col("embedding")))
    origin = _approximate_mean(finite_df)
    if isinstance(finite_df.schema[0].dataType.elementType, IntegralType):
        origin = np.rint(origin)
    products = _sum_outer_products(finite_df, origin)
    if not np.isfinite(products).all():
        raise OverflowError("the covariance of these vectors is too large for a double")
    n = round(products[-1, -1])
    residual = products[-1, :-1]
    divisor = max(products[-1, -1], 1)
    return (
        ShiftedMean(n, origin, residual),
        (products[:-1, :-1] - np.outer(residual, residual) / divisor) / divisor,
    )


def _approximate_mean(df: DataFrame) -> np.ndarray:
    def sum_chunk(embeddings: pa.Array) -> Columns:
        totals = np.append(
            len(embeddings),
            vectors_to_matrix(embeddings, value_lengths(embeddings).max()).sum(axis=0),
        )
        return np.arange(len(totals)), totals

    n, *totals = _merge_partial_sums(
        map_chunks(df, sum_chunk, "cell LONG, total DOUBLE"), min_size=1
    )
    return np.array(totals) / max(n, 1)


def _sum_outer_products(df: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Sum the outer products of the vectors, after subtracting ``origin`` from each and appending a 1."""
    output_schema = Layout("cell LONG, total DOUBLE")
    size = len(origin) + 1

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for (embeddings,) in iter_chunks(batches):
            centred = np.column_stack(
                [
                    vectors_to_matrix(embeddings, len(origin)) - origin,
                    np.ones(len(embeddings)),
                ]
            )
            products += centred.T @ centred
        cells = np.flatnonzero(np.triu(products))
        yield output_schema.batch([cells, products.ravel()[cells]])

    upper = _merge_partial_sums(
        df.mapInArrow(accumulate_products, output_schema.spark), size * size
    ).reshape(size, size)
    return upper + np.triu(upper, 1).T


def _merge_partial_sums(partial_sums: DataFrame, min_size: int) -> np.ndarray:
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["total"].to_numpy(), min_size
    ).astype(np.float64)
