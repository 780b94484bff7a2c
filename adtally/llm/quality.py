"""A quality classifier: random-indexing word vectors pooled per document, then a calibrated two-layer network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import matrix_to_binary, binary_to_matrix
from adtally.llm.network import Network, fit_network
from adtally.llm.steps import (
    Columns,
    with_kernel_columns,
    map_chunks,
    share,
    text_column,
    temp_column_name,
)
from adtally.llm.word_vectors import N_FEATURES, WordVectors, learn_word_vectors

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Quality model that scores a text using only its words. It is about 5 MB regardless of the training data.

    ``can_filter`` is true if the training set contained both classes and the model accepts at least one positive example.
    """

    vectors: WordVectors
    network: Network
    can_filter: bool

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1, rounded so that identical texts get identical scores."""
        return self.network.probabilities(self.vectors.pool(texts)).round(9)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> QualityModel:
    """Train word vectors on all ``docs`` and the network on at most ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``quality``. Labels other than 0 or 1, or with a null or unmatched id, are
    ignored. If an id has several labels, the minimum is used. Examples are sampled by hash, so training is
    deterministic. Unless both classes are present, every text gets the same score.
    """
    texts = docs.select(text_column(), "doc_id")
    vectors = learn_word_vectors(texts)
    broadcast_vectors = share(docs.sparkSession, vectors)

    def extract_features(texts: pa.Array, quality: pa.Array) -> Columns:
        return matrix_to_binary(broadcast_vectors.value.pool(texts)), quality

    valid_labels = labels.select("doc_id", F.col("quality").try_cast("double")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(texts, "doc_id", "semi")
    )
    # Hashes are uniform, so they approximate ranks. Without the prefilter, every task would shuffle `max_examples` rows.
    approx_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * valid_labels.count()
    sampled_labels = (
        valid_labels.filter(approx_rank <= 2 * max_examples + 100)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "text", "quality"
    )
    examples = map_chunks(labelled, extract_features, "features BINARY, quality DOUBLE")
    # Reapply the limit because many rows may share an id.
    examples = (
        examples.orderBy(F.xxhash64("features"), "quality")
        .limit(max_examples)
        .toArrow()
    )
    features = binary_to_matrix(examples["features"], np.float64, N_FEATURES)
    quality = examples["quality"].to_numpy()
    network = fit_network(features, quality)
    has_true_positive = (
        network.probabilities(features[quality == 1]) >= MIN_SCORE
    ).any()
    return QualityModel(vectors, network, bool(has_true_positive and not quality.all()))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a quality score from 0 to 1 for the full ``text``, preserving other columns.

    A null text is scored as an empty one. Returns one row per input row, and identical texts get identical scores.
    """
    broadcast_model = share(docs.sparkSession, model)
    return with_kernel_columns(
        docs,
        [text_column()],
        lambda texts: [broadcast_model.value.scores(texts)],
        f"{output_col} DOUBLE",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )
