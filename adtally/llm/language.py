"""Two-stage language identification: predict the language family, then the language within that family.

Both stages are one-vs-one linear SVMs over hashed byte bigrams and trigrams of the full text. They can only predict
languages seen in training, so filtering also uses an outlier score to reject texts that resemble none of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.llm.arrays import matrix_to_binary, value_lengths, concat_text_bytes
from adtally.llm.steps import (
    Columns,
    with_kernel_columns,
    map_chunks,
    share,
    text_column,
    temp_column_name,
)
from adtally.llm.svm import OneVsOneClassifier

UNDETERMINED = "und"
MIN_SCORE = 0.5

# How far, in nats, a text's mean n-gram log-likelihood may fall below that of a typical text in a language.
MAX_OUTLIER_SCORE = 1.2

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_HASH_BITS = 11
_N_FEATURES = 1 << _HASH_BITS
_NGRAM_MASKS = (0xFFFF, 0xFFFFFF)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Probability mass reserved for features not seen in a language's training examples.
_SMOOTHING_MASS = 0.01

# Twice the standard deviation of one feature's log probability. Divide by sqrt(n) for a mean over n features.
_NOISE_MARGIN = 3.0


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram distributions for outlier detection.

    Attributes:
        log_shares: Feature log probabilities, with one column per language.
        typical: The mean log-likelihood of the median training text in each language.
    """

    log_shares: np.ndarray
    typical: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, languages: np.ndarray) -> LanguageProfiles:
        """Fit the profiles from feature vectors and their language labels."""
        log_probs, baselines = [], []
        for language in np.unique(languages):
            mask = languages == language
            probs = np.einsum(
                "ij,ij,i->j", features, features, np.float32(mask / mask.sum())
            )
            log_probs.append(
                np.log((1 - _SMOOTHING_MASS) * probs + _SMOOTHING_MASS / _N_FEATURES)
            )
            baselines.append(
                np.median(
                    np.einsum("ij,ij,j->i", features, features, log_probs[-1])[mask]
                )
            )
        return cls(np.transpose(log_probs), np.array(baselines))

    def strangeness(self, features: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Return outlier scores: the log-likelihood gap to ``typical`` in the closest language, minus a noise margin."""
        return (self.typical - features**2 @ self.log_shares).min(
            axis=1
        ) - _NOISE_MARGIN / np.sqrt(n_bytes)


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (None if there was no training data) and a language classifier ``within`` each family."""

    between: OneVsOneClassifier | None
    within: Mapping[str, OneVsOneClassifier]
    habits: LanguageProfiles | None = None

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's language, confidence (the product of both stages' confidences) and outlier score."""
        languages, (scores, outlier_scores) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        if self.between is not None:
            valid_idx = np.flatnonzero(
                pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            )
            features = _extract_ngram_features(texts.take(valid_idx))
            outlier_scores[valid_idx] = self.habits.strangeness(
                features, value_lengths(texts)[valid_idx]
            )
            families, scores[valid_idx] = self.between.predict(features)
            for family, classifier in self.within.items():
                in_family = families == family
                languages[valid_idx[in_family]], confidence = classifier.predict(
                    features[in_family]
                )
                scores[valid_idx[in_family]] *= confidence
        return languages, scores.round(9), outlier_scores


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_examples`` rows, roughly balanced across languages.

    Rows with a null language or no letters are ignored, and duplicates count once. Examples are sampled by a hash
    of their text and language, so training is deterministic.
    """
    valid_docs = (
        docs.select(text_column(), F.col("lang").cast("string"))
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    valid_docs = valid_docs.withColumn("draw", F.xxhash64("text", "lang"))

    def featurize(texts: pa.Array, *labels: pa.Array) -> Columns:
        return (
            matrix_to_binary(_extract_ngram_features(texts).astype(np.float16)),
            *labels,
        )

    sampled = valid_docs.join(
        F.broadcast(_stratified_sample_keys(valid_docs, max_examples)), "draw", "semi"
    ).dropDuplicates(["draw"])
    examples = map_chunks(
        sampled.select("text", "lang", "draw"),
        featurize,
        "features BINARY, lang STRING, draw LONG",
    )
    features, languages = _collect_in_sample_order(examples.toArrow())
    pa.default_memory_pool().release_unused()
    if not len(languages):
        return LanguageModel(None, {})

    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages], object
    )
    family_classifier = OneVsOneClassifier.fit(
        features, family_labels, np.arange(len(family_labels))
    )
    language_classifiers = {
        family: OneVsOneClassifier.fit(
            features, languages, np.flatnonzero(family_labels == family)
        )
        for family in family_classifier.classes
    }
    return LanguageModel(
        family_classifier,
        language_classifiers,
        LanguageProfiles.fit(features, languages),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language of each full ``text`` and a score from 0 to 1, replacing any existing ``output_cols``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model had no training data.
    Other columns are preserved, each input row produces one output row, and identical texts get identical predictions.
    """
    outlier_col = temp_column_name()
    return _with_predictions(docs, model, *output_cols, outlier_col).drop(outlier_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    max_outlier_score: float = MAX_OUTLIER_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (by default, any trained language) with at least ``min_score``.

    Outliers that resemble none of the trained languages are dropped regardless of confidence. Raises ``ValueError``
    if ``languages`` includes one that the model was not trained on.
    """
    if unknown := set(languages or ()).difference(
        *(classifier.classes for classifier in model.within.values())
    ):
        raise ValueError(f"the model has no examples of: {', '.join(sorted(unknown))}")
    language_col, score_col, outlier_col = temp_cols = (
        temp_column_name(),
        temp_column_name(),
        temp_column_name(),
    )
    is_allowed = (
        F.col(language_col) != UNDETERMINED
        if languages is None
        else F.col(language_col).isin(*languages)
    )
    is_confident = (F.col(score_col) >= min_score) & (
        F.col(outlier_col) <= max_outlier_score
    )
    return (
        _with_predictions(docs, model, *temp_cols)
        .filter(is_allowed & is_confident)
        .drop(*temp_cols)
    )


def _with_predictions(
    docs: DataFrame,
    model: LanguageModel,
    language_col: str,
    score_col: str,
    outlier_col: str,
) -> DataFrame:
    bc_model = share(docs.sparkSession, model)
    schema = f"{language_col} STRING, {score_col} DOUBLE, {outlier_col} DOUBLE"
    return with_kernel_columns(
        docs, [text_column()], lambda texts: bc_model.value.predict(texts), schema
    )


def _collect_in_sample_order(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return features and languages sorted by ``draw``, filling rows in place to avoid an extra copy on the driver."""
    order = np.argsort(examples["draw"].to_numpy())
    features = np.empty((len(order), _N_FEATURES), np.float32)
    for row_idx, blob in zip(np.argsort(order), examples["features"]):
        features[row_idx] = np.frombuffer(blob.as_buffer(), np.float16)
    return features, examples["lang"].to_numpy()[order]


def _stratified_sample_keys(docs: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` ``draw`` hashes: the smallest in magnitude per language, in roughly equal numbers.

    Hashes are uniform, so a hash scaled by its language's row count approximates its rank, avoiding a per-language sort.
    """
    keys = docs.select("lang", "draw").distinct()
    with_counts = lookup_join(keys, keys.groupBy("lang").count(), ["lang"])
    approx_rank = F.abs(F.col("draw").cast("double")) * F.col("count") / 2.0**63
    # Without the filter, every task would emit up to `limit` rows.
    return (
        with_counts.filter(approx_rank <= 2 * limit + 100)
        .orderBy(approx_rank, "draw")
        .limit(limit)
        .select("draw")
    )


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of the relative frequencies of its hashed byte bigrams and trigrams."""
    data, offsets = concat_text_bytes(texts)
    byte_windows = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=(1,)
    ).copy()
    counts = np.zeros((len(texts), _N_FEATURES), np.float32)
    for lookahead, mask in enumerate(_NGRAM_MASKS, 1):
        buckets = (byte_windows & np.uint32(mask)) * _HASH_MULTIPLIER >> np.uint32(
            32 - _HASH_BITS
        )
        for row, start, end in zip(counts, offsets, offsets[1:]):
            row += np.bincount(buckets[start : end - lookahead], minlength=_N_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))
