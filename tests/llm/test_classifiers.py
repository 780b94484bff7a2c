"""Tests for the quality and language classifiers: held-out accuracy and edge-case handling."""

from collections import Counter
from itertools import combinations
from math import exp, log1p, sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally.llm.language import (
    _extract_ngram_features,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from adtally.llm.network import fit_temperature, fit_network, sigmoid
from adtally.llm.plans import language_predictions, quality_scores
from adtally.llm.quality import drop_low_quality, fit_quality_model, score_quality
from adtally.llm.svm import OneVsOneClassifier
from adtally.llm.word_vectors import DIMENSIONS, learn_word_vectors
from tests.llm.corpus import DOCS_SCHEMA, table, add_extra_columns

LABELS_SCHEMA = "doc_id LONG, quality INT"

# Synthetic languages with real language codes. The da/sv and es/pt pairs each differ by only one syllable.
SYLLABLES = {
    "da": "ska ren hol vej",
    "sv": "ska ren hol väg",
    "es": "ma ri to ción",
    "pt": "ma ri to ção",
    "xx": "ку ля ми но",
}


def generate_text(rng, language, n_words=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def test_word_vectors_reflect_context_and_are_independent_of_partitioning(spark):
    texts = ["the cat sleeps", "the dog sleeps", "seven over nine", None] * 5
    single_partition, multi_partition = (
        learn_word_vectors(table(spark, DOCS_SCHEMA, enumerate(texts), n))
        for n in (1, 4)
    )
    cat, dog, over = single_partition.pool(pa.array(["cat", "dog", "over"]))[
        :, :DIMENSIONS
    ]
    assert cat @ dog > cat @ over + 0.3
    assert np.array_equal(single_partition.table, multi_partition.table)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1200, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:800], labels[:800])
    assert np.mean((network.probabilities(points[800:]) > 0.5) == labels[800:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_quality_model_is_accurate_on_held_out_documents(spark, large_sample_dir):
    scores = quality_scores(spark, large_sample_dir).toPandas()
    assert (
        len(scores)
        == pq.read_metadata(f"{large_sample_dir}/documents.parquet").num_rows
    )
    assert (scores.predicted == (scores.score >= 0.3)).all()
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{large_sample_dir}/labels.parquet").to_pandas()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.02)


def test_quality_model_handles_edge_case_rows(spark):
    rng = Random(0)
    # Odd-numbered IDs get synthetic low-quality text.
    rows = [
        (i, generate_text(rng, "da").replace(" ", "### " if i % 2 else " "))
        for i in range(80)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, rows[0][1]),
        rows[0],
        (102, generate_text(rng, "da", 150_000)),
    ]
    labels = [(i, 1 - i % 2) for i in range(60)] + [
        (1, 1),
        (61, None),
        (None, 0),
        (63, 7),
        (999, 0),
    ]
    docs = add_extra_columns(
        table(spark, DOCS_SCHEMA, rows + edge_cases), "score", "quality", "features"
    )
    model = fit_quality_model(
        docs,
        add_extra_columns(table(spark, LABELS_SCHEMA, labels), "text"),
        max_examples=50,
    )
    scored = score_quality(docs, model).select("doc_id", "score").collect()
    score_by_id = dict(scored)
    assert len(scored) == 85 and all(0 <= row.score <= 1 for row in scored)
    assert score_by_id[100] == score_by_id[101] and score_by_id[None] == score_by_id[0]
    filtered_df = drop_low_quality(docs.where("doc_id < 100"), model)
    assert filtered_df.columns == docs.columns
    assert {(row.doc_id, row.score) for row in filtered_df.collect()} == {
        (i, "extra") for i in range(0, 80, 2)
    }


def test_quality_score_is_constant_when_a_label_class_is_missing(spark, no_docs):
    docs = table(spark, DOCS_SCHEMA, [(1, "a"), (2, "b"), (3, None)])
    labels = table(spark, LABELS_SCHEMA, [(1, 1), (2, 1)])
    assert {
        row.score
        for row in score_quality(docs, fit_quality_model(docs, labels)).collect()
    } == {0.75}
    untrained_model = fit_quality_model(no_docs, labels)
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(no_docs, untrained_model).collect() == []


def test_language_model_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = language_predictions(spark, sample_dir).toPandas()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pandas()
    held_out = predictions[predictions.held_out].merge(docs)
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_language_model_handles_similar_languages_class_imbalance_and_edge_cases(spark):
    rng = Random(0)
    train_rows = [
        (generate_text(rng, language), language)
        for language in ["da"] * 300 + [*SYLLABLES] * 12
    ]
    train_rows += [
        (None, "da"),
        ("123", "yy"),
        (generate_text(rng, "xx"), None),
        *train_rows[:1] * 50,
    ]
    train_df = add_extra_columns(
        table(spark, "text STRING, lang STRING", train_rows), "draw", "place"
    )
    model = fit_language_model(train_df, max_examples=60)
    assert {
        family: list(classifier.classes) for family, classifier in model.within.items()
    } == {
        "germanic": ["da", "sv"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }
    test_rows = [
        (generate_text(rng, language), language) for language in [*SYLLABLES] * 10
    ]
    test_rows += [
        (None, "und"),
        ("", "und"),
        ("12 + 3 🙂", "und"),
        ("1 " * 9 + generate_text(rng, "pt", 150_000), "pt"),
        test_rows[0],
    ]
    docs = add_extra_columns(
        table(spark, "text STRING, truth STRING", test_rows), "lang_pred", "score"
    )
    predictions = identify_languages(docs, model).drop("text").collect()
    assert len(predictions) == len(test_rows)
    assert all(
        row.lang_pred == row.truth and (row.score == 0) == (row.truth == "und")
        for row in predictions
    )
    assert {
        row.truth for row in filter_by_language(docs, model).select("truth").collect()
    } == set(SYLLABLES)
    assert {row[1:] for row in filter_by_language(docs, model, ["sv"]).collect()} == {
        ("sv", "extra", "extra", "extra")
    }


def test_language_model_handles_zero_or_one_example(spark, no_docs):
    docs = table(spark, "text STRING, lang STRING", [("word", "en")])
    assert identify_languages(docs, fit_language_model(docs)).first()[2:] == ("en", 1.0)
    assert identify_languages(docs, fit_language_model(no_docs)).first()[2:] == (
        "und",
        0.0,
    )
    assert identify_languages(no_docs, fit_language_model(docs)).collect() == []


def test_pooling_matches_per_word_reference(spark):
    rng = Random(2)
    texts = [
        generate_text(rng, language, n_words)
        for language, n_words in (("da", 3), ("xx", 9000), ("es", 50))
    ]
    vectors = learn_word_vectors(table(spark, DOCS_SCHEMA, enumerate(texts)))
    for text, pooled in zip(texts, vectors.pool(pa.array(texts))):
        words = text.split()
        embeddings = {
            word: vectors.pool(pa.array([word]))[0, : 2 * DIMENSIONS]
            for word in set(words)
        }
        assert pooled[: 2 * DIMENSIONS] == pytest.approx(
            sum(embeddings[word] for word in words) / len(words), abs=1e-4
        )
        n_repeats = sum(word == prev_word for prev_word, word in zip(words, words[1:]))
        assert pooled[[-4, -2, -1]] == pytest.approx(
            [len(embeddings) / len(words), n_repeats / len(words), log1p(len(words))]
        )


def test_ngram_features_and_one_vs_one_predictions_match_reference():
    rng = Random(3)
    languages = np.array([*SYLLABLES] * 6, object)
    texts = [generate_text(rng, language, 5) for language in languages]
    features = _extract_ngram_features(pa.array(texts))
    classifier = OneVsOneClassifier.fit(features, languages, np.arange(20))
    for text, feature_vector, prediction, confidence in zip(
        texts, features, *classifier.predict(features)
    ):
        data = f"{text} ".encode()
        ngrams = [
            data[i : i + size] for size in (2, 3) for i in range(len(data) - size + 1)
        ]
        counts = Counter(
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 21
            for ngram in ngrams
        )
        assert feature_vector == pytest.approx(
            [
                sqrt(counts[bucket] / len(ngrams))
                for bucket in range(len(feature_vector))
            ]
        )
        margins = {language: [] for language in classifier.classes}
        for (positive_class, negative_class), weights in zip(
            combinations(classifier.classes, 2), classifier.weights.T
        ):
            margin = sum(feature_vector[bucket] * weights[bucket] for bucket in counts)
            margins[positive_class].append(margin)
            margins[negative_class].append(-margin)
        assert prediction == max(
            margins,
            key=lambda lang: (sum(m > 0 for m in margins[lang]), min(margins[lang])),
        )
        assert confidence == pytest.approx(1 / (1 + exp(-4 * min(margins[prediction]))))


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    label_overrides = {
        "documents": ("lang", "IF(crc32(string(doc_id)) % 4 = 2, 'zz', lang)"),
        "labels": (
            "quality",
            "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)",
        ),
    }
    for name, (column, expression) in label_overrides.items():
        source_df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
        source_df.withColumn(column, F.expr(expression)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for report in (quality_scores, language_predictions):
        assert sorted(report(spark, str(tmp_path)).collect()) == sorted(
            report(spark, sample_dir).collect()
        )
