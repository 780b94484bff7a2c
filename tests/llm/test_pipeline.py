"""Test that each pipeline stage removes the expected content and preserves clean documents."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import table, add_extra_columns, words_of

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def generate_sentence(rng, n_words=90):
    return " ".join(
        "".join(rng.choices(["ta", "ne", "ro", "li", "mu", "sa", "ke"], k=3))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus: 60 clean texts (one very long), 30 low-quality texts, and one case per later stage."""
    rng = Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {doc_id: generate_sentence(rng) for doc_id in range(60)} | {
        doc_id: generate_sentence(rng).replace(" ", "$$$ ") for doc_id in range(60, 90)
    }
    texts[5], passage = generate_sentence(rng, 160_000), generate_sentence(rng, 50)
    texts |= {
        100: texts[1],
        101: f"{texts[2]} more",
        102: f"{generate_sentence(rng)} {passage}",
        103: f"{passage} {generate_sentence(rng)}",
    }
    texts |= {104: None, 105: "", 106: " ".join(map(str, range(90)))}
    rows = [
        (i, text, "en" if i != 3 else None, None, text and len(text) or 0)
        for i, text in texts.items()
    ]
    docs_df = add_extra_columns(
        table(spark, DOCUMENTS_SCHEMA, rows + rows[:1]), "score", "n_words", "kept"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(10, 80)]
    table(spark, "doc_id LONG, quality INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir, texts, passage


def test_each_stage_keeps_expected_documents(spark, planted, tmp_path):
    data_dir, texts, passage = planted
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).schema == docs_df.schema
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert set(ids_by_stage["quality"]) - {104, 105, 106} == {
        *range(60),
        *range(100, 104),
    }
    assert ids_by_stage["language"] == [0, *range(60), *range(100, 104)]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["repeated_spans"]
        == [*range(60), 102, 103]
    )
    for row in docs_df.collect():
        assert words_of(row.text) == words_of(texts[row.doc_id].replace(passage, ""))
        assert (row.n_chars, row.score, row.n_words, row.kept) == (
            len(row.text),
            "extra",
            "extra",
            "extra",
        )


def test_full_pipeline_packs_all_retained_tokens(spark, planted, library_tokenizer):
    data_dir, texts, passage = planted
    packed_token_counts = Counter()
    for segment in corpus_pipeline.run(spark, data_dir).collect():
        packed_token_counts[segment.doc_id] += segment.length
    cleaned_texts = {
        doc_id: texts[doc_id].replace(passage, "") for doc_id in (*range(60), 102, 103)
    }
    assert packed_token_counts == {
        i: len(library_tokenizer.encode(text, add_special_tokens=False)) + 1
        for i, text in cleaned_texts.items()
    }


def test_every_stage_handles_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, table(spark, DOCUMENTS_SCHEMA, []), planted[0]).collect() == []
        )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.filter_language]
)
def test_filter_without_usable_model_keeps_all_documents_unless_strict(
    spark, tmp_path, caplog, stage
):
    rng = Random(1)
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, generate_sentence(rng), None, None, None) for i in range(20)],
    )
    table(spark, "doc_id LONG, quality INT", [(i, 0) for i in range(3)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert stage(spark, docs_df, str(tmp_path)).count() == 20
    assert "keeps every document" in caplog.text
    with pytest.raises(corpus_pipeline.NoUsableModelError):
        stage(spark, docs_df, str(tmp_path), strict=True)


def test_language_filter_drops_unlabelled_and_unselected_languages(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "is_english", F.expr("lang = 'en'")
    )
    docs_df = docs_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet").filter("quality = 1"),
        "doc_id",
        "semi",
    )
    en_labelled_df = docs_df.withColumn("lang", F.expr("IF(is_english, lang, NULL)"))
    n_docs = count_by_is_english(docs_df)
    for input_df, languages in ((en_labelled_df, None), (docs_df, ["en"])):
        n_kept = count_by_is_english(
            corpus_pipeline.filter_language(
                spark, input_df, sample_dir, languages=languages
            )
        )
        assert (
            n_kept[True] >= 0.99 * n_docs[True]
            and n_kept[False] <= 0.02 * n_docs[False]
        )
    with pytest.raises(ValueError, match="no examples of: fr"):
        corpus_pipeline.filter_language(
            spark, en_labelled_df, sample_dir, languages=["fr"]
        )


def count_by_is_english(docs_df):
    return Counter(dict(docs_df.groupBy("is_english").count().collect()))
