"""Tests that the exact plans match their SQL definitions and pure-Python reference implementations."""

from hashlib import sha256
from math import floor

import duckdb
import pytest

from adtally.llm import definitions, plans
from tests.llm.corpus import (
    brute_force_components,
    reference_audit,
    get_shingles,
    brute_force_top_k,
    words_of,
    remove_repeated_windows,
)
from tests.sql import assert_same_rows


def plain_groups(connection):
    docs = connection.sql("SELECT doc_id, text FROM documents").fetchall()
    component_ids = brute_force_components(docs)
    return [
        (id_, len(get_shingles(text)), component_ids[id_], component_ids[id_] == id_)
        for id_, text in docs
    ]


def plain_spans(connection):
    ids, texts = zip(*connection.sql("SELECT doc_id, text FROM documents").fetchall())
    return [
        (
            id_,
            len(words),
            len(words) - len(remaining_words),
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for id_, words, remaining_words in zip(
            ids, map(words_of, texts), remove_repeated_windows(texts, 35)
        )
    ]


def plain_neighbours(connection):
    rows = connection.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    vectors = [(id_, [floor(64 * x) for x in vector]) for id_, vector in rows]
    return brute_force_top_k(vectors, [row for row in vectors if row[0] % 20 == 0], 20)


def plain_divergence(connection):
    return reference_audit(
        connection.sql("SELECT lang, source, text FROM documents").fetchall(), 200
    )


REFERENCE_IMPLEMENTATIONS = {
    plans.near_duplicate_groups: (definitions.NEAR_DUPLICATE_GROUPS_SQL, plain_groups),
    plans.repeated_span_report: (definitions.REPEATED_SPAN_REPORT_SQL, plain_spans),
    plans.exact_neighbours: (definitions.EXACT_NEIGHBOURS_SQL, plain_neighbours),
    plans.divergence_report: (definitions.DIVERGENCE_REPORT_SQL, plain_divergence),
}


@pytest.mark.parametrize("corpus_plan", REFERENCE_IMPLEMENTATIONS)
def test_plan_matches_sql_and_python_references(spark, sample_dir, corpus_plan):
    connection, (sql, python_reference) = (
        duckdb.connect(),
        REFERENCE_IMPLEMENTATIONS[corpus_plan],
    )
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    actual = corpus_plan(spark, sample_dir).toArrow()
    assert_same_rows(actual, connection.sql(sql).to_arrow_table())
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == sorted(
        python_reference(connection)
    )
