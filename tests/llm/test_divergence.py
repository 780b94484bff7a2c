"""Tests that the sparse divergence audit matches a dense pure-Python reference. All texts are synthetic."""

import tracemalloc
from collections import Counter
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from adtally.llm.divergence import DivergenceConfig, source_divergence
from adtally.llm.terms import term_counts, term_frequencies
from tests.llm.corpus import (
    reference_audit,
    reference_rates,
    reference_terms,
    table,
    add_extra_columns,
)
from tests.rows import collect_tuples

SOURCE_DOCS_SCHEMA = "lang STRING, source STRING, text STRING"


@given(st.text() | st.text("@AZ[`az{\x7f\x80É9_ \x1c"))
def test_term_frequencies_match_regex_reference(text):
    assert term_frequencies(text.encode()) == Counter(
        term.encode() for term in reference_terms(text)
    )


@given(st.text("aBé -"), st.integers(1, 5))
def test_terms_are_not_split_at_chunk_boundaries(text, n_bytes):
    with patch("adtally.llm.terms._SPLIT_BYTES", n_bytes):
        assert term_frequencies(text.encode()) == Counter(
            term.encode() for term in reference_terms(text)
        )


def test_counts_all_terms_in_long_text_with_bounded_memory():
    text = b"One,two-THREE " * 600_000
    tracemalloc.start()
    counts, (_, peak_bytes) = term_frequencies(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts == dict.fromkeys(
        [b"one", b"two", b"three"], 600_000
    ) and peak_bytes < 2 * len(text)


def test_term_counts_are_aggregated_across_partial_flushes(spark):
    docs = table(
        spark,
        SOURCE_DOCS_SCHEMA,
        [("en", "a", "Ab,ab1é " * 150_000)] * 3 + [("en", None, "42")],
        partitions=1,
    )
    with patch("adtally.llm.terms._ENTRIES_AT_ONCE", 1):
        actual = collect_tuples(term_counts(docs, ["source"]))
    assert actual == [
        ("", "", 0, 1),
        ("a", "", 0, 3),
        ("a", "ab", 900_000, 3),
        ("a", "é", 450_000, 3),
    ]


def test_two_source_divergence_matches_hand_computed_values(spark):
    # With add-one smoothing, the (x, y) counts are (6, 2) for source a, (2, 6) for b, and (7, 7) for the language.
    docs = [
        ("en", "a", "x x x y rare"),
        ("en", "a", "X-x"),
        ("en", "b", "x y y y rare"),
        ("en", "b", "y y"),
    ]
    pair_divergence = 500_000_000**2 // 250_000_001 + 500_000_000**2 // 750_000_001
    term_score = 250_000_000**2 // 500_000_001
    assert collect_tuples(
        source_divergence(table(spark, SOURCE_DOCS_SCHEMA, docs))
    ) == [
        ("en", "a", "pair", "b", pair_divergence, 1),
        ("en", "a", "term", "x", term_score, 1),
        ("en", "b", "pair", "a", pair_divergence, 1),
        ("en", "b", "term", "y", term_score, 1),
    ]


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceConfig(),
        DivergenceConfig(top_terms=4, block_sources=2, tile_counts=30),
    ],
)
def test_edge_cases_and_ties_match_reference_regardless_of_tiling(spark, audit):
    rng = Random(0)
    words = ["".join(rng.choices("abCé～🙂", k=3)) for _ in range(80)]
    sources = [None, "", "～", "🙂", *"abcdefg", *["hot"] * 6]
    docs = [
        (
            rng.choice(["en", "de", None]),
            rng.choice(sources),
            "-".join(rng.choices(words, k=i % 12)),
        )
        for i in range(300)
    ]
    docs += [
        ("en", "silent", None),
        ("en", "digits", "1 2"),
        ("en", "long", f"{words[0]} " * 200_000),
        *docs[:9],
    ]
    docs += [("bare", "a", "once"), ("bare", "b", ""), *[("lone", "a", "same")] * 3]
    docs_df = add_extra_columns(
        table(spark, SOURCE_DOCS_SCHEMA, docs), "term", "rank", "value", "n_docs"
    )
    assert collect_tuples(source_divergence(docs_df, audit)) == reference_audit(
        docs, audit.top_terms
    )


def test_rates_stay_exact_for_counts_in_the_trillions(spark, no_docs):
    counts_a = Counter(x=7 * 10**12 + 1, y=10**12)
    counts_b = Counter(x=5, y=3 * 10**13)
    rows = [
        ("en", name, term, n, 3)
        for name, counts in (("a", counts_a), ("b", counts_b))
        for term, n in counts.items()
    ]
    counts_df = table(
        spark,
        "lang STRING, source STRING, term STRING, n_occurrences LONG, n_docs LONG",
        rows,
    )
    with patch("adtally.llm.divergence.term_counts", return_value=counts_df):
        actual = (
            source_divergence(no_docs).filter("source = 'a' AND part = 'pair'").first()
        )
    p = reference_rates(counts_a, "xy")
    q = reference_rates(counts_b, "xy")
    assert actual.value == sum((p[term] - q[term]) ** 2 // q[term] for term in "xy")


def test_empty_input_returns_no_rows(no_docs):
    assert source_divergence(no_docs).collect() == []
