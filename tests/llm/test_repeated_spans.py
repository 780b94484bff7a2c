"""Test repeated span removal against a brute-force reference that counts every window."""

from random import Random

import pyarrow as pa
import pytest
import xxhash

from adtally.llm import repeated_spans, steps
from adtally.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_random_words,
    table,
    add_extra_columns,
    words_of,
    remove_repeated_windows,
)


def assert_matches_reference(spark, docs, window):
    indexed_df = table(
        spark, f"{DOCS_SCHEMA}, row INT", [(*doc, i) for i, doc in enumerate(docs)]
    )
    actual = (
        remove_repeated_spans(
            add_extra_columns(indexed_df, "doc", "spans", "n_words"), window
        )
        .toArrow()
        .sort_by("row")
    )
    expected = remove_repeated_windows([text for _, text in docs], window)
    for (_, text), expected_words, row in zip(
        docs, expected, actual.to_pylist(), strict=True
    ):
        assert words_of(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(words_of(text)) - len(expected_words),
        )
        assert row["n_removed"] or row["text"] == text
        assert row["doc"] == row["spans"] == "extra"
    return actual["text"].to_pylist()


def test_matches_reference_on_shared_passages_duplicates_and_edge_cases(spark):
    rng = Random(1)
    passage, full_window, too_short, repeated, duplicated = (
        generate_random_words(rng, n) for n in (120, 35, 34, 40, 50)
    )
    excerpts = [passage[rng.randint(0, 50) : rng.randint(60, 120)] for _ in range(40)]
    texts = [
        generate_random_words(rng, 9) + excerpt + generate_random_words(rng, 5)
        for excerpt in excerpts
    ]
    texts += [
        full_window,
        generate_random_words(rng, 3) + full_window,
        too_short,
        too_short,
        repeated + ["between"] + repeated,
        ["x"] * 35,
        ["y"] * 36,
    ]
    texts += [
        [word.upper() for word in full_window],
        ["p", "q", "r"] * 30,
        generate_random_words(rng, 120_000) + passage[:40],
    ]
    docs = [
        *enumerate(map(" ".join, texts)),
        (100, None),
        (101, ""),
        (102, " \n "),
        (None, "\t".join(full_window)),
    ]
    docs += [(103, " ".join(duplicated))] * 3 + [
        (104, " ".join(generate_random_words(rng, 60))),
        (104, " ".join(generate_random_words(rng, 60))),
    ]
    assert_matches_reference(spark, docs, 35)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefghijklmnopqrstuvwxyz"), (7, "abc"), (13, "ab")]
)
def test_matches_reference_on_highly_branching_graph(spark, window, alphabet):
    rng = Random(window)
    lengths = (rng.randint(0, 8 * window) for _ in range(7 * window))
    assert_matches_reference(
        spark,
        [
            (doc_id, " ".join(rng.choices(alphabet, k=n)))
            for doc_id, n in enumerate(lengths)
        ],
        window,
    )


def test_preserves_whitespace_outside_removed_spans_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(steps, "_BROADCAST_IDS", 0)
    docs = [(1, " über\n\na  b\tc rest\r\n"), (2, "a b c")]
    assert assert_matches_reference(spark, docs, 3) == [" über\n\nrest\r\n", ""]


def test_periodic_text_produces_few_segments():
    assert (
        len(
            repeated_spans._segments(
                35, pa.array(["to and fro " * 10_000]), pa.array([1])
            )[0]
        )
        < 10
    )


def test_span_with_mismatched_digest_is_not_removed():
    spans = [{"start": 0, "length": 2, "digest": xxhash.xxh3_128_digest(b"a b ")}]
    texts, _, n_removed = repeated_spans._remove_verified_spans(
        pa.array(["a b c", "a x c"]), pa.array([spans, spans])
    )
    assert (texts.to_pylist(), list(n_removed)) == (["c", "a x c"], [2, 0])


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []
