"""Test that incremental totals match a full recount, even after retried or interrupted commits."""

from collections import Counter

import pytest

from adtally.llm.encoding import count_tokens
from adtally.llm.token_ledger import (
    TokenLedger,
    delete_delta,
    insert_delta,
    update_delta,
)
from adtally.sources import files
from tests.llm.corpus import table, add_extra_columns

COUNTS_SCHEMA = "source STRING, lang STRING, tokenizer STRING, n_tokens LONG"


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def totals(ledger, as_of_batch=None):
    return {row[:3]: row[3:] for row in ledger.totals(as_of_batch).collect()}


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger):
    rows = [
        ("web", "en", "v1", 10),
        ("web", "en", "v1", 10),
        ("web", None, "v1", None),
        (None, "de", "v1", 7),
    ]
    assert ledger.commit(
        "a",
        insert_delta(add_extra_columns(table(spark, COUNTS_SCHEMA, rows), "n_docs")),
    )
    assert ledger.commit(
        "b",
        update_delta(
            table(spark, COUNTS_SCHEMA, rows[:1]),
            table(spark, COUNTS_SCHEMA, [("web", "fr", "v2", 12)]),
        ),
    )
    assert ledger.commit("c-1", delete_delta(table(spark, COUNTS_SCHEMA, rows[3:])))
    assert totals(ledger) == {
        ("web", "en", "v1"): (1, 10),
        ("web", None, "v1"): (1, 0),
        ("web", "fr", "v2"): (1, 12),
    }
    assert totals(ledger, "a") == {
        ("web", "en", "v1"): (2, 20),
        ("web", None, "v1"): (1, 0),
        (None, "de", "v1"): (1, 7),
    }
    assert ledger.batches() == ["a", "b", "c-1"]


def test_commit_is_atomic_and_idempotent(spark, ledger, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    delta_df = insert_delta(table(spark, COUNTS_SCHEMA, [("web", "en", "v1", 10)]))
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(files, "move", raise_interrupt)
        ledger.commit("a", delta_df)
    assert totals(ledger) == {}
    assert [ledger.commit("a", delta_df), ledger.commit("a", delta_df)] == [True, False]
    assert totals(ledger) == {("web", "en", "v1"): (1, 10)}


def test_commit_rejects_negative_totals_and_invalid_batch_ids(spark, ledger):
    counts_df = table(spark, COUNTS_SCHEMA, [("web", "en", "v1", 10)])
    with pytest.raises(ValueError, match="takes away more"):
        ledger.commit("a", delete_delta(counts_df))
    with pytest.raises(ValueError, match="batch id"):
        ledger.commit("../a", insert_delta(counts_df))
    assert ledger.batches() == []


def test_counts_tokens_in_null_empty_and_long_texts(
    spark, ledger, no_docs, tokenizer, library_tokenizer
):
    rows = [
        ("a", "en", None),
        ("a", "en", ""),
        ("a", "en", "two words"),
        ("b", None, "many words, " * 100_000),
    ]
    assert ledger.commit("none", insert_delta(count_tokens(no_docs, tokenizer)))
    ledger.commit(
        "all",
        insert_delta(
            count_tokens(
                table(spark, "source STRING, lang STRING, text STRING", rows), tokenizer
            )
        ),
    )
    n_tokens = Counter()
    for source, _, text in rows:
        n_tokens[source] += len(
            library_tokenizer.encode(text or "", add_special_tokens=False)
        )
    version = tokenizer.version
    assert totals(ledger) == {
        ("a", "en", version): (3, n_tokens["a"]),
        ("b", None, version): (1, n_tokens["b"]),
    }
