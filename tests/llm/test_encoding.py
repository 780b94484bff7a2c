"""Tests that the backtracking encoder matches reference BPE merging and the ``tokenizers`` library."""

import hashlib
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import tokenizer as tokenizer_module
from adtally.llm.encoding import count_tokens, decode, encode, round_trip
from adtally.llm.merges import MergeRules
from adtally.llm.plans import token_digests
from adtally.llm.tokenizer import DEFAULT_VOCABULARY, Tokenizer
from tests.llm.corpus import DOCS_SCHEMA, table, add_extra_columns

# Synthetic edge cases: special tokens, unusual whitespace, combining marks, and letters with special lowercase rules.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's   I'LL they'Re 12345 !!'s",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ é ́x Å Å",
    "no break em\u0085next\x1cfile\x00nul​zero",
    "日本語のテキスト 한국어 🙂👩‍👩‍👧",
    "a" * 5000 + " " + "ab" * 3000 + " " + "!" * 999,
]


def reference_bpe_merge(piece, merges):
    symbols = list(piece)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(map(list, zip(symbols, symbols[1:])))
        if pair in merges
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def assert_tokenizers_match(tokenizer, reference, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.text("ab", min_size=1, max_size=40),
)
def test_backtracking_matches_reference_bpe_for_any_merge_table(index_pairs, piece):
    tokens, merges = ["a", "b"], []
    for left, right in index_pairs:
        pair = [tokens[left % len(tokens)], tokens[right % len(tokens)]]
        if "".join(pair) not in tokens and len("".join(pair)) < 12:
            tokens.append("".join(pair))
            merges.append(pair)
    ids = MergeRules({token: i for i, token in enumerate(tokens)}, merges).encode(piece)
    assert [tokens[i] for i in ids] == reference_bpe_merge(piece, merges)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_edge_case_texts_match_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    assert_tokenizers_match(
        Tokenizer(path), tokenizers.Tokenizer.from_file(path), EDGE_CASE_TEXTS
    )


def test_latin_characters_match_library(tokenizer, library_tokenizer):
    assert_tokenizers_match(
        tokenizer,
        library_tokenizer,
        [f"a{c}b {c} 1{c}! '{c}" for c in map(chr, range(0x400))],
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=8))
def test_arbitrary_text_matches_library(tokenizer, library_tokenizer, texts):
    assert_tokenizers_match(tokenizer, library_tokenizer, texts)


def test_cache_eviction_does_not_change_results(monkeypatch, library_tokenizer):
    monkeypatch.setattr(tokenizer_module, "_MEMO_BYTES", 200)
    small_cache_tokenizer = Tokenizer()
    for _ in range(3):
        assert_tokenizers_match(
            small_cache_tokenizer, library_tokenizer, EDGE_CASE_TEXTS
        )


def test_encodes_long_word_in_linear_time(tokenizer):
    def time_encoding(n):
        start = time.process_time()
        tokenizer.encode(pa.array(["thethethen" * n]))
        return time.process_time() - start

    assert time_encoding(40_000) < 40 * time_encoding(4_000)


def test_rejects_unsupported_tokenizer_config(tmp_path, library_tokenizer):
    spec = json.loads(library_tokenizer.to_str())
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(str(tmp_path / "other.json"))


def test_encode_and_decode_preserve_rows_and_extra_columns(
    spark, tokenizer, library_tokenizer
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
        (99, "long text " * 600_000),
    ]
    docs = add_extra_columns(
        table(spark, DOCS_SCHEMA, rows), "ids", "decoded", "n_tokens"
    )
    actual = (
        count_tokens(decode(encode(docs, tokenizer), tokenizer), tokenizer)
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["ids"]
            == library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == library_tokenizer.decode(
            row["ids"], skip_special_tokens=False
        )
        assert (row["n_tokens"], row["odd.name"]) == (len(row["ids"]), "extra")


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids_df = table(
        spark, "ids ARRAY<LONG>", [(None,), ([],), ([None, -1, 320, 10**12],)], 1
    )
    assert sorted(row.decoded for row in decode(ids_df, tokenizer).collect()) == [
        "",
        "",
        "a</w>",
    ]


def test_empty_input_returns_no_rows(no_docs, tokenizer):
    assert round_trip(no_docs, tokenizer).collect() == []


def test_sample_token_digests_match_library(spark, sample_dir, library_tokenizer):
    actual = {row.doc_id: row[1:] for row in token_digests(spark, sample_dir).collect()}
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library_tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert actual[doc["doc_id"]] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
