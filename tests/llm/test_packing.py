"""Tests that sequence packing places every token exactly once, with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.packing import (
    Packer,
    PackingConfig,
    Piece,
    pack_documents,
    assemble_sequences,
)
from adtally.llm.plans import packing_manifest
from tests.llm.corpus import DOCS_SCHEMA, table, add_extra_columns


def packed(sizes, config):
    packer = Packer(config, 0)
    for doc_id, size in enumerate(sizes):
        packer.place(Piece(doc_id, 0, size, np.arange(size, dtype="<u4").tobytes()))
        assert (
            sum(piece.length for piece in packer.leftovers())
            <= config.open_windows * config.length
        )
    packer.finish()
    columns = (*Piece._fields, "length", "sequence_id", "offset")
    return [dict(zip(columns, row)) for row in packer.take()]


def sum_contiguous_lengths(pieces, group_key, offset_key):
    """Return the total length of each group, asserting that its pieces are non-empty and contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert (
            piece[offset_key] == end_offsets[piece[group_key]] and piece["length"] > 0
        )
        end_offsets[piece[group_key]] += piece["length"]
    return end_offsets


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 50)),
    st.integers(1, 20),
    st.integers(1, 5),
    st.integers(0, 20),
)
def test_packs_all_tokens_with_bounded_padding(
    sizes, length, open_windows, max_padding
):
    pieces = packed(sizes, PackingConfig(length, 1, open_windows, max_padding))
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == dict(enumerate(sizes))
    assert all(
        np.frombuffer(piece["ids"], "<u4")[0] == piece["start"] for piece in pieces
    )
    seq_lengths = sorted(
        sum_contiguous_lengths(pieces, "sequence_id", "offset").values()
    )
    assert all(size <= length for size in seq_lengths) and all(
        length - size <= max_padding for size in seq_lengths[1:]
    )


def test_packer_uses_best_fit_and_emits_fullest_sequence():
    pieces = packed(
        [5, 7, 2, 6, 4], PackingConfig(length=10, open_windows=2, max_padding=10)
    )
    assert [(piece["sequence_id"], piece["length"]) for piece in pieces] == [
        (0, 7),
        (0, 2),
        (1, 6),
        (1, 4),
        (2, 5),
    ]


def test_packs_and_assembles_edge_case_rows(spark, tokenizer, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, "a long text, " * 3000),
        (5, "b " * 63),
    ]
    rows += [(10 + n, "word " * n) for n in range(40)]
    docs = add_extra_columns(
        table(spark, DOCS_SCHEMA, rows, 5), "ids", "start", "merge"
    )
    pieces = pack_documents(
        docs, tokenizer, PackingConfig(length=64, open_windows=3, max_padding=2)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update((doc_id, i, token_id) for i, token_id in enumerate(ids))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 64, pad_id=49407).collect()
    }
    actual = Counter(
        (
            piece.doc_id,
            piece.start + i,
            sequences[piece.sequence_id].ids[piece.offset + i],
        )
        for piece in pieces.collect()
        for i in range(piece.length)
    )
    assert actual == expected
    for row in sequences.values():
        assert row.ids[row.n_tokens :] == (
            [] if row.n_tokens.bit_count() == 1 else [49407] * (64 - row.n_tokens)
        )
    assert sum(row.n_tokens < 62 for row in sequences.values()) <= 1


def test_empty_input_returns_no_sequences(no_docs, tokenizer):
    assert assemble_sequences(pack_documents(no_docs, tokenizer)).collect() == []


def test_sample_manifest_covers_all_tokens_with_minimal_padding(
    spark, sample_dir, library_tokenizer
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encodings = library_tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array(encoding.ids + [1], "<u4")
        for doc_id, encoding in zip(docs["doc_id"], encodings)
    }
    pieces = packing_manifest(spark, sample_dir).toArrow().to_pylist()
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces:
        ids = ids_by_doc[piece["doc_id"]]
        assert (piece["doc_tokens"], piece["ids_crc32"]) == (
            len(ids),
            zlib.crc32(ids[piece["start"] :][: piece["length"]]),
        )
    seq_lengths = sum_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(seq_lengths) == 2048 and sum(seq_lengths) > 0.995 * 2048 * len(
        seq_lengths
    )
