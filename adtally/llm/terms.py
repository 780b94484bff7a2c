"""Term counting using a byte translation table.

A term is a run of ASCII letters and non-ASCII characters. In UTF-8 every byte of a non-ASCII character is above 127,
so one pass of ``bytes.translate`` lowercases A to Z and replaces all separators with spaces, without decoding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import sums
from adtally.llm.steps import Layout, iter_chunks

# Sentinel term added to every document with a count of zero, so that groups with no real terms still appear.
ALL_DOCUMENTS_TERM = ""

_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

# A list of terms takes about ten times the memory of its text, so long texts are split in chunks of about this size.
_SPLIT_BYTES = 1 << 18

# Number of (document, term) entries a task buffers before it emits their partial aggregates.
_ENTRIES_AT_ONCE = 1 << 20


def term_frequencies(text: bytes) -> Counter[bytes]:
    """Count the occurrences of each term in a UTF-8 text."""
    normalized = text.translate(_TRANSLATION_TABLE)
    frequencies = Counter()
    start = 0
    while (end := normalized.find(b" ", start + _SPLIT_BYTES)) >= 0:
        frequencies.update(normalized[start:end].split())
        start = end
    frequencies.update(normalized[start:].split())
    return frequencies


def term_counts(docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_occurrences`` and ``n_docs`` over the full texts, grouped by ``group_cols`` and ``term``.

    The grouping columns and ``text`` are cast to string, with nulls treated as empty. Each row counts as a document,
    including duplicates. Every group also includes :data:`ALL_DOCUMENTS_TERM`. Other columns are ignored.
    """
    group_ddl = "".join(f"{name} STRING, " for name in group_cols)
    output_schema = Layout(f"{group_ddl}term BINARY, n_occurrences LONG, n_docs LONG")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = _DocumentTermMatrix()
        for texts, *key_arrays in iter_chunks(batches):
            matrix.add(texts, key_arrays)
            if matrix.n_entries >= _ENTRIES_AT_ONCE:
                yield from matrix.totals(output_schema)
                matrix = _DocumentTermMatrix()
        yield from matrix.totals(output_schema)

    text, *keys = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("text", *group_cols)
    )
    partial_df = docs.select(text.cast("binary"), *keys).mapInArrow(
        count_terms, output_schema.spark
    )
    return partial_df.groupBy(
        *group_cols, F.col("term").cast("string").alias("term")
    ).agg(*sums("n_occurrences", "n_docs"))


class _DocumentTermMatrix:
    """A sparse matrix of term counts, with one entry per distinct term in each document."""

    def __init__(self) -> None:
        self.n_entries = 0
        self._groups: dict[tuple[str, ...], int] = {}
        self._entries: list[pa.RecordBatch] = []

    def add(self, texts: pa.Array, key_arrays: Sequence[pa.Array]) -> None:
        terms, counts, group_ids, sizes = [], [], [], []
        for text, *group_key in zip(
            texts.to_pylist(), *(array.to_pylist() for array in key_arrays)
        ):
            frequencies = term_frequencies(text)
            frequencies[ALL_DOCUMENTS_TERM.encode()] = 0
            terms += frequencies
            counts += frequencies.values()
            group_ids.append(
                self._groups.setdefault(tuple(group_key), len(self._groups))
            )
            sizes.append(len(frequencies))
        columns = (
            np.repeat(np.int32(group_ids), sizes),
            pa.array(terms, pa.binary()),
            pa.array(counts, pa.int32()),
        )
        self._entries.append(pa.record_batch(list(columns), ["group", "term", "n"]))
        self.n_entries += len(terms)

    def totals(self, output_schema: Layout) -> Iterator[pa.RecordBatch]:
        if not self._entries:
            return
        key_arrays = [pa.array(values, pa.string()) for values in zip(*self._groups)]
        by_term = pa.Table.from_batches(self._entries).group_by(
            ["group", "term"], use_threads=False
        )
        for batch in by_term.aggregate([("n", "sum"), ("n", "count")]).to_batches():
            keys = (values.take(batch["group"]) for values in key_arrays)
            yield output_schema.batch(
                [*keys, batch["term"], batch["n_sum"], batch["n_count"]]
            )
