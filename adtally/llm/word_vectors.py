"""Random-indexing word vectors (Kanerva et al., 2000), learned from a whole corpus and pooled per document.

Each word is represented by two symbols: its spelling and its *form*, a word shape made of its first and last character
classes and its approximate length. Forms let rare words share information with similar ones. Each symbol has a sparse
random *index vector*, and its learned vector is the sum of its own and its neighbours' index vectors over all its
occurrences. Symbols are hashed into a fixed-size table, so the model does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import matrix_to_binary, binary_to_matrix, mix64, find_runs
from adtally.llm.steps import Layout, iter_chunks, text_column
from adtally.llm.words import WordBatch

DIMENSIONS = 32
_NONZEROS = 2
_SPELLING_SLOTS, _FORM_SLOTS = 1 << 15, 1 << 12
_SLOTS = _SPELLING_SLOTS + _FORM_SLOTS

# Per-task tables are split into this many stripes and summed in two stages, first in groups of this many tasks.
_STRIPES, _TASKS_PER_SUM = 64, 256

_POOLED_WORDS = 1 << 13
_DIVERSITY_NGRAM_SIZES = (1, 3)
N_FEATURES = 2 * DIMENSIONS + len(_DIVERSITY_NGRAM_SIZES) + 2


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with a unit vector per hash slot, or zeros for slots not seen in the corpus."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return a row of :data:`N_FEATURES` features for each text, all zeros if it has no words.

        The row starts with the mean spelling vector and the mean form vector. Mean pooling loses length and repetition,
        so these are followed by the fractions of distinct words, distinct trigrams and consecutive repeated words, and
        by the log word count.
        """
        words = WordBatch(texts)
        totals = [
            self._sums(slots, words.text_of, len(texts))
            for slots in _hash_to_slots(words)
        ]
        totals += [
            _count_distinct_ngrams(words, ngram_size)
            for ngram_size in _DIVERSITY_NGRAM_SIZES
        ]
        is_repeat = (np.diff(words.hashes) == 0) & (np.diff(words.text_of) == 0)
        totals.append(np.bincount(words.text_of[1:][is_repeat], minlength=len(texts)))
        means = np.column_stack(totals) / np.maximum(words.counts, 1)[:, None]
        return np.column_stack([means, np.log1p(words.counts)])

    def _sums(
        self, slots: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        sums = np.zeros((n_texts, DIMENSIONS))
        for offset in range(0, len(slots), _POOLED_WORDS):
            chunk = slice(offset, offset + _POOLED_WORDS)
            starts, sizes = find_runs(text_indices[chunk])
            membership = np.repeat(np.eye(len(sizes), dtype=np.float32), sizes, axis=1)
            sums[text_indices[offset + starts]] += membership @ self.table.take(
                slots[chunk], axis=0
            )
        return sums


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Learn vectors from every word in ``text``. The sums are integers, so results do not depend on partitioning."""
    output_schema = Layout("stripe INT, sums BINARY")
    stripe_size = _SLOTS * DIMENSIONS // _STRIPES

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_SLOTS * DIMENSIONS, np.int64)
        for (texts,) in iter_chunks(batches):
            _add_contexts(sums, WordBatch(texts))
        if sums.any():
            yield output_schema.batch(
                [np.arange(_STRIPES), matrix_to_binary(sums.reshape(_STRIPES, -1))]
            )

    def sum_stripe(partial_sums: pa.Table) -> pa.Table:
        total = binary_to_matrix(partial_sums["sums"], np.int64, stripe_size).sum(
            axis=0, keepdims=True
        )
        return output_schema.table(
            [[partial_sums["stripe"][0].as_py()], matrix_to_binary(total)]
        )

    partial_df = docs.select(text_column()).mapInArrow(accumulate, output_schema.spark)
    partial_df = partial_df.withColumn(
        "group", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    subtotals = partial_df.groupBy("stripe", "group").applyInArrow(
        sum_stripe, output_schema.spark
    )
    table = np.zeros((_STRIPES, stripe_size))
    for stripe, sums in (
        subtotals.groupBy("stripe")
        .applyInArrow(sum_stripe, output_schema.spark)
        .collect()
    ):
        table[stripe] = np.frombuffer(sums, np.int64)
    table = table.reshape(_SLOTS, DIMENSIONS)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    # Quantize to multiples of 1/1024, which sum exactly, so a text's features do not depend on its batch.
    return WordVectors((np.round(table * 1024) / 1024).astype(np.float32))


def _add_contexts(sums: np.ndarray, words: WordBatch) -> None:
    """Add the index vectors of each symbol and its two neighbours to that symbol's row of ``sums``."""
    same_text = words.text_of[1:] == words.text_of[:-1]
    hashes = (
        mix64(np.arange(1, _NONZEROS * _SLOTS + 1))
        .view(np.int64)
        .reshape(_NONZEROS, _SLOTS)
    )
    for slots in _hash_to_slots(words):
        row_offsets = slots * DIMENSIONS
        for slot_hashes in hashes:
            dimension = (slot_hashes % DIMENSIONS)[slots]
            sign = np.sign(slot_hashes)[slots]
            np.add.at(sums, row_offsets + dimension, sign)
            np.add.at(sums, row_offsets[1:] + dimension[:-1], sign[:-1] * same_text)
            np.add.at(sums, row_offsets[:-1] + dimension[1:], sign[1:] * same_text)


def _hash_to_slots(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of each word's spelling and form."""
    # Collapse bytes into uppercase, lowercase and digit classes. Non-ASCII bytes count as lowercase.
    char_class = np.arange(256)
    for first, last, representative in ("AZA", "aza", "090", "\x80\xffa"):
        char_class[ord(first) : ord(last) + 1] = ord(representative)
    length_bucket = np.minimum(words.ends - words.starts, 16) >> 2
    forms = (
        char_class[words.data[words.starts]] << 16
        | char_class[words.data[words.ends - 1]] << 8
        | length_bucket
    )
    form_slots = _SPELLING_SLOTS + (mix64(forms).view(np.int64) & _FORM_SLOTS - 1)
    return words.hashes.view(np.int64) & _SPELLING_SLOTS - 1, form_slots


def _count_distinct_ngrams(words: WordBatch, ngram_size: int) -> np.ndarray:
    """Count the distinct n-grams of ``ngram_size`` words in each text."""
    packed_keys = np.sort(
        words.text_of << 40
        | (words.window_hashes(ngram_size) >> np.uint64(24)).view(np.int64)
    )
    return np.bincount(
        packed_keys[find_runs(packed_keys)[0]] >> 40, minlength=len(words.counts)
    )
