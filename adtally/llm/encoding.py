"""Encode text to token ids and decode it back, in one pass without a shuffle.

Each input row produces one output row, including duplicates, and empty input produces empty output. Other columns
pass through unchanged, except that one with the same name as an output column is replaced. Texts are never
truncated.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import value_lengths
from adtally.llm.steps import Columns, with_kernel_columns, share, text_column
from adtally.llm.tokenizer import Tokenizer

# Each distinct word is looked up once per chunk, so the encoder uses larger chunks than other kernels.
ENCODING_CHUNK_BYTES = 4 << 20


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``ids``, the token ids of ``text``. Null or empty text produces no tokens."""
    bc_tokenizer = share(docs.sparkSession, tokenizer)
    return with_kernel_columns(
        docs,
        [text_column()],
        lambda texts: [bc_tokenizer.value.encode(texts)],
        "ids ARRAY<INT>",
        ENCODING_CHUNK_BYTES,
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the text of ``ids``. A null array decodes to an empty string; null or unknown ids are skipped."""
    bc_tokenizer = share(df.sparkSession, tokenizer)
    return with_kernel_columns(
        df,
        [F.col("ids")],
        lambda ids: [bc_tokenizer.value.decode(ids)],
        "decoded STRING",
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass, to show each text as a model would see it."""
    bc_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = bc_tokenizer.value.encode(texts)
        return ids, bc_tokenizer.value.decode(ids)

    return with_kernel_columns(
        docs,
        [text_column()],
        encode_and_decode,
        "ids ARRAY<INT>, decoded STRING",
        ENCODING_CHUNK_BYTES,
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens`` (0 for null or empty text) and ``tokenizer``, the version of the tokenizer used."""
    bc_tokenizer = share(docs.sparkSession, tokenizer)
    with_counts = with_kernel_columns(
        docs,
        [text_column()],
        lambda texts: [value_lengths(bc_tokenizer.value.encode(texts))],
        "n_tokens LONG",
        ENCODING_CHUNK_BYTES,
    )
    return with_counts.withColumn("tokenizer", F.lit(tokenizer.version))
