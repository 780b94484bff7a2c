"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints that differ in few bits.

Each text is read once and never shuffled. Later steps shuffle only ids and 64-bit fingerprints, and any number of
exact duplicates collapses to a single fingerprint.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adtally.functions.frames import lookup_join
from adtally.llm.arrays import group_indices
from adtally.llm.components import connected_components
from adtally.llm.pigeonring import PigeonringConfig, find_spanning_links
from adtally.llm.steps import (
    with_kernel_columns,
    save_result,
    filter_by_ids,
    text_column,
    workspace,
)
from adtally.llm.words import WordBatch

SHINGLE_WORDS = 3
SEED = 42

# Salt the rows of each fingerprint or group across this many join keys to avoid skew.
_N_SALTS = 4096


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes."""
    words = WordBatch(texts, lower=True)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_word_idx = words.leading(n_shingles)
    text_idx = group_indices(n_shingles)
    data, bounds = words.single_spaced()
    ends = (
        bounds[np.minimum(first_word_idx + shingle_words, words.bounds[text_idx + 1])]
        - 1
    )
    shingles = map(
        bytes(data).__getitem__,
        map(slice, memoryview(bounds[first_word_idx]), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_word_idx)
    )

    # Counting byte values takes eight passes over the hashes, whereas counting each bit would take 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with the SimHash fingerprint of the full ``text``, as a long.

    Shingles are ``shingle_words`` consecutive words with ASCII letters lowercased, duplicates included. A shorter text
    forms a single shingle. Tied bits are 0, and a text that is null or has no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return with_kernel_columns(
        docs,
        [text_column()],
        lambda texts: [compute_fingerprints(texts, shingle_words)],
        f"{output_col} LONG",
    )


def simhash_groups(
    docs: DataFrame,
    config: PigeonringConfig = PigeonringConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group near-duplicates, returning each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Groups are the connected components of fingerprints within ``config.max_distance``. A component's id is its minimum
    ``doc_id``, and that document is kept. Texts without words have fingerprint 0 and are linked like any others.

    Returns one row per input row, grouped by its own text even if ids are duplicated. A row with a null id joins its
    component but never supplies the component id and is not kept. Other columns are ignored; empty input yields no rows.
    """
    fingerprints = with_fingerprint(
        docs.select(F.col("doc_id").cast("long"), "text"), shingle_words
    ).drop("text")
    with workspace(docs.sparkSession, "simhash") as save:
        fingerprints = save(
            fingerprints.withColumn(
                "salt", F.pmod(F.xxhash64("doc_id"), F.lit(_N_SALTS))
            )
        )
        salted = save(
            fingerprints.groupBy("fingerprint", "salt").agg(
                F.min("doc_id").alias("lowest")
            )
        )
        edges = find_spanning_links(
            salted.select("fingerprint").distinct(), config, save
        )
        roots = connected_components(edges, save).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = save(
            lookup_join(salted, roots, ["fingerprint"]).withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("lowest").alias("component_id"), F.collect_set("salt").alias("salt")
        )
        component_lookup = lookup_join(
            with_roots,
            component_ids.withColumn("salt", F.explode("salt")),
            ["salt", "root"],
        )
        grouped = lookup_join(fingerprints, component_lookup, ["salt", "fingerprint"])
        kept_expr = "coalesce(doc_id = component_id, false) AS kept"
        return save_result(
            grouped.selectExpr("doc_id", "fingerprint", "component_id", kept_expr),
            "simhash-groups",
        )


def drop_simhash_duplicates(
    docs: DataFrame,
    config: PigeonringConfig = PigeonringConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep only the rows whose ``doc_id`` is a component id in :func:`simhash_groups`, preserving all columns."""
    return filter_by_ids(
        docs,
        F.col("doc_id"),
        simhash_groups(docs, config, shingle_words).filter("kept").select("doc_id"),
    )
