"""Test SimHash grouping against an all-pairs reference. All texts and fingerprints are synthetic."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from adtally.llm.pigeonring import (
    PigeonringConfig,
    _blocks_by_key_length,
    find_spanning_links,
)
from adtally.llm.plans import fingerprint_groups
from adtally.llm.simhash import (
    drop_simhash_duplicates,
    compute_fingerprints,
    simhash_groups,
)
from adtally.llm.steps import workspace
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_random_words,
    table,
    add_extra_columns,
    words_of,
)
from tests.rows import sort_rows, collect_tuples


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(hashes, max_distance=3):
    return [
        pair
        for pair in combinations(hashes, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_rows(docs):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    hashes = {fingerprint for _, fingerprint in rows}
    components = find_connected_components(hashes, find_pairs_within_distance(hashes))
    component_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(sort_rows(rows))
        if doc_id is not None
    }
    return sort_rows(
        (doc_id, fingerprint, component_ids.get(components[fingerprint]))
        for doc_id, fingerprint in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAÉé🙂\x00\x1c\x85 \t\n\x0b", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_fingerprints_match_bitwise_majority_vote(texts):
    actual = compute_fingerprints(pa.array(texts, pa.string())).view(np.uint64)
    assert actual.tolist() == [reference_fingerprint(text) for text in texts]


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(3, 4, 1),
        PigeonringConfig(3, 7, 6),
        PigeonringConfig(3, 8, 8),
        PigeonringConfig(2, 5, 3),
        PigeonringConfig(0, 1, 1),
    ],
)
def test_pigeonring_filter_has_no_false_negatives_within_max_distance(ring):
    bit_flips = (
        bits
        for n_bits in range(ring.max_distance + 1)
        for bits in combinations(range(64), n_bits)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    is_candidate = np.zeros(len(differences), bool)
    for start, mask in ring.patterns:
        key_matches = np.flatnonzero(differences & np.uint64(mask) == 0)
        is_candidate[
            key_matches[
                ring.viable(differences[key_matches], np.full(len(key_matches), start))
            ]
        ] = True
    assert is_candidate.all()


def test_chain_filter_prunes_nearly_all_random_key_collisions():
    assert [mask.bit_count() for _, mask in PigeonringConfig().patterns] == [32] * 24
    start, mask = PigeonringConfig().patterns[7]
    differences = np.random.default_rng(0).integers(
        2**64, size=100_000, dtype=np.uint64
    ) & ~np.uint64(mask)
    assert (
        len(PigeonringConfig().viable(differences, np.full(len(differences), start)))
        < 20
    )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(block_size=7),
        PigeonringConfig(),
        PigeonringConfig(block_size=20, crowd_size=50),
    ],
)
def test_spanning_links_preserve_dense_components_without_emitting_all_pairs(
    spark, ring
):
    rng = Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    perturbed = {
        centre ^ sum(1 << bit for bit in rng.sample(range(30), 4))
        for centre in centres
        for _ in range(200)
    }
    hashes = perturbed | set(range(512))
    with workspace(spark, "test") as materialize:
        fingerprints_df = materialize(
            table(spark, "fingerprint LONG", [(fingerprint,) for fingerprint in hashes])
        )
        edges = find_spanning_links(fingerprints_df, ring, materialize).collect()
    assert find_connected_components(hashes, edges) == find_connected_components(
        hashes, find_pairs_within_distance(hashes)
    )
    assert len(edges) < len(find_pairs_within_distance(hashes)) / 4


def test_splitting_skewed_bucket_limits_comparisons_without_losing_edges(spark):
    rng = Random(2)
    ring = PigeonringConfig(crowd_size=30)
    # All fingerprints share their upper 32 bits. Each has one near duplicate, so no other path can mask a missing edge.
    base_hashes = [rng.getrandbits(32) - 2**63 for _ in range(1000)]
    hashes = {
        *base_hashes,
        *(
            base ^ sum(1 << bit for bit in rng.sample(range(32), 3))
            for base in base_hashes
        ),
    }
    with workspace(spark, "test") as materialize:
        fingerprints_df = materialize(
            table(spark, "fingerprint LONG", [(fingerprint,) for fingerprint in hashes])
        )
        levels = _blocks_by_key_length(fingerprints_df, ring, materialize)
        block_sizes = [
            size
            for blocks_df in levels
            for (size,) in blocks_df.selectExpr("size(members)").collect()
        ]
        edges = find_spanning_links(fingerprints_df, ring, materialize).collect()
    assert find_connected_components(hashes, edges) == find_connected_components(
        hashes, find_pairs_within_distance(hashes)
    )
    assert (
        max(block_sizes) <= ring.crowd_size
        and sum(size**2 for size in block_sizes) < len(hashes) ** 2 / 10
    )


def test_grouping_and_deduplication_handle_edge_cases(spark):
    rng = Random(1)
    words = generate_random_words(rng, 400)
    long_text = " ".join(generate_random_words(rng, 30) * 3000)
    variants = [
        " ".join(words[:i] + ["new"] * (i % 7) + words[i:]) for i in range(1, 60)
    ]
    docs = list(
        enumerate(
            [
                *variants,
                *[variants[0].upper()] * 40,
                long_text,
                f"{long_text} end",
                "one",
                "one two",
                "ONE\ttwo ",
            ],
            5,
        )
    )
    docs += [
        (0, None),
        (1, ""),
        (2, " \n"),
        (None, "one"),
        (None, "no id"),
        docs[0],
        (4, "one"),
        (4, "its twin"),
    ]
    docs_df = add_extra_columns(
        table(spark, DOCS_SCHEMA, docs), "fingerprint", "salt", "component_id", "kept"
    )
    actual = simhash_groups(docs_df).collect()
    expected = brute_force_simhash_rows(docs)
    assert (
        sort_rows(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )
    component_ids = {component_id for *_, component_id in expected} - {None}
    assert {row.doc_id for row in actual if row.kept} == component_ids
    deduplicated_df = drop_simhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_tuples(deduplicated_df, "doc_id", "kept")) == {
        (doc_id, "extra") for doc_id in component_ids
    }


def test_empty_input_returns_no_groups(no_docs):
    assert simhash_groups(no_docs).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_simhash_rows(zip(docs["doc_id"], docs["text"]))
    actual = collect_tuples(
        fingerprint_groups(spark, sample_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]


@pytest.mark.parametrize(
    "numbers",
    [(-1, 8, 5), (8, 8, 5), (3, 65, 5), (3, 8, 9), (3, 8, 5, 0), (3, 8, 5, 1, 0)],
)
def test_rejects_invalid_pigeonring_config(numbers):
    with pytest.raises(ValueError):
        PigeonringConfig(*numbers)
