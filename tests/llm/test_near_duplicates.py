"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest

from adtally.llm.components import connected_components
from adtally.llm.minhash import SYMBOL, MinHash
from adtally.llm.near_duplicates import drop_near_duplicates, near_duplicates
from adtally.llm.steps import workspace
from tests.llm.corpus import (
    DOCS_SCHEMA,
    brute_force_components,
    generate_random_words,
    get_shingles,
    table,
    add_extra_columns,
)


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        edited[i] = generate_random_words(rng, 1)[0]
    return edited


def assert_matches_brute_force(spark, texts, **options):
    ids = Random(0).sample(range(-50, 10 * len(texts)), len(texts))
    docs = list(zip(ids, texts))
    component_ids = brute_force_components(docs)
    actual = near_duplicates(
        add_extra_columns(table(spark, DOCS_SCHEMA, docs), "node", "digest", "kept"),
        **options,
    ).collect()
    expected = [
        (id_, len(get_shingles(text)), component_ids[id_], component_ids[id_] == id_)
        for id_, text in docs
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
    return component_ids


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(min_percent=95), MinHash(min_percent=55)]
)
def test_signatures_within_max_distance_always_share_a_key(minhash):
    rng = np.random.default_rng(0)
    for trial in range(200):
        signature = rng.integers(1 << 16, size=minhash.n_hashes).astype(SYMBOL)
        # The worst case is mismatches distributed evenly across chunks.
        interleaved = rng.permuted(
            np.arange(minhash.n_hashes).reshape(-1, 4), axis=1
        ).T.ravel()
        perturbed = signature.copy()
        perturbed[
            (interleaved if trial % 2 else rng.permutation(interleaved))[
                : minhash.max_distance
            ]
        ] += 1
        assert np.intersect1d(*minhash.keys(np.stack([signature, perturbed]))).size


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = MinHash()
    shingles = np.random.default_rng(0).integers(
        1 << 63, size=(2000, 40), dtype=np.uint64
    )
    distances = (
        minhash.signatures(list(shingles[:, :35]))
        != minhash.signatures(list(shingles[:, 5:]))
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.25, abs=0.5)
    assert distances.var() == pytest.approx(128 * 0.25 * 0.75, rel=0.15)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = Random(1)
    words_a = generate_random_words(rng, 104)
    words_b = generate_random_words(rng, 104)
    long_doc = generate_random_words(rng, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a b",
        "a b",
        "a " * 9,
        "a " * 5,
    ]
    # Sharing 75 of 100 shingles meets the threshold; 74 does not. The long texts differ only near their ends.
    texts += map(
        " ".join,
        [
            words_a,
            words_a[:79],
            words_b,
            words_b[:78],
            long_doc,
            long_doc[:140_000],
            long_doc[:100_000] + generate_random_words(rng, 50_000),
        ],
    )
    component_ids = assert_matches_brute_force(spark, texts)
    assert len(set(component_ids.values())) == len(texts) - 4


def test_falls_back_to_tiled_comparison_when_no_hub_connects_a_group(spark):
    rng = Random(2)
    base = generate_random_words(rng, 120)
    template = generate_random_words(rng, 50)
    long_doc = generate_random_words(rng, 500)
    near_threshold = [
        apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)
    ]
    templated = [
        template + generate_random_words(rng, rng.randint(4, 30)) for _ in range(60)
    ]
    sliding_windows = [long_doc[i : i + 100] for i in range(0, 400, 10)]
    texts = [
        " ".join(words)
        for words in near_threshold
        + templated
        + sliding_windows
        + sliding_windows[:1] * 100
    ]
    assert_matches_brute_force(spark, texts, tile_side=16)


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(3).sample(range(1000), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7777, 7777),
        (2000, 5000),
    ]
    with workspace(spark, "test") as materialize:
        roots = connected_components(
            table(spark, "a LONG, b LONG", edges), materialize
        ).collect()
    expected = [(node, min(path)) for node in path if node != min(path)] + [
        (node, 2000) for node in (*range(2001, 2300), 5000)
    ]
    assert sorted(map(tuple, roots)) == sorted(expected)


def test_deduplication_keeps_one_row_per_group_and_rows_with_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A B"),
        (3, "A B"),
        (None, "a b"),
        (None, None),
        (4, None),
        (5, "c"),
    ]
    docs = add_extra_columns(
        table(spark, DOCS_SCHEMA, rows), "kept", "component_id", "n_rows"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:3] for row in deduplicated_df.collect()), key=str) == sorted(
        [
            (*row, "extra")
            for row in [(2, "a b"), (None, "a b"), (None, None), (4, None), (5, "c")]
        ],
        key=str,
    )


def test_id_with_two_texts_merges_both_groups(spark):
    docs = table(
        spark, DOCS_SCHEMA, [(1, "a b"), (2, "c d"), (7, "a b"), (7, "c d"), (8, "e f")]
    )
    actual = sorted(near_duplicates(docs).select("doc_id", "component_id").collect())
    assert actual == [(1, 1), (2, 1), (7, 1), (7, 1), (8, 8)]


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicates(no_docs).collect() == []
