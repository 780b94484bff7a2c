"""Test that exact search matches brute force and that graph search achieves high recall."""

from dataclasses import replace
from math import inf, nan
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from adtally.llm import graph_search
from adtally.llm.exact_search import (
    NormBands,
    VerticalBlock,
    exact_top_k,
    quantize_embeddings,
)
from adtally.llm.graph_search import RecallTarget, RecallTooLowError, nearest_neighbours
from adtally.llm.neighbour_graph import NNDescentConfig, build_graph
from adtally.llm.plans import approximate_neighbours
from tests.llm.corpus import VECTORS_SCHEMA, table, brute_force_top_k, add_extra_columns

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [nan, 1.0]),
    (93, [-inf, 1.0]),
    (None, [1.0, 1.0]),
]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_search_handles_ties_and_duplicates_across_blocks(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (900, 19))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    candidates_df = add_extra_columns(
        table(spark, "vec_id LONG, embedding ARRAY<INT>", rows),
        "score",
        "row",
        "column",
    )
    result_df = exact_top_k(
        candidates_df,
        candidates_df.filter("vec_id < 40"),
        k=7,
        block_rows=100,
        block_queries=15,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, rows[:40], 7)


def test_bounds_prune_most_products_when_leading_dimensions_dominate():
    vectors = np.random.default_rng(1).normal(size=(6000, 64)) * 0.85 ** np.arange(64)
    block = VerticalBlock(np.arange(len(vectors)), vectors)
    _, neighbour_ids, _ = block.search(np.full(30, -1), vectors[:30], 5)
    assert np.array_equal(
        neighbour_ids.reshape(30, 5), np.argsort(-vectors[:30] @ vectors.T)[:, :5]
    )
    assert block.products < 0.3 * 30 * vectors.size


def test_score_threshold_is_inclusive_and_prunes_products_and_rows():
    vectors = np.random.default_rng(4).integers(-20, 21, (2000, 64))
    queries = vectors[:30] + 1
    max_scores = (queries @ vectors.T).max(axis=1)
    baseline_block, pruned_block = (
        VerticalBlock(np.arange(len(vectors)), vectors) for _ in range(2)
    )
    assert len(baseline_block.search(np.full(30, -1), queries, 5)[2]) == 150
    assert np.array_equal(
        pruned_block.search(np.full(30, -1), queries, 5, max_scores)[2], max_scores
    )
    assert pruned_block.products < 0.5 * baseline_block.products


def test_query_visits_only_blocks_that_can_reach_score_threshold(spark):
    bands = NormBands(
        [(8.0, 9.0, range(0, 1)), (4.0, 5.0, range(1, 3)), (0.0, 1.0, range(3, 4))], 4
    )
    rows = [
        (1, 2.0, 10.5),
        (2, 2.0, 10.0),
        (3, 2.0, -1.0),
        (4, 2.0, None),
        (5, inf, 99.0),
    ]
    visits_df = bands.visits(
        table(spark, "vec_id LONG, norm DOUBLE, floor DOUBLE", rows), range(1, 4)
    )
    unpruned_visits = [
        (query_id, column) for query_id in (3, 4, 5) for column in (1, 2, 3)
    ]
    assert collect_sorted_rows(visits_df.select("vec_id", "column")) == [
        (2, 1),
        (2, 2),
        *unpruned_visits,
    ]


def test_norm_bands_balance_skewed_norms_and_assign_each_candidate_once(spark):
    candidates_df = spark.range(3000).selectExpr(
        "id AS vec_id", "double(IF(id % 3 = 0, 1500, id)) AS norm"
    )
    bands = NormBands.of(candidates_df, block_rows=100, min_bands=1)
    assignments = [
        row
        for wave in bands.waves()
        for row in bands.members(candidates_df, wave).collect()
    ]
    assert sorted(row.vec_id for row in assignments) == list(range(3000))
    assert np.bincount([row.column for row in assignments]).max() < 150


@pytest.mark.parametrize("k", [3, 70])
def test_norm_pruning_keeps_low_norm_matches_for_negated_queries(spark, k):
    rng = np.random.default_rng(5)
    rows = list(
        enumerate(
            (rng.integers(0, 4, (600, 10)) * 2 ** rng.integers(0, 9, (600, 1))).tolist()
        )
    )
    queries = (
        rows[:15]
        + [(1000 + vec_id, [-x for x in vector]) for vec_id, vector in rows[:15]]
        + [(2000, [0])]
    )
    input_dfs = (
        table(spark, "vec_id LONG, embedding ARRAY<INT>", input_rows)
        for input_rows in (rows, queries)
    )
    padded = [(vec_id, (vector + [0] * 10)[:10]) for vec_id, vector in queries]
    assert collect_sorted_rows(
        exact_top_k(*input_dfs, k=k, block_rows=40)
    ) == brute_force_top_k(rows, padded, k)


def test_vectors_are_not_pruned_when_squared_norm_underflows(spark):
    schema = "vec_id LONG, embedding ARRAY<DOUBLE>"
    candidates_df = table(
        spark,
        schema,
        [(vec_id, [0.0] * 8 + [vec_id * 1e-170]) for vec_id in range(200)],
    )
    result_df = exact_top_k(
        candidates_df,
        table(spark, schema, [(-1, [0.0] * 8 + [1e100])]),
        k=2,
        block_rows=40,
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [199, 198]


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(vec_id, [2**31, vec_id % 5]) for vec_id in range(60)]
    vectors_df = table(spark, "vec_id LONG, embedding ARRAY<LONG>", rows)
    assert collect_sorted_rows(
        exact_top_k(vectors_df, vectors_df, k=3)
    ) == brute_force_top_k(rows, rows, 3)


def test_large_vectors_raise_only_when_top_k_score_overflows(spark):
    vectors_df = quantize_embeddings(
        table(
            spark,
            VECTORS_SCHEMA,
            [(0, [1, 0]), (1, [0.5, 0.5]), (2, [5e7, 0]), (3, [-1e16, 0])],
        ),
        64,
    )
    query_df = vectors_df.filter("vec_id = 0")
    assert collect_sorted_rows(exact_top_k(vectors_df, query_df, k=2)) == [
        (0, 1, 2, 204_800_000_000),
        (0, 2, 1, 2048),
    ]
    with pytest.raises(Exception, match="query 0 and vector 3 overflows"):
        exact_top_k(vectors_df, query_df, k=3).collect()


def test_exact_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [0.51, -0.01]),
        (2, [0.0, 0.0]),
        (3, [1.0]),
        (4, []),
        (5, [-1.0, 1.0]),
        (5, [-1.0, 1.0]),
    ]
    df = quantize_embeddings(table(spark, VECTORS_SCHEMA, rows + INVALID_VECTORS), 4)
    result_df = exact_top_k(df, df.filter("vec_id = 1 OR vec_id >= 90"))
    assert collect_sorted_rows(result_df) == [
        (1, 1, 3, 8),
        (1, 2, 2, 0),
        (1, 3, 4, 0),
        (1, 4, 5, -12),
        (1, 5, 5, -12),
    ]
    assert (
        exact_top_k(df.limit(0), df).collect()
        == exact_top_k(df, df.limit(0)).collect()
        == []
    )


def test_graph_search_has_high_recall_on_sample_data(spark, large_sample_dir):
    embeddings = pq.read_table(f"{large_sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    queries = [
        (vec_id, vector) for vec_id, vector in vectors.items() if vec_id % 20 == 0
    ]
    actual = collect_sorted_rows(approximate_neighbours(spark, large_sample_dir))
    expected = brute_force_top_k(vectors.items(), queries, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) > 0.98
    assert all(
        score == pytest.approx(np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12)
        for query_id, _, vec_id, score in actual
    )


def test_graph_search_handles_unindexed_queries_and_varying_norms(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))).astype(
        np.float32
    )
    # A third of the rows duplicate the vector with the largest norm, so they are each other's top matches.
    vectors[::3] = vectors[np.linalg.norm(vectors, axis=1).argmax()] * 1.1
    rows = list(enumerate(vectors.tolist()))
    queries = list(enumerate(rng.normal(size=(30, 12)).tolist(), 5000))
    graph = build_graph(
        table(spark, VECTORS_SCHEMA, rows), NNDescentConfig(degree=16, cell_nodes=32)
    )
    assert graph.members.count() == len(rows) and graph.links.count() == 1001
    actual = collect_sorted_rows(
        nearest_neighbours(
            graph,
            table(spark, VECTORS_SCHEMA, queries + rows[3:4]),
            k=10,
            beam_width=48,
        )
    )
    assert recall(actual, brute_force_top_k(rows, queries, 10)) > 0.95
    assert [row[2] for row in actual if row[0] == 3] == [0, *range(6, 33, 3)]


def test_beam_widens_when_recall_is_below_target(spark):
    rng = np.random.default_rng(3)
    rows = list(enumerate(rng.normal(size=(1200, 32)).astype(np.float32).tolist()))
    queries = list(
        enumerate(rng.normal(size=(25, 32)).astype(np.float32).tolist(), 5000)
    )
    graph = build_graph(table(spark, VECTORS_SCHEMA, rows), NNDescentConfig(degree=12))
    expected = brute_force_top_k(rows, queries, 5)

    def measure_recall(min_recall):
        result_df = nearest_neighbours(
            graph,
            table(spark, VECTORS_SCHEMA, queries),
            5,
            16,
            RecallTarget(min_recall),
        )
        return recall(collect_sorted_rows(result_df), expected)

    assert measure_recall(0) < 0.9 <= measure_recall(0.9)


def test_disconnected_graph_returns_complete_results_or_raises(spark):
    rows = [(vec_id, [float(vec_id), 1.0]) for vec_id in range(30)]
    graph = build_graph(table(spark, VECTORS_SCHEMA, rows))
    query_df = table(spark, VECTORS_SCHEMA, rows[9:10])
    disconnected_graph = replace(graph, links=graph.links.limit(0))
    for target in (RecallTarget(), RecallTarget(min_recall=0)):
        assert collect_sorted_rows(
            nearest_neighbours(disconnected_graph, query_df, k=2, target=target)
        ) == brute_force_top_k(rows, rows[9:10], 2)
    with pytest.raises(RecallTooLowError):
        nearest_neighbours(
            disconnected_graph, query_df, k=2, target=RecallTarget(max_beam=192)
        )


def test_nn_descent_converges_from_poor_initialization(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 8))
    rows = list(
        enumerate(
            (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            .astype(np.float32)
            .tolist()
        )
    )
    graph = build_graph(
        table(spark, VECTORS_SCHEMA, rows),
        NNDescentConfig(degree=16, offers=2, partitions=2, cell_nodes=4),
    )
    edges = [
        (node, 0, neighbour)
        for node, neighbours in graph.links.collect()
        for neighbour in neighbours
    ]
    assert recall(edges, brute_force_top_k(rows, rows, 10)) > 0.98


def test_recall_is_measured_against_exact_search(spark):
    vectors_df = table(
        spark, VECTORS_SCHEMA, [(vec_id, [float(vec_id)]) for vec_id in range(5)]
    )
    neighbours_df = table(
        spark, "query_id LONG, vec_id LONG", [(1, 4), (1, 2), (2, 4), (2, 3), (3, 1)]
    )
    assert (
        graph_search.recall(
            neighbours_df, vectors_df, vectors_df.filter("vec_id < 3"), k=2
        )
        == 0.75
    )


def test_graph_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [0.5]),
        (4, [-1.0, 2.0]),
        (5, [1.0, 4.0]),
    ]
    edge_cases = [(6, [0.0, 0.0]), (7, []), rows[0], *INVALID_VECTORS]
    df = add_extra_columns(
        table(spark, VECTORS_SCHEMA, rows + edge_cases), "vector", "node", "score"
    )
    assert collect_sorted_rows(
        nearest_neighbours(build_graph(df), df)
    ) == brute_force_top_k(rows, rows, 20)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_node_graph_returns_no_neighbours(spark, rows):
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    assert nearest_neighbours(build_graph(vectors_df), vectors_df).collect() == []


def test_edges_and_beams_are_not_written_exploded_and_full_search_runs_once(spark):
    rows = list(
        enumerate(
            np.random.default_rng(6).normal(size=(600, 24)).astype(np.float32).tolist()
        )
    )
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    original_write = DataFrameWriter.parquet
    original_entry_points = graph_search._entry_points
    written_row_counts, query_counts = [], []

    def write_spy(writer, path):
        original_write(writer, path)
        written_row_counts.append(pq.read_table(path, columns=[]).num_rows)

    def entry_points_spy(graph, queries_df):
        query_counts.append(queries_df.count())
        return original_entry_points(graph, queries_df)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        graph = build_graph(vectors_df, NNDescentConfig(degree=12, partitions=2))
        with patch.object(graph_search, "_entry_points", entry_points_spy):
            actual = collect_sorted_rows(
                nearest_neighbours(graph, vectors_df, 2, 32, RecallTarget(n_queries=20))
            )
    assert max(written_row_counts) <= 6 * len(rows)
    assert set(query_counts[:-1]) == {20} and query_counts[-1] == len(rows)
    assert recall(actual, brute_force_top_k(rows, rows, 2)) > 0.95
