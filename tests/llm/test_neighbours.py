"""Test nearest-neighbour search against a brute-force search."""

import math

import numpy as np
import pytest

from dutyfree.llm import queries
from dutyfree.llm.neighbours import build_index, nearest_neighbours, recall
from dutyfree.llm.vantage_tree import CellPartitioner, TreeSearch, build_tree
from tests.llm.corpora import read_sample_rows

SCHEMA = "vec_id long, embedding array<double>, shard string"


def cosine(left, right):
    return math.fsum(a * b for a, b in zip(left, right)) / (
        math.hypot(*left) * math.hypot(*right)
    )


def brute_force_search(rows, query_stride, k=5):
    ranked = []
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        top_k = sorted(
            (-cosine(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        )[:k]
        ranked += [
            (query_id, rank, vec_id, pytest.approx(-neg_score, abs=1e-14))
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return ranked


def run_index_search(spark, rows, query_stride):
    vectors_df = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    queries_df = vectors_df.filter(f"vec_id % {query_stride} = 0")
    return sorted(
        map(
            tuple,
            nearest_neighbours(
                build_index(vectors_df, 300), queries_df, block_queries=40
            ).collect(),
        )
    )


def test_pruning_factor_one_is_exact_across_shards_with_ties_and_edge_cases(spark):
    points = np.random.default_rng(0).normal(size=(900, 3))
    points[::3] = points[0]
    rows = [*enumerate(points.tolist()), (1_000, [1.0, 2.0]), (1_001, [2.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    edge_cases = [
        (2_000 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)
    ] + [(None, rows[0][1]), rows[3], rows[10]]
    assert run_index_search(spark, rows + edge_cases, 10) == brute_force_search(
        rows, 10
    )


def test_extreme_magnitudes_and_empty_input(spark):
    assert run_index_search(
        spark, [(0, [3e200, 4e200]), (1, [4e-200, 3e-200])], 10
    ) == [(0, 1, 1, pytest.approx(0.96))]
    assert run_index_search(spark, [], 10) == []


def test_larger_pruning_factor_reduces_comparisons_within_error_bound():
    points = np.random.default_rng(1).normal(size=(8_000, 5))
    order, vantage_points, radii = build_tree(points)
    tree = {
        "ids": order,
        "vectors": points[order],
        "vantages": vantage_points,
        "radii": radii,
    }
    exact, approx = (
        TreeSearch(tree, np.arange(200), points[:200], 5) for _ in range(2)
    )
    exact.run(1.0)
    approx.run(1.5)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert (
        exact.best_ids == np.argsort(-unit_vectors[:200] @ unit_vectors.T)[:, 1:6]
    ).all()
    assert approx.compared < exact.compared < 0.3 * 200 * len(points)
    assert (
        np.sqrt(1 - approx.best_scores) <= 1.5 * np.sqrt(1 - exact.best_scores)
    ).all()
    assert (approx.best_ids[:, :, None] == exact.best_ids[:, None]).any(
        axis=2
    ).mean() >= 0.9


def test_query_routing_prunes_cells_without_missing_neighbours():
    points = np.random.default_rng(2).normal(size=(20_000, 4))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    partitioner = CellPartitioner(points[-8_192:])
    similarities = unit_vectors[:200] @ unit_vectors.T
    cell_ids = partitioner.home(points)
    neighbour_ids = np.argsort(-similarities)[:, :6]
    probes = set(
        zip(
            *partitioner.promising(
                points[:200], similarities[np.arange(200), neighbour_ids[:, -1]], 1.0
            )
        )
    )
    assert len(cell_ids) == len(points) and len(set(cell_ids)) == 128
    assert probes >= {
        (query, cell) for query in range(200) for cell in cell_ids[neighbour_ids[query]]
    }
    assert len(probes) < 0.05 * 128 * 200
    assert len(partitioner.promising(points[:1], np.array([-np.inf]), 9.0)[0]) == 128


def test_oversized_cell_is_split_and_larger_pruning_factor_lowers_recall(spark):
    points = np.random.default_rng(3).normal(size=(3_000, 6))
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(
        [(*row, "extra") for row in enumerate(points.tolist())], SCHEMA
    )
    index = build_index(vectors_df, 200)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    shards = [row.ids for row in index.trees.select("ids").collect()]
    assert sorted(sum(shards, [])) == list(range(3_000)) and max(map(len, shards)) < 250
    exact_df, approx_df = (
        nearest_neighbours(index, queries_df, factor=factor) for factor in (1, 50)
    )
    assert (
        0.4
        < recall(approx_df, exact_df)
        < recall(exact_df, exact_df)
        == recall(exact_df, exact_df.limit(0))
        == 1
    )


def test_report_recall(spark, sample_dir):
    expected = brute_force_search(
        read_sample_rows(sample_dir, "embeddings", ("vec_id", "embedding")), 50
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_vectors(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & {(row[0], row[2]) for row in expected}) >= 0.9 * len(expected)
