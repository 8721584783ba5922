import math

import numpy as np
import pyarrow as pa
import pytest

from modelmill.llm.jobs import embedding_neighbours
from modelmill.llm.neighbours import (
    IndexCell,
    ForestIndex,
    search_all,
    filter_valid_vectors,
)
from modelmill.llm.projections import Forest
from modelmill.runtime import create_local_dataframe
from tests.llm.texts import read_table_as_dict

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarities(vectors: dict, query_id: int) -> dict:
    normalized = {
        vec_id: np.divide(vec, math.hypot(*vec)) for vec_id, vec in vectors.items()
    }
    return {
        vec_id: math.fsum(vec * normalized[query_id])
        for vec_id, vec in normalized.items()
        if vec_id != query_id
    }


def validate_and_compute_recall(neighbours, vectors: dict, query_ids, k=5) -> float:
    """Assert that ranks and scores are correct, then return recall@k."""
    rows = neighbours.orderBy("rank").collect()
    hits = []
    assert {row.query_id for row in rows} == set(query_ids)
    for query_id in query_ids:
        exact_scores, query_rows = cosine_similarities(vectors, query_id), [
            row for row in rows if row.query_id == query_id
        ]
        assert [row["rank"] for row in query_rows] == list(
            range(1, min(k, len(exact_scores)) + 1)
        )
        assert all(
            row.score == pytest.approx(exact_scores[row.vec_id], abs=1e-14)
            for row in query_rows
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        ground_truth = sorted(
            exact_scores, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )[:k]
        hits += [row.vec_id in ground_truth for row in query_rows]
    return np.mean(hits)


def test_forest_search_starts_at_query_leaves_and_visits_all_leaves():
    points = np.random.default_rng(0).standard_normal((400, 8)).astype(np.float32)
    forest = Forest.grow(points, trees=3, depth=4, seed=0)
    visit_order = list(forest.search(points[7]))
    assert visit_order[:3] == forest.leaves(points)[7].tolist() and sorted(
        visit_order
    ) == list(range(48))
    assert np.bincount(forest.leaves(points).ravel()).tolist() == [25] * 48


def test_cell_respects_leaf_size_and_returns_unique_candidates():
    points = np.random.default_rng(2).standard_normal((5000, 8))
    cell = IndexCell(
        pa.table({"id": range(5000), "vector": list(points)}), 8, leaf_size=64, seed=0
    )
    assert max(map(len, cell.members)) <= 64
    assert sorted(cell.candidates(points[0], 10**6)) == list(range(5000))
    assert 500 <= len(set(cell.candidates(points[0], 500))) < 564


def test_job_meets_recall_target(spark, small):
    vectors = read_table_as_dict(small, "embeddings", "vec_id", "embedding")
    neighbours = embedding_neighbours(spark, small)
    assert neighbours.dtypes[:2] == [("query_id", "bigint"), ("rank", "int")]
    assert (
        validate_and_compute_recall(
            neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
        >= 0.9
    )


def test_clustered_data_needs_small_search_budget_and_hot_vector_spans_cells_and_lanes(
    spark,
):
    rng = np.random.default_rng(1)
    points = rng.normal(rng.standard_normal((40, 12))[np.arange(3000) % 40], 0.2)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_local_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    index = ForestIndex.build(df, trees=4, leaf_size=24, cell_rows=300)
    assert index.trunk().sizes.sum() == 3000 and index.trunk().cell_counts.max() >= 4
    non_hot_queries = filter_valid_vectors(
        df.filter("vec_id % 120 = 1"), "vec_id", "embedding"
    )
    assert math.prod(index.budget_for(non_hot_queries, 5, 0.9)) < 300
    neighbours = index.search(df.filter("vec_id % 61 = 0"), queries_per_lane=5).cache()
    assert validate_and_compute_recall(neighbours, vectors, range(0, 3000, 61)) >= 0.9
    ties = neighbours.filter("query_id = 183").orderBy("rank").collect()
    assert [row.vec_id for row in ties] == [0, 3, 6, 9, 12]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 1e-200], 2: [1e200, 1e200], -3: [-1.0, 0.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [*valid.items(), (0, valid[0]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    df = create_local_dataframe(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 id", "2 vector", "3 score"
    )
    assert (
        validate_and_compute_recall(ForestIndex.build(df).search(df), valid, valid) == 1
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_2d = {0: [1.0, 0.0], 1: [1.0, 1.0], 2: [0.0, 1.0]}
    vectors_3d = {3: [1.0] * 3, 4: [1.0, 2.0, 3.0]}
    df = create_local_dataframe(
        spark, (vectors_2d | vectors_3d | {5: [1.0]}).items(), VECTORS_SCHEMA
    )
    neighbours = search_all(df, df).cache()
    assert (
        validate_and_compute_recall(
            neighbours.filter("query_id < 3"), vectors_2d, vectors_2d
        )
        == 1
    )
    assert (
        validate_and_compute_recall(
            neighbours.filter("query_id >= 3"), vectors_3d, vectors_3d
        )
        == 1
    )
    with pytest.raises(ValueError, match="cannot hold vectors of lengths"):
        ForestIndex.build(df)


def test_empty_input_returns_no_neighbours(spark):
    df = create_local_dataframe(spark, [], VECTORS_SCHEMA)
    assert ForestIndex.build(df).search(df).count() == search_all(df, df).count() == 0
