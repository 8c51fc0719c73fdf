"""Test approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from kiosklens.llm import queries
from kiosklens.llm.kmeans_tree import KMeansTree
from kiosklens.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.llm import corpora

SCHEMA = (
    "vec_id long, embedding array<double>, vector string, leaf string, score string"
)
EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [0.0, 1.0]),
    (3, [0.0, -1e300]),
    (4, [-2.0, 0.0]),
    (5, None),
    (6, [0.0, 0.0]),
    (7, [1.0, None]),
    (8, [1.0, math.nan]),
    (9, [1.0, -math.inf]),
    (10, []),
    (11, [1.0, 0.0, 0.0]),
    (None, [1.0, 0.1]),
]


def make_clustered_vectors() -> np.ndarray:
    """Generate vectors in 40 clusters, with one vector duplicated in a third of the rows."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
    vectors += 0.4 * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    return vectors


def assert_close_to_brute_force(
    actual: list[dict], vectors: np.ndarray, query_stride: int
) -> None:
    """Assert that scores are exact and correctly ranked, and that recall@5 is at least 0.9."""
    norms, hits = np.linalg.norm(vectors, axis=1), []
    assert {row["query_id"] for row in actual} == set(
        range(0, len(vectors), query_stride)
    )
    for query_id in range(0, len(vectors), query_stride):
        cosines = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        cosines[query_id] = -2
        neighbours = sorted(
            (row for row in actual if row["query_id"] == query_id),
            key=lambda r: r["rank"],
        )
        assert [row["rank"] for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row["score"], row["vec_id"])
        )
        assert all(
            row["score"] == pytest.approx(cosines[row["vec_id"]], abs=1e-14)
            for row in neighbours
        )
        hits += [
            row["vec_id"] in np.argsort(-cosines, kind="stable")[:5]
            for row in neighbours
        ]
    assert np.mean(hits) >= 0.9


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    def make_df(rows):
        return spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)

    clustered_df = make_df(enumerate(make_clustered_vectors().tolist()))
    edge_case_df = make_df(EDGE_CASE_VECTORS)
    small_settings = SearchSettings(
        calibration_queries=100, sample_values=16_000, cell_values=1600
    )
    return corpora.collect_results(
        spark,
        sample=lambda: queries.nearest_embeddings(spark, sample_tables),
        clustered=lambda: find_nearest_neighbours(
            clustered_df, clustered_df.where("vec_id % 5 = 0"), 5, small_settings
        ),
        odd=lambda: find_nearest_neighbours(edge_case_df, edge_case_df, 5),
        no_vectors=lambda: find_nearest_neighbours(make_df([]), edge_case_df, 5),
        no_queries=lambda: find_nearest_neighbours(edge_case_df, make_df([]), 5),
    )


def test_recall_on_sample_table(runs, sample_tables):
    table = pq.read_table(f"{sample_tables}/embeddings.parquet").sort_by("vec_id")
    assert_close_to_brute_force(
        runs["sample"], np.array(table["embedding"].to_pylist()), 50
    )


def test_recall_with_bounded_samples_small_cells_and_skewed_data(runs):
    assert_close_to_brute_force(runs["clustered"], make_clustered_vectors(), 5)
    duplicate_neighbours = [row for row in runs["clustered"] if row["query_id"] == 15]
    assert corpora.columns(duplicate_neighbours, "rank", "vec_id") == list(
        enumerate([0, 3, 6, 9, 12], 1)
    )


def test_duplicates_of_first_sampled_query_do_not_reduce_recall(spark):
    def make_df(vectors):
        rows = enumerate(vectors.tolist())
        return spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    distinct_vectors = np.random.default_rng(7).normal(size=(2000, 16))
    first_sampled_id = (
        make_df(distinct_vectors)
        .selectExpr("min_by(vec_id, xxhash64(embedding))")
        .first()[0]
    )
    vectors = np.vstack(
        [distinct_vectors, np.tile(distinct_vectors[first_sampled_id], (1000, 1))]
    )
    df = make_df(vectors)
    actual = (
        find_nearest_neighbours(df, df.where("vec_id % 3 = 0"), 5).toArrow().to_pylist()
    )
    assert_close_to_brute_force(actual, vectors, 3)


def test_best_bin_first_starts_at_query_leaf_and_visits_each_leaf_once():
    vectors = make_clustered_vectors()
    tree = KMeansTree.fit(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 4, 20
    )
    assert tree.leaves > 100
    for query, leaf in zip(vectors[:20], tree.leaves_of(vectors[:20])):
        visit_order = list(tree.best_bin_first(query))
        assert visit_order[0] == leaf
        assert sorted(visit_order) == list(range(tree.leaves))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(runs):
    assert sorted(row["query_id"] for row in runs["odd"]) == sorted([1, 2, 3, 4] * 3)
    neighbours = [row for row in runs["odd"] if row["query_id"] == 1]
    assert corpora.columns(neighbours, "rank", "vec_id", "score") == [
        (1, 2, 0),
        (2, 3, 0),
        (3, 4, -1),
    ]


def test_empty_vectors_or_queries(runs):
    assert runs["no_vectors"] == runs["no_queries"] == []
