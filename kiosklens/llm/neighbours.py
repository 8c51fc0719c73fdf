"""Approximate nearest neighbour search by cosine similarity, using a k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. An exact search on a
sample of queries provides the ground truth, and the number of leaves probed per query is increased
until the target recall is reached. Adjacent leaves are grouped into buckets (the ``shelf`` column).
Each bucket's vectors and queries are partitioned into a grid of cells to bound the work per task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr, mode, size, xxhash64

from kiosklens.llm import arrays
from kiosklens.llm.frames import broadcast_object, long_array_literal, materialize
from kiosklens.llm.kmeans_tree import KMeansTree
from kiosklens.runtime import get_parallelism

_MATCH_SCHEMA = "query_id long, query_key long, vec_id long, leaf int, score double"
_MATMUL_BATCH_ROWS = 256
# Matrix products may round equal cosines differently, so candidates within this margin are rescored.
_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Tree parameters, target recall, and size limits for samples and tasks."""

    recall: float = 0.97
    calibration_queries: int = 256
    """Maximum number of distinct query vectors used to calibrate recall."""
    sample_values: int = 1 << 21
    """Maximum total number of vector components sampled to fit the tree."""
    branching: int = 16
    leaf_size: int = 32
    cell_values: int = 1 << 20
    """Approximate number of vector components per task, for each of the index and query sides."""


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score`` (double-precision cosine similarity). Ties are
    broken by the smaller id, and a query never matches its own id. If there are fewer than ``k``
    candidates, all are returned.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension in ``vectors``. Rows are
    deduplicated, and queries with the same id but different vectors are searched separately. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = _VectorIndex.build(_filter_valid_vectors(vectors), k, settings)
    queries = _filter_valid_vectors(queries).where(f"size(vector) = {index.dimensions}")
    queries = queries.selectExpr(
        "vec_id AS query_id", "xxhash64(vector) AS query_key", "vector"
    )
    queries = materialize(queries, "queries")
    matches = index.search(queries, index.calibrated_visits(queries, settings))
    return matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    ).distinct()


@dataclass(frozen=True)
class _IndexLayout:
    """The k-means tree, with each leaf's vector count (``sizes``) and bucket id (``shelves``)."""

    tree: KMeansTree
    sizes: np.ndarray
    shelves: np.ndarray

    def visit(self, query: np.ndarray, n_probes: int, min_rows: int) -> list[int]:
        """Return the best ``n_probes`` leaves, plus any more needed to cover ``min_rows`` vectors."""
        ranked_leaves = self.tree.best_bin_first(query)
        leaves = list(itertools.islice(ranked_leaves, n_probes))
        while self.sizes[leaves].sum() < min_rows and len(leaves) < self.tree.leaves:
            leaves.append(next(ranked_leaves))
        return leaves


@dataclass(frozen=True)
class _VectorIndex:
    """Vectors indexed by ``leaf`` for top-``k`` search."""

    filed: DataFrame
    layout: Broadcast[_IndexLayout]
    dimensions: int
    cell_rows: int
    k: int

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, settings: SearchSettings
    ) -> _VectorIndex:
        # Identical vectors tie, so only their k + 1 smallest ids can ever be in the top k.
        duplicate_rank = (
            "row_number() OVER (PARTITION BY vector ORDER BY vec_id) AS copy"
        )
        vectors = materialize(
            vectors.selectExpr("*", duplicate_rank).where(f"copy <= {k + 1}"), "vectors"
        )
        dimensions = (
            vectors.select(mode(size("vector"), deterministic=True)).first()[0] or 1
        )
        vectors = vectors.where(f"size(vector) = {dimensions}")

        hash_ordered = vectors.where("copy = 1").orderBy(xxhash64("vector"))
        sample = hash_ordered.limit(
            max(1, settings.sample_values // dimensions)
        ).toArrow()
        points = _l2_normalize(_to_scaled_matrix(sample["vector"], dimensions))
        tree = KMeansTree.fit(points, settings.branching, settings.leaf_size)
        broadcast_tree = broadcast_object(vectors.sparkSession, tree)

        @arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_tree.value.leaves_of(_to_scaled_matrix(batch, dimensions))
            )

        indexed = vectors.select(
            "vec_id", "vector", assign_leaf("vector").alias("leaf")
        )
        indexed = materialize(indexed, "leaves")
        leaf_sizes = _count_by_value(indexed, "leaf", tree.leaves)
        cell_rows = max(1, settings.cell_values // dimensions)
        bucket_ids = np.unique(
            arrays.lengths_to_offsets(leaf_sizes)[:-1] // cell_rows, return_inverse=True
        )[1]
        layout = broadcast_object(
            vectors.sparkSession, _IndexLayout(tree, leaf_sizes, bucket_ids)
        )
        return cls(indexed, layout, dimensions, cell_rows, k)

    def calibrated_visits(self, queries: DataFrame, settings: SearchSettings) -> int:
        """Return the number of leaves to probe to reach the target recall on a query sample.

        Query vectors are deduplicated first, so that duplicates cannot dominate the sample.
        """
        tree = self.layout.value.tree
        distinct_queries = queries.groupBy("query_key", "vector").agg(
            F.min("query_id").alias("query_id")
        )
        sample = distinct_queries.orderBy("query_key", "query_id").limit(
            settings.calibration_queries
        )
        sample = materialize(sample.select(queries.columns), "calibration-queries")
        ground_truth = self.search(sample, tree.leaves).groupBy("query_id", "query_key")
        ground_truth = ground_truth.agg(collect_list("leaf").alias("leaves"))
        ground_truth = ground_truth.join(sample, ["query_id", "query_key"]).toArrow()
        probe_ranks = [np.zeros(0)]
        for query, leaves in zip(
            _to_scaled_matrix(ground_truth["vector"], self.dimensions),
            ground_truth["leaves"],
        ):
            probe_ranks.append(
                np.argsort(list(tree.best_bin_first(query)))[leaves.as_py()]
            )
        probe_ranks = np.concatenate(probe_ranks)
        n_probes = 1
        while n_probes < tree.leaves and np.sum(
            probe_ranks < n_probes
        ) < settings.recall * len(probe_ranks):
            n_probes = math.ceil(1.1 * n_probes)
        return n_probes

    def search(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Probe ``n_probes`` leaves per query and return ``_MATCH_SCHEMA`` rows with a ``rank``."""
        layout = self.layout.value
        dimensions = self.dimensions
        k = self.k
        probes = materialize(self._probes(queries, n_probes), "probes")
        bucket_sizes = np.bincount(layout.shelves, weights=layout.sizes)
        n_vector_splits = self._parts(bucket_sizes)
        n_query_splits = self._parts(
            _count_by_value(probes, "shelf", len(bucket_sizes))
        )

        probes = probes.selectExpr(
            "*",
            f"pmod(xxhash64(query_id, query_key), {n_query_splits}) AS line",
            f"explode(sequence(0L, {n_vector_splits} - 1)) AS column",
        )
        indexed = self.filed.withColumn(
            "shelf", expr(f"{long_array_literal(layout.shelves)}[leaf]")
        )
        indexed = indexed.selectExpr(
            "*",
            f"explode(sequence(0L, {n_query_splits} - 1)) AS line",
            f"pmod(xxhash64(vec_id, vector), {n_vector_splits}) AS column",
        )

        def search_cell(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return _search_cell(query_table, vector_table, dimensions, k)

        cell_keys = ("shelf", "line", "column")
        cells = probes.groupBy(*cell_keys).cogroup(indexed.groupBy(*cell_keys))
        matches = cells.applyInArrow(search_cell, _MATCH_SCHEMA)
        rank = "row_number() OVER (PARTITION BY query_id, query_key ORDER BY score DESC, vec_id)"
        return matches.selectExpr("*", f"{rank} AS rank").where(f"rank <= {k}")

    def _parts(self, bucket_sizes: np.ndarray) -> str:
        """Return a SQL expression for the number of splits in a row's bucket (``shelf``)."""
        n_splits = np.maximum(1, np.round(bucket_sizes / self.cell_rows))
        return f"{long_array_literal(n_splits)}[int(shelf)]"

    def _probes(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Return one row per query and probed bucket (``shelf``), with the ``leaves`` to probe."""
        broadcast_layout = self.layout
        dimensions = self.dimensions
        min_rows = self.k + 1

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            layout = broadcast_layout.value
            for batch in batches:
                for row_idx, query in enumerate(
                    _to_scaled_matrix(batch["vector"], dimensions)
                ):
                    leaves = np.sort(layout.visit(query, n_probes, min_rows))
                    bucket_ids, bucket_idx = np.unique(
                        layout.shelves[leaves], return_inverse=True
                    )
                    leaves_per_bucket = arrays.build_list_array(
                        bucket_idx, pa.array(leaves), len(bucket_ids)
                    )
                    replicated = batch.take(np.full(len(bucket_ids), row_idx))
                    yield replicated.append_column("shelf", bucket_ids).append_column(
                        "leaves", leaves_per_bucket
                    )

        output_schema = f"{queries.schema.toDDL()}, shelf long, leaves array<long>"
        # Tree traversal is CPU-heavy for its input size, so don't let Spark size these tasks by bytes.
        repartitioned = queries.repartition(
            get_parallelism(queries.sparkSession), "query_id", "query_key"
        )
        return repartitioned.mapInArrow(route_queries, output_schema)


def _count_by_value(df: DataFrame, column: str, length: int) -> np.ndarray:
    """Count the rows for each value of ``column`` in ``range(length)``."""
    counts = np.zeros(length, dtype=np.int64)
    value_counts = df.groupBy(column).count().toArrow()
    counts[value_counts[column].to_numpy()] = value_counts["count"].to_numpy()
    return counts


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to avoid overflow and keep cosines exact."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _search_cell(
    query_table: pa.Table, vector_table: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest vectors from the leaves it probes in this cell."""
    vector_table = vector_table.sort_by("leaf")
    queries = _to_scaled_matrix(query_table["vector"], dimensions)
    vectors = _to_scaled_matrix(vector_table["vector"], dimensions)
    query_idx, vector_idx = _select_top_k_candidates(
        query_table, vector_table, _l2_normalize(queries), _l2_normalize(vectors), k
    )
    scores = np.empty(len(query_idx))
    for batch_slice in arrays.iter_batch_slices(
        np.full(len(query_idx), 8 * dimensions)
    ):
        a = queries[query_idx[batch_slice]]
        b = vectors[vector_idx[batch_slice]]
        scores[batch_slice] = (a * b).sum(axis=1) / (
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        )
    order = np.lexsort(
        [vector_table["vec_id"].to_numpy()[vector_idx], -scores, query_idx]
    )
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    query_columns = {
        name: query_table[name].take(query_idx[top_k])
        for name in ("query_id", "query_key")
    }
    match_columns = {
        name: vector_table[name].take(vector_idx[top_k]) for name in ("vec_id", "leaf")
    }
    return pa.table({**query_columns, **match_columns, "score": scores[top_k]})


def _select_top_k_candidates(
    query_table: pa.Table,
    vector_table: pa.Table,
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector row indices of pairs that entered a query's running top ``k``."""
    query_ids = query_table["query_id"].to_numpy()
    vec_ids = vector_table["vec_id"].to_numpy()
    probe_leaves = pc.list_flatten(query_table["leaves"]).to_numpy()
    order = np.argsort(probe_leaves)
    probe_rows = pc.list_parent_indices(query_table["leaves"]).to_numpy()[order]
    probe_leaves = probe_leaves[order]
    leaves = vector_table["leaf"].to_numpy()
    batch_starts = np.flatnonzero(
        arrays.mark_run_starts(leaves, np.arange(len(leaves)) // _MATMUL_BATCH_ROWS)
    )

    # Cosines are at least -1, so a query's first k vectors always qualify and self-matches never do.
    top_scores = np.full((len(queries), k), -2.0)
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for start, end in zip(batch_starts, [*batch_starts[1:], len(leaves)]):
        query_rows = probe_rows[
            slice(*np.searchsorted(probe_leaves, [leaves[start], leaves[start] + 1]))
        ]
        scores = queries[query_rows] @ vectors[start:end].T
        scores[query_ids[query_rows, None] == vec_ids[start:end]] = -3.0
        top_scores[query_rows] = np.partition(
            np.hstack([top_scores[query_rows], scores]), -k, axis=1
        )[:, -k:]
        query_idx, vector_idx = np.nonzero(
            scores >= top_scores[query_rows, :1] - _SCORE_TOLERANCE
        )
        pairs.append(np.stack([query_rows[query_idx], start + vector_idx]))
    return tuple(np.hstack(pairs))
