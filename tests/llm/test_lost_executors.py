"""Test that corpus queries return the same rows under simulated executor loss."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql import SparkSession

from kiosklens.llm import queries
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples

QUERIES = [
    queries.deduplicated_lines,
    queries.document_shards,
    queries.quality_scores,
    queries.secret_findings,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.document_licenses,
]


@contextmanager
def losing_executors(
    spark: SparkSession, times: int, seconds_apart: float
) -> Iterator[None]:
    """Periodically drop all shuffle outputs and cached blocks while the context is active."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(times):
            if stop_event.wait(seconds_apart):
                return
            block_manager = spark_env.blockManager()
            spark_env.mapOutputTracker().removeOutputsOnHost(
                block_manager.blockManagerId().host()
            )
            for rdd_id in spark._jsc.getPersistentRDDs():
                block_manager.master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.fixture(scope="module")
def runs(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs = {query.__name__: partial(query, spark, tables_dir) for query in QUERIES}
    # Spark allows four attempts per stage, so it tolerates three failures regardless of timing.
    with losing_executors(spark, times=3, seconds_apart=3):
        recovered = corpora.collect_results(spark, **jobs)
    return recovered, corpora.collect_results(spark, **jobs)


@pytest.mark.parametrize("query", QUERIES)
def test_result_is_unchanged_after_executor_loss(runs, query):
    recovered, baseline = (
        to_sorted_tuples(row.values() for row in run[query.__name__]) for run in runs
    )
    assert baseline and recovered == baseline
