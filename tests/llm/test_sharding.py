"""Test that shards are complete, ordered, contiguous and balanced, even with skewed input."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from kiosklens.llm import queries
from kiosklens.llm.sharding import assign_shards, write_shards
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text


def make_skewed_corpus() -> list[corpora.Document]:
    """Build a corpus where a third of the rows are identical and all other texts occur twice."""
    return [(7, make_random_text("hot", 40))] * 1000 + [
        (i, make_random_text(i // 2, i // 2 % 80)) for i in range(2000)
    ]


def compute_relative_shard_sizes(rows: list[dict], num_shards: int) -> list[float]:
    """Return each shard's size divided by the mean shard size."""
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    return [sizes[shard] * num_shards / sizes.total() for shard in range(num_shards)]


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    skewed_df = documents(spark, make_skewed_corpus(), clashing=False)
    return corpora.collect_results(
        spark,
        sample=lambda: queries.document_shards(spark, sample_tables),
        hot=lambda: assign_shards(skewed_df, 12),
        relaid=lambda: assign_shards(skewed_df.repartition(7), 12),
        by_id=lambda: assign_shards(
            skewed_df, 5, key="doc_id - 100", max_range_bytes=500
        ),
        odd=lambda: assign_shards(
            documents(spark, corpora.make_edge_case_documents()), 16
        ),
        empty=lambda: assign_shards(documents(spark, []), 16),
    )


@pytest.mark.parametrize("run", ["sample", "hot", "by_id", "odd"])
def test_slots_are_contiguous(runs, run):
    slots_by_shard = defaultdict(list)
    for row in runs[run]:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert slots_by_shard.keys() <= set(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_corpus_shards_are_complete_and_balanced(runs, sample_tables):
    texts = [
        (doc_id, text.encode())
        for doc_id, text in corpora.read_sample_documents(sample_tables)
    ]
    expected = to_sorted_tuples(
        (i, len(text) + 1, zlib.crc32(text), "bytes", None) for i, text in texts
    )
    assert (
        columns(runs["sample"], "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert compute_relative_shard_sizes(runs["sample"], 16) == pytest.approx(
        [1] * 16, abs=0.15
    )


@pytest.mark.parametrize("run", ["hot", "relaid"])
def test_only_hot_keys_are_split_across_shards(runs, run):
    shards_by_text = defaultdict(set)
    for row in runs[run]:
        shards_by_text[row["text"]].add(row["shard"])
    assert len(shards_by_text.pop(make_random_text("hot", 40))) >= 4
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert compute_relative_shard_sizes(runs[run], 12) == pytest.approx(
        [1] * 12, abs=0.06
    )


def test_result_is_independent_of_input_partitioning(runs):
    assignment_cols = ("doc_id", "text", "shard", "slot")
    assert columns(runs["relaid"], *assignment_cols) == columns(
        runs["hot"], *assignment_cols
    )


def test_shards_are_range_partitioned_by_key(runs):
    sorted_rows = sorted(runs["by_id"], key=lambda row: (row["shard"], row["slot"]))
    assert [row["doc_id"] for row in sorted_rows] == sorted(
        doc_id for doc_id, _ in make_skewed_corpus()
    )


def test_shard_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, make_skewed_corpus()[-200:]), 3),
        f"{tmp_path}/shards",
    )
    files = list(tmp_path.glob("shards/shard=*/part-*"))
    slots_per_file = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert {file.parent.name for file in files} == {"shard=0", "shard=1", "shard=2"}
    assert sum(map(len, slots_per_file)) == 200
    assert all(slots == sorted(slots) for slots in slots_per_file)


def test_edge_case_rows(runs):
    expected = to_sorted_tuples(
        (*row, len((row[1] or "").encode()) + 1)
        for row in corpora.make_edge_case_documents()
    )
    assert columns(runs["odd"], "doc_id", "text", "size") == expected
    corpora.assert_other_columns_untouched(runs["odd"], "size", "shard", "slot")


def test_empty_table(runs):
    assert runs["empty"] == []
