"""Test decontamination against SQL and a sliding window, and the FM-index against linear search."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kiosklens.llm import queries
from kiosklens.llm.decontamination import find_contamination
from kiosklens.llm.fm_index import FMIndex
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text

QUESTION = make_random_text("question", 25).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:15])),
    (9, " ".join(QUESTION[5:15])),
    (2, "Größe, 😀!"),
    (3, "?!"),
    (4, None),
    (None, "unnamed item"),
    (5, make_random_text(("long", 700), 50)),
    (6, "la la"),
]
DOCS = [
    (1, f"Before: {'_'.join(QUESTION[3:16]).upper()} (after)"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:18])),
    (4, "an unnamed\nitem and GRÖßE 😀"),
    (5, "la " * 500),
    *corpora.make_edge_case_documents(),
]
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    docs_df = documents(spark, DOCS)
    items_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    sorted_df = docs_df.orderBy("doc_id").coalesce(1)
    return corpora.collect_results(
        spark,
        sample=lambda: queries.benchmark_contamination(spark, sample_tables),
        whole=lambda: find_contamination(sorted_df, items_df),
        divided=lambda: find_contamination(
            docs_df, items_df, shard_words=397, block_bytes=280
        ),
        no_items=lambda: find_contamination(docs_df, items_df.limit(0)),
        empty=lambda: find_contamination(documents(spark, []), items_df),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(
        st.lists(st.integers(0, 9), min_size=2, max_size=2), min_size=1, max_size=20
    ),
)
def test_fm_index_finds_every_occurrence(symbols, patterns):
    matches = FMIndex(np.array(symbols, dtype=np.int32)).find(np.array(patterns))
    assert sorted(zip(*matches)) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + 2] == pattern
    ]


def test_sample_corpus_matches_reference_sql(runs, sample_tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL)
        assert list(runs["sample"][0]) == expected.columns
        assert to_sorted_tuples(
            row.values() for row in runs["sample"]
        ) == to_sorted_tuples(expected.fetchall())
    assert any(row["contaminated"] for row in runs["sample"])


@pytest.mark.parametrize("run", ["whole", "divided"])
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(runs, run):
    assert columns(runs[run], *RESULT_COLUMNS) == to_sorted_tuples(
        brute_force_contamination(*row) for row in DOCS
    )
    corpora.assert_other_columns_untouched(runs[run], "n_hit", "clean_text")


@pytest.mark.parametrize("run", ["whole", "divided"])
def test_overlapping_hits_are_merged_and_removed(runs, run):
    by_id = {row["doc_id"]: row for row in runs[run]}
    assert (by_id[1]["clean_text"], by_id[1]["item_ids"]) == (
        "Before:  (after)",
        ["10", "9"],
    )
    assert (by_id[4]["clean_text"], by_id[4]["item_ids"]) == ("an  and GRÖßE 😀", [])
    assert by_id[5]["hit_spans"] == [{"start": 0, "end": 1499}]
    assert all(
        row["clean_text"] == row["text"] for row in runs[run] if not row["n_hit"]
    )


def test_empty_tables(runs):
    assert [row["n_hit"] for row in runs["no_items"]] == [0] * len(DOCS)
    assert runs["empty"] == []
