"""Test substring deduplication and suffix array construction against brute-force references."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kiosklens.llm import queries
from kiosklens.llm.lyndon_sort import lyndon_suffix_array
from kiosklens.llm.substring_dedup import remove_repeated_substrings
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text

PASSAGE = make_random_text("passage", 200)
BOUNDARY_DOCS = [
    (1, "<" + PASSAGE[:400] + ">"),
    (2, "[" + PASSAGE[:400] + "]"),
    (3, "<" + PASSAGE[500:899] + ">"),
    (4, "[" + PASSAGE[500:899] + "]"),
    (5, "a" * 401),
    (6, "b" * 400),
    (7, "ab " * 30_000),
    (8, "é" + PASSAGE[::-1][:450]),
    (9, "©" + PASSAGE[::-1][:450]),
]


def make_shared_passage_corpus() -> list[corpora.Document]:
    """Generate random texts over a small alphabet, embedding one passage in a third of them."""
    rng = random.Random(2)

    def make_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(60)))

    return [
        (i, make_noise() + "the passage they all share" * (i % 3 < 1) + make_noise())
        for i in range(150)
    ]


def deduplicate_by_brute_force(
    rows: list[corpora.Document], window: int
) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text: bytes) -> list[int]:
        return [hash(text[i : i + window]) for i in range(len(text) - window + 1)]

    counts = Counter(key for text in texts for key in hash_windows(text))
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), dtype=bool)
        for start, key in enumerate(hash_windows(text)):
            if counts[key] > 1:
                removed_mask[start : start + window] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        expected.append(
            (
                doc_id,
                len(text),
                corpora.mask_to_spans(removed_mask.tolist()),
                kept_bytes,
            )
        )
    return expected


def assert_matches_brute_force(
    actual: list[dict], rows: list[corpora.Document], window: int
) -> None:
    expected = to_sorted_tuples(
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in deduplicate_by_brute_force(rows, window)
    )
    assert columns(actual, "doc_id", "removed_spans", "kept") == expected
    assert any(row["removed_spans"] for row in actual)


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    edge_case_df = documents(spark, BOUNDARY_DOCS + corpora.make_edge_case_documents())
    skewed_df = documents(spark, make_shared_passage_corpus())
    return corpora.collect_results(
        spark,
        sample=lambda: queries.repeated_substrings(spark, sample_tables),
        odd=lambda: remove_repeated_substrings(edge_case_df),
        divided=lambda: remove_repeated_substrings(
            skewed_df, window=30, max_variants=3
        ),
        prime_window=lambda: remove_repeated_substrings(skewed_df, window=11),
        empty=lambda: remove_repeated_substrings(documents(spark, [])),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 5).flatmap(
        lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=80)
    )
)
def test_lyndon_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert lyndon_suffix_array(np.array(symbols, dtype=np.int32)).tolist() == expected


def test_sample_corpus_matches_brute_force(runs, sample_tables):
    expected = to_sorted_tuples(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in deduplicate_by_brute_force(
            corpora.read_sample_documents(sample_tables), 400
        )
    )
    assert to_sorted_tuples(row.values() for row in runs["sample"]) == expected


def test_removes_only_repeats_of_at_least_window_length(runs):
    kept_by_id = {row["doc_id"]: row["kept"] for row in runs["odd"]}
    assert (kept_by_id[1], kept_by_id[2], kept_by_id[5], kept_by_id[7]) == (
        b"<>",
        b"[]",
        b"",
        b"",
    )
    assert (len(kept_by_id[3]), len(kept_by_id[4]), len(kept_by_id[6])) == (
        401,
        401,
        400,
    )
    assert (kept_by_id[8], kept_by_id[9]) == (b"\xc3", b"\xc2")


def test_edge_case_rows(runs):
    assert_matches_brute_force(
        runs["odd"], BOUNDARY_DOCS + corpora.make_edge_case_documents(), 400
    )
    corpora.assert_other_columns_untouched(runs["odd"], "kept", "removed_spans")


def test_splitting_skewed_anchors_preserves_matches(runs):
    assert_matches_brute_force(runs["divided"], make_shared_passage_corpus(), 30)


def test_prime_window_size_matches_brute_force(runs):
    assert_matches_brute_force(runs["prime_window"], make_shared_passage_corpus(), 11)


def test_empty_table(runs):
    assert runs["empty"] == []
