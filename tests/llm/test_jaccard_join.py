"""Test the Jaccard join against an all-pairs comparison, and PartEnum's signature guarantee."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kiosklens.llm import queries
from kiosklens.llm.components import connected_components
from kiosklens.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from kiosklens.llm.partenum import BAND_MASK, PartEnum
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text

SHORT_DOCS = [
    (1, "Two words"),
    (2, "two\tWORDS\n"),
    (3, "words two"),
    (4, "É"),
    (5, "é"),
    (6, ""),
]


def make_near_duplicate_corpus() -> list[corpora.Document]:
    """Build a large cluster near the threshold, a chain of edits, and texts sharing a passage."""
    rng = random.Random(3)

    def apply_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
        return words

    base_words = make_random_text("base", 90).split()
    texts = [apply_edits(base_words, rng.randrange(5)) for _ in range(150)]
    texts += itertools.accumulate(
        [1] * 40, apply_edits, initial=make_random_text("chain", 70).split()
    )
    texts += [
        f"{make_random_text('shared', 60)} {make_random_text(i, i % 30)}".split()
        for i in range(60)
    ]
    ids = rng.sample(range(100, 1000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


def find_component_roots(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for a, b in edges:
        if roots[a] != roots[b]:
            roots = [roots[a] if root == roots[b] else root for root in roots]
    return roots


def brute_force_clusters(
    rows: list[corpora.Document], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {hash(tuple(words[start : start + shingle_size])) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    roots = find_component_roots(len(rows), edges)
    min_id_by_root = {}
    for (doc_id, _), root in zip(rows, roots):
        if doc_id is not None:
            min_id_by_root[root] = min(doc_id, min_id_by_root.get(root, doc_id))
    return to_sorted_tuples(
        (row[0], len(shingles), min_id_by_root.get(root))
        for row, shingles, root in zip(rows, shingle_sets, roots)
    )


def make_random_edges() -> list[tuple[int, int]]:
    rng = random.Random(4)
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    return (
        random_edges
        + list(itertools.pairwise(range(300, 360)))
        + [(0, n) for n in range(360, 400)]
    )


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    edge_case_df = documents(spark, SHORT_DOCS + corpora.make_edge_case_documents())
    near_duplicates_df = documents(spark, make_near_duplicate_corpus())
    edges_df = spark.createDataFrame(make_random_edges(), "a long, b long")
    return corpora.collect_results(
        spark,
        sample=lambda: queries.near_duplicate_groups(spark, sample_tables),
        odd=lambda: group_near_duplicates(edge_case_df),
        kept=lambda: drop_near_duplicates(edge_case_df),
        few_blocks=lambda: group_near_duplicates(near_duplicates_df),
        many_blocks=lambda: group_near_duplicates(near_duplicates_df, block_bytes=6000),
        contracted=lambda: connected_components(edges_df, task_edges=20),
        empty=lambda: group_near_duplicates(documents(spark, [])),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.sampled_from([50, 80, 90, 100]),
    st.integers(1, 600),
    st.floats(0, 1),
    st.integers(0),
)
def test_sets_at_threshold_share_required_number_of_signatures(
    threshold_pct, num_common, split_ratio, seed
):
    scheme = PartEnum(5, threshold_pct)
    num_differing = num_common * (100 - threshold_pct) // threshold_pct
    elements = np.random.default_rng(seed).integers(
        1 << 64, size=num_common + num_differing, dtype="u8"
    )
    num_only_in_a = round(split_ratio * num_differing)
    a = elements[: num_only_in_a + num_common]
    b = elements[num_only_in_a:]
    band = max(len(a), len(b)).bit_length()
    shared_signatures = np.intersect1d(scheme.signatures(a), scheme.signatures(b))
    assert np.sum(shared_signatures & BAND_MASK == band) >= scheme.quorum(band)


def test_unrelated_sets_share_no_signatures():
    sets = np.random.default_rng(5).integers(1 << 64, size=(500, 270), dtype="u8")
    signatures = np.concatenate(
        [PartEnum(5, 80).signatures(elements) for elements in sets]
    )
    assert len(np.unique(signatures)) == len(signatures)


def test_sample_corpus_matches_brute_force(runs, sample_tables):
    expected = brute_force_clusters(corpora.read_sample_documents(sample_tables), 3, 90)
    assert to_sorted_tuples(row.values() for row in runs["sample"]) == expected


@pytest.mark.parametrize("run", ["few_blocks", "many_blocks"])
def test_clusters_are_independent_of_block_size(runs, run):
    expected = brute_force_clusters(make_near_duplicate_corpus(), 5, 80)
    assert columns(runs[run], "doc_id", "n_shingles", "component_id") == expected
    assert 20 < len({component for _, _, component in expected}) < 200


def test_edge_case_documents(runs):
    expected = brute_force_clusters(
        SHORT_DOCS + corpora.make_edge_case_documents(), 5, 80
    )
    assert columns(runs["odd"], "doc_id", "n_shingles", "component_id") == expected
    assert {(2, 1, 1), (3, 1, 3), (5, 1, 5), (6, 0, 6), (9002, 0, 9002)} <= set(
        expected
    )
    corpora.assert_other_columns_untouched(runs["odd"], "n_shingles", "component_id")


def test_deduplication_keeps_one_row_per_cluster(runs):
    expected = set(SHORT_DOCS + corpora.make_edge_case_documents()) - {SHORT_DOCS[1]}
    assert columns(runs["kept"], "doc_id", "text") == to_sorted_tuples(expected)
    corpora.assert_other_columns_untouched(runs["kept"])


def test_graph_contraction_finds_connected_components(runs):
    roots = find_component_roots(400, make_random_edges())
    labels = {row["node"]: row["component"] for row in runs["contracted"]}
    assert labels.keys() == {
        node for a, b in make_random_edges() if a != b for node in (a, b)
    }
    assert all(roots[node] == roots[label] for node, label in labels.items())
    assert len(set(labels.values())) == len({roots[node] for node in labels})


def test_empty_table(runs):
    assert runs["empty"] == []
