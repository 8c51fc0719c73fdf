"""Test the quality classifier on held-out labels and its additive model on known functions."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kiosklens.llm import queries
from kiosklens.llm.additive_model import BoostingSettings, fit_additive_model
from kiosklens.llm.quality import score_quality, train_quality_model
from kiosklens.llm.text_features import FEATURES, extract_text_features
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic documents: prose for even IDs, spam for odd IDs.
TRAINING_DOCS = [
    (i, "BUY NOW!!! " * (10 + i) if i % 2 else make_random_text(i, 20 + i))
    for i in range(120)
]
ALTERNATING_LABELS = [(i, 1 - i % 2) for i in range(100)]
ALTERNATING_LABELS += [(None, 0), (0, None), (2, 1), (777, 0), (9001, 0)]


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    sample_df = queries.read_corpus_table(spark, sample_tables, "documents")
    flipped_labels_df = queries.read_corpus_table(
        spark, sample_tables, "labels"
    ).selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    edge_case_df = documents(spark, TRAINING_DOCS + corpora.make_edge_case_documents())
    empty_df = documents(spark, [])
    labels_df = spark.createDataFrame(ALTERNATING_LABELS, LABELS_SCHEMA)
    return corpora.collect_results(
        spark,
        sample=lambda: queries.quality_scores(spark, sample_tables),
        flipped=lambda: score_quality(
            sample_df,
            queries.train_excluding_holdout(
                sample_df.repartition(5), flipped_labels_df
            ),
        ),
        odd=lambda: score_quality(
            edge_case_df, train_quality_model(edge_case_df, labels_df, max_examples=60)
        ),
        unlabelled=lambda: score_quality(
            edge_case_df, train_quality_model(edge_case_df, labels_df.limit(0))
        ),
        empty=lambda: score_quality(empty_df, train_quality_model(empty_df, labels_df)),
    )


def test_held_out_accuracy(runs, sample_tables):
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    scored = {row["doc_id"]: row for row in runs["sample"]}
    assert scored.keys() == {
        doc_id for doc_id, _ in corpora.read_sample_documents(sample_tables)
    }
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    held_out = [label for label in labels if scored[label["doc_id"]]["held_out"]]
    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        class_rows = [
            scored[label["doc_id"]] for label in held_out if label["quality"] == quality
        ]
        assert (
            np.mean([row["predicted"] == quality for row in class_rows]) >= min_recall
        )


def test_scores_are_independent_of_held_out_labels_and_partitioning(runs):
    assert columns(runs["flipped"], "doc_id", "score") == columns(
        runs["sample"], "doc_id", "score"
    )


def test_text_features_match_hand_computed_values():
    features = extract_text_features(pa.array([b"", b"Go go go 42 ##!\nGo go.", b""]))
    assert dict(zip(FEATURES, features[1], strict=True)) == pytest.approx(
        {
            "lower_share": 8 / 22,
            "upper_share": 2 / 22,
            "digit_share": 2 / 22,
            "space_share": 5 / 22,
            "line_break_share": 1 / 22,
            "stop_share": 1 / 22,
            "comma_share": 0,
            "exclamation_share": 1 / 22,
            "symbol_share": 2 / 22,
            "words": 7,
            "mean_word_length": 16 / 7,
            "short_word_share": 1,
            "long_word_share": 0,
            "distinct_word_share": 4 / 7,
            "top_word_share": 4 / 7,
            "stutter_share": 2 / 7,
            "distinct_pair_share": 6 / 7,
        }
    )
    assert not features[[0, 2]].any()


def test_pairwise_interactions_learn_xor_but_main_effects_do_not():
    features = np.random.default_rng(7).uniform(size=(4000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingSettings(pairs=1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert compute_accuracy(pairwise_model) > 0.95
    assert (
        compute_accuracy(
            fit_additive_model(
                features[:3000], labels[:3000], BoostingSettings(pairs=0)
            )
        )
        < 0.6
    )


def test_edge_case_rows(runs):
    assert columns(runs["odd"], "doc_id", "text") == to_sorted_tuples(
        TRAINING_DOCS + corpora.make_edge_case_documents()
    )
    scores = {(row["doc_id"], row["text"]): row["score"] for row in runs["odd"]}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[9001, None] == scores[9002, ""] == scores[None, None]
    assert [scores[row] >= 0.7 for row in TRAINING_DOCS[100:]] == [True, False] * 10
    corpora.assert_other_columns_untouched(runs["odd"], "score", "predicted")


def test_model_trained_without_labels_accepts_all_documents(runs):
    assert {row["predicted"] for row in runs["unlabelled"]} == {1}


def test_empty_table(runs):
    assert runs["empty"] == []
