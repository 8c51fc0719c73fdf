"""Test that each corpus pipeline stage is applied, keeps clean documents and handles edge cases."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text

STAGES = dict(corpus_pipeline.STAGES)
FOOTER = make_random_text("footer", 15)
QUESTION = make_random_text("question", 20)
CLEAN_DOCS = [
    (i, f"{make_random_text(i, 100 + i)}\n{make_random_text(-i - 1, 30)}")
    for i in range(60)
]
# Synthetic spam, labelled as low quality.
JUNK_DOCS = [(100 + i, "BUY NOW!!! " * (10 + i)) for i in range(30)]
EDGE_CASE_DOCS = [
    (200, f"{make_random_text(200, 100)}\n{FOOTER}"),
    (201, f"{make_random_text(201, 100)}\n{FOOTER}"),
    (202, CLEAN_DOCS[5][1]),
    (203, CLEAN_DOCS[6][1].replace("\n", " and ")),
    (204, f"{make_random_text(204, 80)} {QUESTION}\n{make_random_text(-204, 30)}"),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id, _ in JUNK_DOCS
    ]
    for table_name, column_names, rows in [
        ("documents", ["doc_id", "text"], CLEAN_DOCS + JUNK_DOCS + EDGE_CASE_DOCS),
        ("labels", ["doc_id", "quality"], labels),
        ("benchmark", ["item_id", "text"], [(1, QUESTION)]),
    ]:
        pq.write_table(
            pa.table(list(zip(*rows)), names=column_names),
            tables_dir / f"{table_name}.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def runs(spark, tables):
    inputs = {
        "odd": documents(spark, corpora.make_edge_case_documents()),
        "empty": documents(spark, []),
    }
    with_n_chars_df = documents(spark, EDGE_CASE_DOCS, clashing=False).selectExpr(
        "*", "0L AS n_chars"
    )
    return corpora.collect_results(
        spark,
        whole=lambda: corpus_pipeline.run(spark, tables),
        counted=lambda: STAGES["line_dedup"](spark, with_n_chars_df, tables),
        **{
            f"{input_name} {stage_name}": lambda stage=stage, df=df: stage(
                spark, df, tables
            )
            for input_name, df in inputs.items()
            for stage_name, stage in STAGES.items()
        },
    )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, runs, tables):
    retained_df = documents(
        spark, [*CLEAN_DOCS, EDGE_CASE_DOCS[0], (201, make_random_text(201, 100))]
    )
    expected = (
        corpus_pipeline.pack_sequences(spark, retained_df, tables).toArrow().to_pylist()
    )
    assert to_sorted_tuples(row.values() for row in runs["whole"]) == to_sorted_tuples(
        row.values() for row in expected
    )


def test_line_dedup_updates_n_chars_only_for_modified_text(runs):
    lengths = {row["doc_id"]: row["n_chars"] for row in runs["counted"]}
    assert lengths == {
        200: 0,
        201: len(make_random_text(201, 100)),
        202: 0,
        203: 0,
        204: 0,
    }


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stages_preserve_edge_case_rows_and_columns(runs, name):
    rows = runs[f"odd {name}"]
    edge_case_docs = corpora.make_edge_case_documents()
    assert list(rows[0]) == ["doc_id", "text", "lang", *corpora.CLASHING_COLUMNS]
    assert columns(rows, "doc_id", "text") == to_sorted_tuples(
        set(edge_case_docs) if name == "ngram_jaccard_join" else edge_case_docs
    )
    corpora.assert_other_columns_untouched(rows)


def test_every_edge_case_row_is_packed(runs):
    first_pieces = [row for row in runs["odd packing"] if row["start"] == 0]
    assert columns(first_pieces, "doc_id") == to_sorted_tuples(
        row[:1] for row in corpora.make_edge_case_documents()
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_table(runs, name):
    assert runs[f"empty {name}"] == []
