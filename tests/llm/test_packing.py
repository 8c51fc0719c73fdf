"""Test that packing preserves all tokens, adds little padding and matches library tokenization."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kiosklens.llm import queries
from kiosklens.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    assign_pieces_to_sequences,
    plan_packs,
)
from kiosklens.llm.tokenizing import BatchEncoder
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 aAjJsStT09.,'!<|>_-#éİΣς😀̸̌́\x00",
    *(
        "'s",
        "'RE",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "Word",
        "<|",
        "größe",
    ),
]


@cache
def encoders(name: str) -> tuple[Tokenizer, BatchEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), BatchEncoder(
        tokenizer_json, cache_words=50
    )


def encode_token_ids(text: str | None) -> bytes:
    ids = (
        encoders("word_bpe_49k.json")[0]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
    return np.array([*ids, 2], dtype="<u4").tobytes()


def split_into_chunks(rows: list[corpora.Document], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.frombuffer(encode_token_ids(text), "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), piece.tobytes(), len(ids)))
    return pieces


def group_and_check_sequences(
    pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence in offset order; assert they are contiguous and fit ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, total = itertools.accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert [piece["offset"] for piece in sequence] == offsets
        assert total <= capacity
    return sequences


def make_edge_case_corpus() -> list[corpora.Document]:
    variable_length_docs = [(i, make_random_text(i, i % 40)) for i in range(200)]
    return (
        variable_length_docs
        + [(i, "one common length") for i in range(200, 300)]
        + corpora.make_edge_case_documents()
    )


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    tokenizer_file = queries.default_tokenizer_file()
    edge_case_df = documents(spark, make_edge_case_corpus())
    return corpora.collect_results(
        spark,
        sample=lambda: queries.packed_pieces(spark, sample_tables),
        odd=lambda: pack_documents(edge_case_df, tokenizer_file, 100, 2),
        relaid=lambda: pack_documents(
            edge_case_df.repartition(5), tokenizer_file, 100, 2
        ),
        bucketed=lambda: assign_pieces_to_sequences(
            tokenize_and_split(edge_case_df, tokenizer_file, 100, 2),
            100,
            bucket_pieces=7,
        ),
        sequences=lambda: assemble_sequences(
            pack_documents(edge_case_df, tokenizer_file, 100, 2), 100, 258
        ),
        lone=lambda: assemble_sequences(
            pack_documents(documents(spark, [(1, "a b c")]), tokenizer_file, 100, 2),
            100,
            0,
        ),
        empty=lambda: pack_documents(documents(spark, []), tokenizer_file, 100, 2),
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_cached_encoder_matches_reference_tokenizer(vocabulary, texts):
    tokenizer, encoder = encoders(vocabulary)
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    expected_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if expected_sizes and min(expected_sizes) + length <= 30:
            expected_sizes[expected_sizes.index(min(expected_sizes))] += length
        else:
            expected_sizes.append(length)
    actual_sizes = Counter()
    for placement in plan_packs(histogram, 30):
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.count
        ):
            assert actual_sizes[sequence_id] == placement.offset
            actual_sizes[sequence_id] += placement.length
    assert sorted(actual_sizes.values()) == sorted(expected_sizes)


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packs({length: 10**12 + length for length in range(1, 129)}, 128))
        < 2000
    )


def test_sample_corpus_is_packed_losslessly_with_little_padding(runs, sample_tables):
    expected = split_into_chunks(corpora.read_sample_documents(sample_tables), 4096)
    actual = columns(
        runs["sample"], "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    assert actual == to_sorted_tuples(
        (*piece[:3], zlib.crc32(piece[3]), piece[4]) for piece in expected
    )
    total_tokens = sum(piece["length"] for piece in runs["sample"])
    assert total_tokens > 0.99 * 4096 * len(
        group_and_check_sequences(runs["sample"], 4096)
    )


@pytest.mark.parametrize("run", ["odd", "bucketed"])
def test_edge_case_rows(runs, run):
    actual = columns(runs[run], "doc_id", "start", "length", "ids", "doc_tokens")
    assert actual == to_sorted_tuples(split_into_chunks(make_edge_case_corpus(), 100))
    group_and_check_sequences(runs[run], 100)


def test_result_is_independent_of_input_partitioning(runs):
    assert to_sorted_tuples(row.values() for row in runs["relaid"]) == to_sorted_tuples(
        row.values() for row in runs["odd"]
    )


def test_sequences_are_padded_unless_length_is_power_of_two(runs):
    expected = group_and_check_sequences(runs["odd"], 100)
    assert len(runs["sequences"]) == len(expected)
    for row in runs["sequences"]:
        padding = 0 if row["n_tokens"].bit_count() == 1 else 100 - row["n_tokens"]
        ids = b"".join(piece["ids"] for piece in expected[row["sequence_id"]])
        assert row["ids"] == ids + b"\x02\x01\x00\x00" * padding
    assert columns(runs["lone"], "n_tokens", "ids") == [(4, encode_token_ids("a b c"))]


def test_empty_table(runs):
    assert runs["empty"] == []
