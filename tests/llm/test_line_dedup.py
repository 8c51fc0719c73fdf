"""Test line deduplication and its suffix array against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from kiosklens.llm import queries
from kiosklens.llm.line_dedup import remove_repeated_lines
from kiosklens.llm.prefix_doubling import find_longest_previous_matches
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text
from tests.measuring import capture_physical_plans

LONG_A = make_random_text("a", 15)
LONG_B = make_random_text("b", 15)
EXAMPLE_DOCS = [
    (1, f"{LONG_A}\nshort\n{LONG_B}"),
    (2, f"own line\n{LONG_A}\nshort\nanother\nshort"),
    (3, f"{LONG_B}\n{LONG_B}"),
    (None, f"{LONG_A}\nlast"),
]


def make_random_sequences() -> list[list[int]]:
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(60)]
    return [*sequences, [1] * 16, [1] * 9 + [2], sequences[0]]


def find_longest_matches(sequences: list[list]) -> dict[tuple[int, int], int]:
    seen, match_lengths = defaultdict(list), {}
    for seq_idx, sequence in enumerate(sequences):
        for offset, symbol in enumerate(sequence):
            longest = 0
            for other, start in seen[symbol]:
                pairs = list(zip(sequence[offset:], other[start:]))
                longest = max(
                    longest,
                    next((i for i, (a, b) in enumerate(pairs) if a != b), len(pairs)),
                )
            match_lengths[seq_idx, offset] = longest
            seen[symbol].append((sequence, offset))
    return match_lengths


def reference_line_dedup(rows: list[corpora.Document]) -> list[tuple]:
    distinct_rows = {row for row in rows if row[1] is not None}
    sorted_rows = sorted(distinct_rows, key=lambda row: (row[0] is None, row[0] or 0))
    lines = [text.split("\n") for _, text in sorted_rows]
    removed = defaultdict(set)
    line_counts = Counter(line for doc_lines in lines for line in doc_lines)
    for (doc_idx, start), length in find_longest_matches(lines).items():
        if (
            sum(len(line.strip(" ")) for line in lines[doc_idx][start : start + length])
            >= 50
        ):
            removed[doc_idx].update(range(start, start + length))
        if (
            length
            and lines[doc_idx][start].strip()
            and line_counts[lines[doc_idx][start]] >= 4
        ):
            removed[doc_idx].add(start)
    clean_texts = {
        row: "\n".join(
            line for i, line in enumerate(lines[doc_idx]) if i not in removed[doc_idx]
        )
        for doc_idx, row in enumerate(sorted_rows)
    }
    return to_sorted_tuples((row[0], clean_texts.get(row)) for row in rows)


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    sequences_df = spark.createDataFrame(
        enumerate(make_random_sequences()), "sequence long, symbols array<long>"
    )
    return corpora.collect_results(
        spark,
        sample=lambda: queries.deduplicated_lines(spark, sample_tables),
        sliced=lambda: find_longest_previous_matches(sequences_df, slice_rows=7),
        odd=lambda: remove_repeated_lines(
            documents(spark, EXAMPLE_DOCS + corpora.make_edge_case_documents())
        ),
        empty=lambda: remove_repeated_lines(documents(spark, [])),
    )


def test_sample_corpus_matches_reference(runs, sample_tables):
    expected = reference_line_dedup(corpora.read_sample_documents(sample_tables))
    assert columns(runs["sample"], "doc_id", "text") == expected
    assert sum(row["n_removed_lines"] for row in runs["sample"]) > 0


def test_finds_matches_across_suffix_array_slices(runs):
    actual = {(row["sequence"], row["offset"]): row["match"] for row in runs["sliced"]}
    assert actual == {
        pos: n for pos, n in find_longest_matches(make_random_sequences()).items() if n
    }


def test_keeps_first_occurrence_and_removes_rare_short_lines_only_in_long_runs(runs):
    results_by_doc = {(row["doc_id"], row["text"]): row for row in runs["odd"]}
    first, second, third, null_id_row = (results_by_doc[row] for row in EXAMPLE_DOCS)
    assert first["clean_text"] == first["text"]
    assert second["clean_text"] == "own line\nanother\nshort"
    assert second["removed_runs"] == [{"start": 1, "end": 3}]
    assert (third["clean_text"], third["n_lines"], third["n_removed_lines"]) == (
        "",
        2,
        2,
    )
    assert null_id_row["clean_text"] == "last"


def test_removes_frequent_short_lines_but_keeps_blank_lines_and_duplicate_rows(spark):
    ids = (1, 2, 3, None)
    rows = [(i, f"top {i}\nShare\nbody {i}\n\n\t\r\nend {i}") for i in ids]
    expected = [rows[0], *((i, text.replace("Share\n", "")) for i, text in rows[1:])]
    duplicate_rows = [(7, "alone")] * 4
    deduped_df = remove_repeated_lines(
        documents(spark, [*rows, *duplicate_rows, (8, "ha\nha\nha\nha")])
    )
    actual = deduped_df.select("doc_id", "clean_text").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [*expected, *duplicate_rows, (8, "ha")]
    )


def test_min_lines_applies_to_frequent_runs(spark):
    rows = [(i, f"Home\nHelp\nbody {i}\nShare") for i in range(4)]
    deduped_df = remove_repeated_lines(documents(spark, rows), min_lines=2)
    expected = [rows[0], *((i, f"body {i}\nShare") for i in (1, 2, 3))]
    assert (
        to_sorted_tuples(deduped_df.select("doc_id", "clean_text").collect())
        == expected
    )


def test_plans_have_no_broadcasts_and_bounded_join_count_for_long_repeats(spark):
    lines = [make_random_text(("line", i), 15) for i in range(20)]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines[1:], "own line"]))]
    actual = []

    def run_dedup() -> None:
        deduped_df = remove_repeated_lines(documents(spark, rows, clashing=False))
        actual.extend(deduped_df.select("doc_id", "clean_text").collect())

    plans = capture_physical_plans(spark, run_dedup)
    assert to_sorted_tuples(actual) == [rows[0], (2, "own line")]
    assert plans.count("BroadcastExchange") == 0
    initial_plans = re.findall(r"== Initial Plan ==(.*?)\n\n", plans, re.DOTALL)
    assert max(plan.count("Join") for plan in initial_plans) == 2


def test_edge_case_rows(runs):
    assert columns(runs["odd"], "doc_id", "clean_text") == reference_line_dedup(
        EXAMPLE_DOCS + corpora.make_edge_case_documents()
    )
    assert {(row["text"], row["n_lines"]) for row in runs["odd"]} >= {
        (None, 0),
        ("", 1),
    }
    corpora.assert_other_columns_untouched(runs["odd"], "clean_text", "removed_runs")


def test_empty_table(runs):
    assert runs["empty"] == []
