"""Find repeated substrings across integer sequences with a distributed suffix array.

Prefix doubling ranks every suffix by its first 2, 4, 8... symbols. Each step sorts only distinct
rank pairs, so even a heavily skewed prefix takes a single row. Each step's table maps a rank to the
ranks of its two halves. Traversing these tables in reverse gives the longest common prefix (LCP) of
adjacent entries in the suffix array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kiosklens.llm.frames import add_row_index, force_shuffle_join, materialize
from kiosklens.operators.relational import aggregate, skew_safe_join

_END_SENTINEL = "-1L"
_SEQUENCE_WINDOW = "OVER (PARTITION BY sequence ORDER BY offset)"
_SCAN_SCHEMA = (
    "rank long, sequence long, offset int, lcp long, match long, open boolean"
)


def find_longest_previous_matches(
    sequences: DataFrame, slice_rows: int = 1 << 19
) -> DataFrame:
    """Find the length of each suffix's longest match with an earlier suffix.

    The input needs a unique ``sequence`` id and non-negative ``symbols``. Returns ``sequence``,
    ``offset`` and ``match``, omitting suffixes with no match. Earlier means a smaller sequence id,
    or a smaller offset in the same sequence. Matches may overlap but never cross a sequence
    boundary. Each task scans ``slice_rows`` entries of the suffix array.
    """
    suffixes, levels, n_ranks = _rank_suffixes(sequences)
    # Deduplicate identical suffixes to one suffix array entry, keeping the first occurrence.
    first_occurrences = aggregate(
        suffixes, ["rank"], "min(struct(sequence, offset)) AS first"
    )
    entries = first_occurrences.select("rank", "first.*").join(
        force_shuffle_join(_compute_adjacent_lcps(levels)), "rank"
    )
    matches = _scan_in_slices(entries, n_ranks, slice_rows).selectExpr(
        "rank", "struct(sequence, offset) AS first", "match"
    )
    suffix_matches = suffixes.join(force_shuffle_join(matches), "rank").selectExpr(
        "sequence",
        "offset",
        "int(if(struct(sequence, offset) = first, match, length)) AS match",
    )
    return suffix_matches.where("match > 0")


def _find_matchable_suffixes(sequences: DataFrame) -> DataFrame:
    """Return suffixes with their first symbol as ``rank`` and ``length`` up to a unique symbol.

    A symbol that occurs only once cannot be part of a match, so suffixes starting at it are dropped
    and preceding suffixes are truncated there.
    """
    symbols = sequences.selectExpr("sequence", "posexplode(symbols) AS (offset, rank)")
    repeated_symbols = aggregate(symbols, ["rank"], "count(*) AS copies").where(
        "copies > 1"
    )
    segments = skew_safe_join(
        symbols, force_shuffle_join(repeated_symbols), ["rank"], "left_semi"
    ).selectExpr("*", f"offset - row_number() {_SEQUENCE_WINDOW} AS piece")
    length = "max(offset) OVER (PARTITION BY sequence, piece) + 1 - offset AS length"
    return materialize(
        segments.selectExpr("sequence", "offset", "rank", length), "symbols"
    )


def _rank_suffixes(sequences: DataFrame) -> tuple[DataFrame, list[DataFrame], int]:
    """Return densely ranked suffixes, each step's ``(rank, left, right)`` table, and the rank count."""
    suffixes = _find_matchable_suffixes(sequences)
    suffix_columns = ("sequence", "offset", "length")
    max_length = suffixes.selectExpr("max(length)").first()[0] or 0
    levels, rank_counts = [], [0]
    while True:
        prefix_length = 1 << len(levels)
        right_rank = f"if(length > {prefix_length}, lead(rank, {prefix_length}) {_SEQUENCE_WINDOW}, {_END_SENTINEL})"
        pairs = suffixes.selectExpr(
            *suffix_columns, "rank AS left", f"{right_rank} AS right"
        )
        pairs = materialize(pairs, "rank-pairs")
        ranks, n_ranks = add_row_index(
            pairs.select("left", "right").distinct(), ["left", "right"], "rank"
        )
        suffixes = pairs.join(force_shuffle_join(ranks), ["left", "right"]).select(
            *suffix_columns, "rank"
        )
        levels.append(ranks)
        rank_counts.append(n_ranks)
        # The ranking has converged once a step adds no new distinct ranks.
        if 2 * prefix_length >= max_length or rank_counts[-1] == rank_counts[-2]:
            return materialize(suffixes, "suffixes"), levels, n_ranks


def _compute_adjacent_lcps(levels: list[DataFrame]) -> DataFrame:
    """Compute ``lcp``, the common prefix length of each final ``rank`` and the previous rank.

    Two distinct ranks differ either in their left halves or, if those are equal, in their right
    halves. Either way, the comparison reduces to one pair of ranks at the level below.
    """
    pairs = levels[-1].selectExpr("rank", "rank - 1 AS a", "rank AS b", "0L AS lcp")
    for step, ranks in reversed(list(enumerate(levels))):
        for side in "ab":
            halves = ranks.selectExpr(
                f"rank AS {side}", f"struct(left, right) AS of_{side}"
            )
            pairs = pairs.join(force_shuffle_join(halves), side, "left")
        left_equal = "of_a.left = of_b.left"
        pairs = pairs.selectExpr(
            "rank",
            *(
                f"if({left_equal}, of_{side}.right, of_{side}.left) AS {side}"
                for side in "ab"
            ),
            f"lcp + if({left_equal}, {1 << step}, 0) AS lcp",
        )
        pairs = materialize(pairs, "neighbours")
    return pairs.select("rank", "lcp")


def _scan_in_slices(entries: DataFrame, n_ranks: int, slice_rows: int) -> DataFrame:
    """Compute ``match`` within each slice, then rescan unresolved entries in larger slices."""
    entries = entries.withColumn("match", expr("0L"))
    resolved_dfs = []
    while True:
        slices = entries.groupBy(expr(f"rank div {slice_rows}"))
        scanned = materialize(slices.applyInArrow(_scan_slice, _SCAN_SCHEMA), "matches")
        if slice_rows >= n_ranks:
            break
        resolved_dfs.append(scanned.where("NOT open"))
        entries = scanned.where("open")
        slice_rows = slice_rows << 10
    for resolved_df in resolved_dfs:
        scanned = scanned.unionByName(resolved_df)
    return scanned


def _scan_slice(entries: pa.Table) -> pa.Table:
    """Find each entry's longest previous match within one slice of the suffix array.

    A suffix's longest previous match is with the nearest earlier-starting suffix on either side.
    An entry stays ``open`` (unresolved) only if it is on a slice boundary or its LCP with a boundary
    entry exceeds its match length. For any other entry, the matched suffix is an equally good
    candidate for entries outside the slice. An open entry's ``lcp`` is recomputed relative to the
    previous open entry.
    """
    entries = entries.sort_by("rank")
    lcp = entries["lcp"].to_numpy()
    starts = list(zip(entries["sequence"].to_pylist(), entries["offset"].to_pylist()))
    left_match = _lcp_with_nearest_earlier(starts, lcp.tolist())
    right_match = _lcp_with_nearest_earlier(starts[::-1], [0, *lcp[:0:-1].tolist()])[
        ::-1
    ]
    match = np.max([entries["match"].to_numpy(), left_match, right_match], axis=0)

    is_open = np.zeros(len(lcp), dtype=bool)
    is_open[[0, -1]] = True
    is_open[1:] |= np.minimum.accumulate(lcp[1:]) > match[1:]
    is_open[:-1] |= np.minimum.accumulate(lcp[:0:-1])[::-1] > match[:-1]
    open_idx = np.flatnonzero(is_open)
    updated_lcp = lcp.copy()
    updated_lcp[open_idx] = np.minimum.reduceat(lcp, np.append(0, open_idx[:-1] + 1))
    key_columns = {name: entries[name] for name in ("rank", "sequence", "offset")}
    return pa.table(
        {**key_columns, "lcp": updated_lcp, "match": match, "open": is_open}
    )


def _lcp_with_nearest_earlier(
    starts: list[tuple[int, int]], lcps: list[int]
) -> list[int]:
    """Return each entry's LCP with the nearest preceding entry that starts earlier, or 0 if none."""
    match_lengths, stack = [], []
    for start, lcp in zip(starts, lcps):
        while stack and stack[-1][0] > start:
            lcp = min(lcp, stack.pop()[1])
        match_lengths.append(lcp if stack else 0)
        stack.append((start, lcp))
    return match_lengths
