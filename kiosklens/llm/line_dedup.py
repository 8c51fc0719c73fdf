"""Deduplicate runs of lines using a suffix array over line IDs, keeping the first occurrence.

A unique line cannot be part of a repeat, so documents are split into *segments* of lines that occur
more than once. Identical segments are deduplicated before the suffix array is built. Only digests
and IDs are shuffled until the final step rewrites the texts. All intermediate tables grow with the
corpus, so none is broadcast, and they are materialized to keep query plans small on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kiosklens.llm.frames import (
    DOCUMENT_KEY,
    TEXT_KEY,
    join_on_document_key,
    add_row_index,
    force_shuffle_join,
    materialize,
)
from kiosklens.llm.prefix_doubling import find_longest_previous_matches
from kiosklens.llm.spans import (
    EMPTY_SPANS,
    total_span_length,
    remove_array_spans,
    merge_spans,
    span,
)
from kiosklens.operators.relational import aggregate, skew_safe_join

_LINES = r"split(text, '\n')"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    slice_rows: int = 1 << 19,
    min_occurrences: int = 4,
) -> DataFrame:
    """Remove each run of lines that also starts at an earlier position in the corpus.

    A run needs at least ``min_lines`` lines and ``min_chars`` characters, excluding each line's
    leading and trailing spaces. The character threshold only guards against coincidental matches:
    runs of ``min_lines`` lines that occur at least ``min_occurrences`` times are deduplicated
    regardless of length, unless entirely blank. Lines are split on line feeds and must match
    exactly. Positions are ordered by ``doc_id``, then line number, so the first occurrence of every
    line is kept. Adds ``n_lines``, ``removed_runs`` (spans of line numbers), ``n_removed_lines``
    and ``clean_text``.

    A null text has no lines and stays null; an empty text is one empty line. Null IDs sort last,
    and ties are broken by text hash. Rows with the same ID and text are treated as one document
    and get the same result. Empty input gives an empty result.
    """
    segments = _find_repeated_segments(docs)
    first_occurrences = aggregate(segments, ["symbols", "chars"], "min(place) AS first")
    distinct_segments, _ = add_row_index(first_occurrences, ["first"], "sequence")

    matches = find_longest_previous_matches(
        distinct_segments.select("sequence", "symbols"), slice_rows
    )
    maximal_matches = aggregate(
        matches.where("match > 0"),
        ["sequence", "offset + match AS end"],
        "min(offset) AS start",
    )
    segment_runs = aggregate(
        maximal_matches, ["sequence"], f"collect_list({span('start', 'end')}) AS runs"
    )
    repeats = distinct_segments.join(
        force_shuffle_join(segment_runs), "sequence", "left"
    )
    repeats = materialize(repeats.select("symbols", "first", "runs"), "repeats")

    # In a segment's first occurrence only matched runs are duplicates; later ones match in full.
    runs_expr = f"if(place = first, runs, array({span('0', 'size(symbols)')}))"
    run_chars = (
        "aggregate(slice(chars, r.start + 1, r.end - r.start), 0L, (sum, n) -> sum + n)"
    )
    meets_min_length = f"r.end - r.start >= {min_lines} AND {run_chars} >= {min_chars}"
    long_runs = f"filter({runs_expr}, r -> {meets_min_length})"
    removals = skew_safe_join(
        segments, force_shuffle_join(repeats), ["symbols"], "inner"
    ).selectExpr("place.*", f"explode({long_runs}) AS run")
    removals = removals.unionByName(
        _find_frequent_runs(segments, max(1, min_lines), min_occurrences)
    )
    document_span = span("line + run.start", "line + run.end")
    removals = aggregate(
        removals, DOCUMENT_KEY, f"collect_list({document_span}) AS removed_runs"
    )
    removals = materialize(removals, "removals")

    merged_spans = merge_spans(f"coalesce(removed_runs, {EMPTY_SPANS})")
    with_removals = join_on_document_key(docs, force_shuffle_join(removals)).withColumn(
        "removed_runs", expr(merged_spans)
    )
    columns = {
        "n_lines": f"bigint(nvl2(text, size({_LINES}), 0))",
        "n_removed_lines": total_span_length("removed_runs"),
        "clean_text": rf"array_join({remove_array_spans(_LINES, 'removed_runs')}, '\n')",
    }
    return with_removals.withColumns({name: expr(sql) for name, sql in columns.items()})


def _find_frequent_runs(
    segments: DataFrame, window_size: int, min_occurrences: int
) -> DataFrame:
    """Find frequent windows of ``window_size`` lines that are not entirely blank.

    Returns every occurrence but the first as a ``run`` relative to its segment. Every window of a
    frequent run is also frequent, so longer runs do not need to be counted separately.
    """
    windows = f"""transform(symbols, (symbol, i) -> struct(
        slice(symbols, i + 1, {window_size}) AS ids,
        array_min(slice(blanks, i + 1, {window_size})) AS blank))"""
    runs = segments.selectExpr("place", f"posexplode({windows}) AS (start, about)")
    runs = runs.where(
        f"size(about.ids) = {window_size} AND NOT about.blank"
    ).selectExpr(
        "about.ids",
        f"struct(place, {span('start', f'start + {window_size}')} AS run) AS copy",
    )
    run_counts = aggregate(runs, ["ids"], "count(*) AS copies", "min(copy) AS first")
    run_counts = run_counts.where(f"copies >= {min_occurrences}")
    frequent_runs = skew_safe_join(
        runs, force_shuffle_join(run_counts), ["ids"], "inner"
    )
    return frequent_runs.where("copy != first").select("copy.place.*", "copy.run")


def _find_repeated_segments(docs: DataFrame) -> DataFrame:
    """Find maximal runs of repeated lines.

    Returns each segment's position (``place``), line IDs (``symbols``), ``chars`` and ``blanks``.
    """
    line_metadata = r"""struct(
        unhex(md5(line)) AS digest, length(trim(line)) AS chars, line NOT RLIKE r'(?U)\S' AS blank
    )"""
    lines = docs.selectExpr("doc_id", f"{TEXT_KEY} AS text_key", "text").selectExpr(
        *DOCUMENT_KEY,
        f"posexplode(transform({_LINES}, line -> {line_metadata})) AS (line, about)",
    )
    lines = materialize(lines.select(*DOCUMENT_KEY, "line", "about.*"), "lines")
    repeated_digests = aggregate(lines, ["digest"], "count(*) AS copies").where(
        "copies > 1"
    )
    line_ids = materialize(
        repeated_digests.selectExpr("digest", "monotonically_increasing_id() AS id"),
        "line-ids",
    )

    repeated_lines = lines.join(force_shuffle_join(line_ids), "digest")
    repeated_lines = aggregate(
        repeated_lines,
        DOCUMENT_KEY,
        "collect_set(struct(line, id, chars, blank)) AS lines",
    )
    repeated_lines = repeated_lines.selectExpr(
        *DOCUMENT_KEY, "posexplode(sort_array(lines)) AS (nth, shared)"
    )
    segments = aggregate(
        repeated_lines,
        [*DOCUMENT_KEY, "shared.line - nth"],
        "sort_array(collect_list(shared)) AS lines",
    ).selectExpr(
        "struct(isnull(doc_id) AS no_id, doc_id, text_key, lines[0].line AS line) AS place",
        "lines.id AS symbols",
        "lines.chars AS chars",
        "lines.blank AS blanks",
    )
    return materialize(segments, "stretches")
