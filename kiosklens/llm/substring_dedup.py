"""Exact substring deduplication: remove long repeated byte sequences using suffix arrays.

A single suffix array would be many times the size of the corpus. Texts are instead split into
anchored passages, which groups identical windows without shuffling any text. Passages whose anchor
occurs once contain no duplicates. The rest are deduplicated and counted, then their text is fetched
and partitioned into shards by anchor. Each shard gets a suffix array, built by Lyndon grouping,
whose longest common prefix (LCP) intervals identify the repeated windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kiosklens.llm import arrays
from kiosklens.llm.anchoring import PASSAGE_SCHEMA, anchored_passages
from kiosklens.llm.frames import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    TEXT_KEY,
    join_on_document_key,
    materialize,
    unique_column_name,
)
from kiosklens.llm.lyndon_sort import lyndon_suffix_array
from kiosklens.llm.spans import (
    EMPTY_SPANS,
    SPANS_TYPE,
    remove_byte_spans,
    let,
    merge_spans,
    span,
)
from kiosklens.operators.relational import aggregate, skew_safe_join
from kiosklens.runtime import get_parallelism

_PASSAGE_KEY = ("anchor", "variant")
_MAX_SYMBOL_BYTES = 16
# Up to this many passages are faster to search than to split further, even if other tasks are idle.
_SMALL_VARIANT_THRESHOLD = 512


def remove_repeated_substrings(
    docs: DataFrame, window: int = 400, max_variants: int = 8192
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Texts are read as UTF-8 bytes. All occurrences are removed, including the first and those that
    overlap or are in the same document. Matches never cross documents and are computed on the
    original input. Adds ``removed_spans``, the merged byte spans removed, and ``kept``, the
    remaining bytes; ``kept`` is binary because a span boundary may fall inside a character.

    A null text is treated as empty, and texts shorter than ``window`` are unchanged. Every row is a
    separate document regardless of its id, so duplicate rows match each other. An empty input gives
    an empty result. A shard takes at most ``max_variants`` passages per anchor, or fewer if that
    would leave other tasks idle. Larger groups are split again with longer anchors, which does not
    change the result.
    """
    if window < 2 or max_variants < 1:
        raise ValueError("window must be at least 2 and max_variants at least 1")
    spans = _find_repeated_spans(docs, "1L", window, max(1, window // 3), max_variants)
    joined = join_on_document_key(
        docs, spans.withColumnRenamed("spans", "removed_spans")
    )
    joined = joined.withColumn(
        "removed_spans", expr(f"coalesce(removed_spans, {EMPTY_SPANS})")
    )
    return joined.withColumn(
        "kept", expr(remove_byte_spans(TEXT_BYTES, "removed_spans"))
    )


def _find_repeated_spans(
    docs: DataFrame, copies: str, window: int, anchor_bytes: int, max_variants: int
) -> DataFrame:
    """Return merged ``spans`` for documents with repeats, counting each row ``copies`` times."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{TEXT_KEY} AS text_key",
        f"{TEXT_BYTES} AS text",
        f"{copies} AS copies",
    )
    split_texts = partial(anchored_passages, window=window, anchor_bytes=anchor_bytes)
    passages = _filter_by_shared_anchor(
        materialize(texts.mapInArrow(split_texts, PASSAGE_SCHEMA), "passages")
    )
    variants = _deduplicate_passages(passages)
    with_text = _fetch_passage_text(docs, variants)

    variants_per_task = variants.count() // get_parallelism(docs.sparkSession)
    max_variants = min(max_variants, max(variants_per_task, _SMALL_VARIANT_THRESHOLD))
    # Once the anchor spans the whole window, its variants differ only in how often they repeat it.
    is_skewed = lit(anchor_bytes < window) & (col("variants") > max_variants)
    if variants.where(is_skewed).isEmpty():
        repeats = _search_shards(with_text, window)
    else:
        with_text = materialize(with_text.distinct(), "passage-texts")
        next_anchor_bytes = window - (window - anchor_bytes) // 16
        recurse = partial(
            _find_repeated_spans,
            window=window,
            anchor_bytes=next_anchor_bytes,
            max_variants=max_variants,
        )
        repeats = _search_shards(with_text.where(~is_skewed), window)
        repeats = repeats.unionByName(
            _search_as_documents(with_text.where(is_skewed), recurse)
        )

    doc_span_expr = span("start + found.start", "start + found.end + overhang")
    matches = skew_safe_join(passages, repeats, _PASSAGE_KEY, "inner")
    matches = matches.selectExpr("*", "explode(spans) AS found")
    spans_by_doc = aggregate(
        matches, DOCUMENT_KEY, f"collect_set({doc_span_expr}) AS spans"
    )
    return spans_by_doc.withColumn("spans", expr(merge_spans("spans")))


def _filter_by_shared_anchor(passages: DataFrame) -> DataFrame:
    shared = aggregate(passages, ["anchor"], "sum(copies) AS copies").where(
        "copies > 1"
    )
    return materialize(
        skew_safe_join(passages, shared, ["anchor"], "left_semi"), "shared-passages"
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return one location per distinct passage, with ``copies`` and its anchor's ``variants``."""
    location_agg = "min(struct(doc_id, text_key, start, end, lead)) AS place"
    distinct = aggregate(passages, _PASSAGE_KEY, "sum(copies) AS copies", location_agg)
    variant_counts = aggregate(
        passages, ["anchor"], "count(DISTINCT variant) AS variants"
    )
    joined = skew_safe_join(distinct, variant_counts, ["anchor"], "inner")
    return materialize(
        joined.select(*_PASSAGE_KEY, "copies", "variants", "place.*"), "variants"
    )


def _fetch_passage_text(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return ``variants`` with their bytes as ``text``, repeated for duplicate document rows."""
    passages_col = unique_column_name(docs, "wanted")
    fields = ("anchor", "variant", "copies", "variants", "lead")
    passages_by_doc = aggregate(
        variants,
        DOCUMENT_KEY,
        f"collect_list(struct({', '.join(fields)}, start, end)) AS {passages_col}",
    )
    text = "substring(_whole, p.start + 1, p.end - p.start) AS text"
    passage_struct = (
        f"struct({', '.join(f'p.{field} AS {field}' for field in fields)}, {text})"
    )
    extracted = let(
        f"transform({passages_col}, p -> {passage_struct})", _whole=TEXT_BYTES
    )
    return join_on_document_key(docs, passages_by_doc, "inner").selectExpr(
        f"inline_outer({extracted})"
    )


def _search_as_documents(
    passages: DataFrame, search_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Find repeated ``spans`` in passages by treating them as a separate corpus."""
    corpus = passages.withColumn("doc_id", col("anchor"))
    matches = join_on_document_key(corpus, search_fn(corpus, "copies"), "inner")
    return matches.select(*_PASSAGE_KEY, "spans")


def _search_shards(passages: DataFrame, window: int) -> DataFrame:
    """Find repeated ``spans`` in passages, co-locating each anchor's passages in one shard."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in arrays.iter_batch_slices(batch["size"].to_numpy()):
                shard = pa.RecordBatch.from_struct_array(
                    batch["passages"][batch_slice].flatten()
                )
                yield shard.select(_PASSAGE_KEY).append_column(
                    "spans", _find_shard_repeats(shard, window)
                )

    passages_agg = (
        "collect_set(struct(anchor, variant, copies, lead, text)) AS passages"
    )
    groups = aggregate(passages, ["anchor"], passages_agg).selectExpr(
        "passages",
        "aggregate(passages, 0L, (total, p) -> total + length(p.text)) AS size",
    )
    return groups.mapInArrow(
        search_batches, f"anchor long, variant long, spans {SPANS_TYPE}"
    )


def _find_shard_repeats(shard: pa.RecordBatch, window: int) -> pa.Array:
    """Return the spans covered by repeated windows for each passage in a shard.

    Identical windows have their anchor at the same offset. Aligning all anchors to fixed-width
    blocks therefore splits them identically, so each block can be treated as one symbol. The suffix
    array groups windows by their interior blocks; the few remaining edge bytes are then compared.
    """
    width = max(
        w for w in range(1, min(_MAX_SYMBOL_BYTES, window // 2) + 1) if window % w == 0
    )
    data, offsets = arrays.flatten_bytes(shard["text"])
    lengths = np.diff(offsets)
    padding = -shard["lead"].to_numpy() % width
    block_offsets = arrays.lengths_to_offsets((padding + lengths) // width + 1)
    starts = block_offsets[:-1] * width + padding
    blocks = np.zeros((block_offsets[-1], width), dtype=np.uint8)
    blocks.ravel()[arrays.concat_ranges(starts, lengths)] = data
    interval_ids = _compute_lcp_intervals(_factorize_rows(blocks), window // width - 1)

    counts = lengths - window + 1
    passage_ids = np.repeat(np.arange(len(shard)), counts)
    positions = arrays.concat_ranges(starts, counts)
    block_ids, phase = np.divmod(positions, width)
    edge_bytes = np.where(
        np.arange(width) >= phase[:, None],
        blocks[block_ids],
        blocks[block_ids + window // width],
    )
    interior_keys = interval_ids[block_ids + 1] * np.int64(width) + phase
    window_ids = _factorize_rows(
        np.hstack([interior_keys[:, None].view(np.uint8), edge_bytes])
    )
    is_repeated = (
        np.bincount(window_ids, weights=shard["copies"].to_numpy()[passage_ids])[
            window_ids
        ]
        > 1
    )
    passage_ids = passage_ids[is_repeated]
    positions = positions[is_repeated] - starts[passage_ids]
    return arrays.build_span_lists(
        passage_ids, positions, positions + window, len(shard)
    )


def _compute_lcp_intervals(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP interval id, shared by suffixes with a ``depth``-symbol prefix."""
    suffixes = lyndon_suffix_array(symbols)
    padded = np.append(symbols, -1)
    matching = np.arange(1, len(suffixes))
    for i in range(depth):
        matching = matching[
            padded[suffixes[matching] + i] == padded[suffixes[matching - 1] + i]
        ]
    is_interval_start = np.ones(len(suffixes), dtype=np.int32)
    is_interval_start[matching] = 0
    interval_ids = np.empty_like(is_interval_start)
    interval_ids[suffixes] = np.cumsum(is_interval_start)
    return interval_ids


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a byte matrix, with one integer code per distinct row."""
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    return (
        arrays.to_binary_array(rows.ravel(), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
