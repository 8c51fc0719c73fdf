"""Detect benchmark n-grams in training documents using one FM-index per shard.

Each task encodes its documents as word ids, a few megabytes at a time, and indexes the sequence.
All benchmark n-grams are matched in a vectorised backward search. Matches are located using the
sampled suffix array and merged into spans to remove. The benchmark is broadcast in size-bounded
blocks, with one pass over the documents per block. A single block needs no shuffle. Additional
blocks materialise only their hits, which are joined back to the documents once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from kiosklens.llm import arrays
from kiosklens.llm.arrays import Words
from kiosklens.llm.fm_index import FMIndex
from kiosklens.llm.frames import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    TEXT_KEY,
    join_on_document_key,
    iter_bounded_blocks,
    broadcast_object,
    materialize,
    unique_column_name,
)
from kiosklens.llm.spans import (
    SPANS_TYPE,
    remove_byte_spans,
    total_span_length,
    merge_spans,
)
from kiosklens.operators.relational import aggregate

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_NORMALIZATION_TABLE = arrays.build_normalization_table(
    [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)
_BETWEEN_DOCUMENTS, _FIRST_WORD_SYMBOL = 1, 2
_HITS_SCHEMA = (
    f"n_words long, words {SPANS_TYPE}, bytes {SPANS_TYPE}, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_words: int = 1 << 19,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Search each document's full text for benchmark n-grams of ``window`` words.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores ASCII case. An item shorter
    than ``window`` forms a single n-gram, and an item with no words forms none. Adds these columns:

    ``n_words``, ``n_hit``  total word count, and the number of words covered by any match
    ``item_ids``            ids of the matched items, as sorted distinct strings; an item with a
                            null id still produces matches but is not listed
    ``hit_spans``           merged match spans, as byte offsets into the UTF-8 text
    ``clean_text``          the text with those spans removed

    A null text has no words and stays null. Matching does not depend on ids, so null ids and
    duplicate rows are preserved. An empty benchmark produces no matches, and empty input produces
    no rows. A text longer than ``shard_words`` words is split across overlapping shards. At most
    ``block_bytes`` of benchmark text, or one oversized item, is held in memory at a time.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{TEXT_BYTES} AS text"
    ).distinct()
    blocks = iter_bounded_blocks(items, "length(text) + 1", block_bytes)
    hits_col = unique_column_name(docs, "hits")

    def search_block(block: pa.Table) -> Column:
        broadcast_index = broadcast_object(
            docs.sparkSession, _BenchmarkIndex.of(block, window)
        )

        @arrow_udf(_HITS_SCHEMA)
        def search_shards(texts: pa.Array) -> pa.Array:
            slices = arrays.iter_text_batch_slices(texts)
            return pa.concat_arrays(
                [
                    _find_hits(texts[s], broadcast_index.value, shard_words)
                    for s in slices
                ]
            )

        return search_shards(expr(TEXT_BYTES))

    docs_with_hits = docs.withColumn(hits_col, search_block(next(blocks)))
    if extra_hits := [_materialize_hits(docs, search_block(block)) for block in blocks]:
        docs_with_hits = _merge_hits(
            docs_with_hits, hits_col, reduce(DataFrame.union, extra_hits)
        )

    columns = {
        "n_words": f"{hits_col}.n_words",
        "n_hit": total_span_length(f"{hits_col}.words"),
        "item_ids": f"sort_array(array_distinct(array_compact({hits_col}.items)))",
        "hit_spans": f"{hits_col}.bytes",
        "clean_text": f"nvl2(text, string({remove_byte_spans(TEXT_BYTES, f'{hits_col}.bytes')}), NULL)",
    }
    return docs_with_hits.withColumns(
        {name: expr(sql) for name, sql in columns.items()}
    ).drop(hits_col)


def _materialize_hits(docs: DataFrame, hits_expr: Column) -> DataFrame:
    """Materialise the key and ``hits`` of each document that has a match, omitting its text."""
    hits = docs.select(
        "doc_id", expr(TEXT_KEY).alias("text_key"), hits_expr.alias("hits")
    )
    return materialize(hits.where("size(hits.words) > 0"), "hits")


def _merge_hits(
    docs_with_hits: DataFrame, hits_col: str, extra_hits: DataFrame
) -> DataFrame:
    """Merge each document's ``extra_hits`` into its ``hits_col`` column."""
    extra_col = unique_column_name(docs_with_hits, "more_hits")
    hits_by_doc = aggregate(
        extra_hits, DOCUMENT_KEY, f"collect_set(hits) AS {extra_col}"
    )

    def concat_across_blocks(field: str) -> str:
        return f"concat({hits_col}.{field}, coalesce(flatten({extra_col}.{field}), array()))"

    merged = f"""named_struct(
        'n_words', {hits_col}.n_words,
        'words', {merge_spans(concat_across_blocks("words"))},
        'bytes', {merge_spans(concat_across_blocks("bytes"))},
        'items', {concat_across_blocks("items")})"""
    return (
        join_on_document_key(docs_with_hits, hits_by_doc)
        .withColumn(hits_col, expr(merged))
        .drop(extra_col)
    )


@dataclass(frozen=True)
class _NgramIndex:
    """An inverted index from distinct n-grams of one length (rows of word ids) to benchmark items."""

    words: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class _BenchmarkIndex:
    """The n-gram indexes for one block of benchmark items."""

    item_ids: pa.Array
    vocabulary: pa.Array
    by_length: dict[int, _NgramIndex]

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _BenchmarkIndex:
        words = Words.of(block["text"].combine_chunks(), _NORMALIZATION_TABLE)
        lengths = np.minimum(words.counts, window)
        by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            counts = words.counts[items] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(words.ids, length)
            ngrams = windows[arrays.concat_ranges(words.offsets[items], counts)]
            order = np.lexsort(ngrams.T)
            run_starts = np.flatnonzero(arrays.mark_run_starts(*ngrams[order].T))
            postings = np.repeat(items, counts)[order]
            by_length[length] = _NgramIndex(
                ngrams[order[run_starts]], np.append(run_starts, len(ngrams)), postings
            )
        return cls(block["item_id"].combine_chunks(), words.vocabulary, by_length)


def _find_hits(
    texts: pa.Array, benchmark_index: _BenchmarkIndex, shard_words: int
) -> pa.Array:
    """Return the benchmark matches in each text as a ``_HITS_SCHEMA`` struct."""
    words = Words.of(texts, _NORMALIZATION_TABLE)
    word_to_text = words.owners
    first_words, last_words, text_item_pairs = (
        [np.zeros(0, dtype=np.int64)] for _ in range(3)
    )
    for length, ngram_ids, first_word in _iter_ngram_matches(
        words, benchmark_index, shard_words
    ):
        first_words.append(first_word)
        last_words.append(first_word + length - 1)
        ngram_index = benchmark_index.by_length[length]
        text_idx, ngram_ids = np.divmod(
            np.unique(word_to_text[first_word] << 32 | ngram_ids), 1 << 32
        )
        counts = (
            ngram_index.item_offsets[ngram_ids + 1]
            - ngram_index.item_offsets[ngram_ids]
        )
        items = ngram_index.items[
            arrays.concat_ranges(ngram_index.item_offsets[ngram_ids], counts)
        ]
        text_item_pairs.append(np.unique(np.repeat(text_idx, counts) << 32 | items))

    first_word = np.concatenate(first_words)
    last_word = np.concatenate(last_words)
    text_idx = word_to_text[first_word]
    word_offset = words.offsets[text_idx]
    byte_offset = arrays.flatten_bytes(texts)[1][text_idx]
    starts = words.starts[first_word]
    ends = words.starts[last_word] + words.lengths[last_word]
    matched_texts, matched_items = np.divmod(
        np.unique(np.concatenate(text_item_pairs)), 1 << 32
    )
    fields = {
        "n_words": words.counts,
        "words": arrays.build_span_lists(
            text_idx, first_word - word_offset, last_word + 1 - word_offset, len(texts)
        ),
        "bytes": arrays.build_span_lists(
            text_idx, starts - byte_offset, ends - byte_offset, len(texts)
        ),
        "items": arrays.build_list_array(
            matched_texts, benchmark_index.item_ids.take(matched_items), len(texts)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_ngram_matches(
    words: Words, benchmark_index: _BenchmarkIndex, shard_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, matched n-gram ids, first word positions) for each shard and n-gram length."""
    symbols = np.insert(
        words.ids + _FIRST_WORD_SYMBOL, words.offsets[1:], _BETWEEN_DOCUMENTS
    )
    separators = words.offsets[1:] + np.arange(len(words.counts))
    vocab_indices = pc.index_in(benchmark_index.vocabulary, words.vocabulary)
    word_to_symbol = (
        pc.add(vocab_indices, _FIRST_WORD_SYMBOL)
        .fill_null(0)
        .to_numpy()
        .astype(np.int32)
    )
    overlap = max(benchmark_index.by_length, default=1) - 1
    for start in range(0, len(symbols), shard_words):
        fm_index = FMIndex(symbols[start : start + shard_words + overlap])
        for length, ngram_index in benchmark_index.by_length.items():
            ngram_ids, positions = fm_index.find(word_to_symbol[ngram_index.words])
            positions += start
            yield length, ngram_ids, positions - np.searchsorted(separators, positions)
