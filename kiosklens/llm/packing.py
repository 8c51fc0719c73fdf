"""Pack tokenised documents into training sequences with shortest-pack-first histogram packing.

The plan uses only the histogram of piece lengths, so its size depends on the sequence length rather
than the corpus size. Lengths are processed in descending order and assigned to the packs with the
most remaining capacity. Packs with the same layout are stored as one pattern with a count. Pieces
are then ranked within each length and joined to the plan by that rank.

Token ids are stored as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, least, lit

from kiosklens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_batch_slices,
)
from kiosklens.llm.frames import (
    TEXT_BYTES,
    broadcast_object,
    long_array_literal,
    materialize,
)
from kiosklens.llm.tokenizing import BatchEncoder
from kiosklens.operators.relational import aggregate

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


class Placement(NamedTuple):
    """Maps ``count`` consecutively ranked pieces of one length to consecutive sequences, one each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Run ``tokenize_and_split`` followed by ``assign_pieces_to_sequences``."""
    return assign_pieces_to_sequences(
        tokenize_and_split(docs, tokenizer_file, capacity, eos_id), capacity
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` and ``doc_tokens``. A null or empty text produces only ``eos_id``. Each row is treated as
    a separate document, even if its id is null or duplicated. Other columns are ignored, and an
    empty input gives an empty result. The tokenizer file is read on the driver and broadcast.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    # Workers retain broadcast values, so the encoder's cache is reused across a worker's tasks.
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = broadcast_object(docs.sparkSession, BatchEncoder(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            for batch_slice in iter_text_batch_slices(batch["text"]):
                token_ids, offsets = encoder.value.encode(batch["text"][batch_slice])
                token_ids = np.insert(token_ids, offsets[1:], eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][batch_slice],
                    token_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, bucket_pieces: int = 4096
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length``.

    Sequence ids are contiguous from 0, and each sequence is filled from offset 0 without gaps. The
    result is independent of input partitioning. Pieces of the same length are ranked in hash
    buckets of about ``bucket_pieces`` rows or 0.1% of all pieces, whichever is smaller.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    placements = np.array(plan_packs(histogram, capacity), dtype=np.int64)
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    )

    ranked = _rank_within_length(pieces, histogram, bucket_pieces)
    join_condition = (
        "piece.length = length AND rank >= first_rank AND rank < first_rank + count"
    )
    return ranked.join(broadcast(plan), expr(join_condition)).selectExpr(
        "piece.*", "first_sequence + rank - first_rank AS sequence_id", "offset"
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    Sequences are padded to ``capacity``, except those whose length is a power of two.
    """
    sequences = aggregate(
        assigned_pieces,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "sort_array(collect_list(struct(offset, ids))) AS pieces",
    )
    token_ids = "binary(array_join(transform(pieces, piece -> string(piece.ids)), ''))"
    padded_bytes = (
        f"int({_ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    )
    padding = f"X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}'"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS offsets",
        f"rpad({token_ids}, {padded_bytes}, {padding}) AS ids",
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``histogram[length]`` pieces of each length to the shortest packs, longest first.

    A pattern is ``(tokens used, first sequence id, pack count)``. Each length adds at most three
    patterns, so the maximum plan size is independent of the histogram counts.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    patterns: list[tuple[int, int, int]] = []
    placements, n_sequences = [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            if not patterns or patterns[0][0] + length > capacity:
                n_new_packs = max(1, (n_pieces - rank) // (capacity // length))
                heapq.heappush(patterns, (0, n_sequences, n_new_packs))
                n_sequences += n_new_packs
            used_tokens, first_sequence, n_packs = heapq.heappop(patterns)
            count = min(n_packs, n_pieces - rank)
            placements.append(
                Placement(length, rank, count, first_sequence, used_tokens)
            )
            heapq.heappush(patterns, (used_tokens + length, first_sequence, count))
            if count < n_packs:
                heapq.heappush(
                    patterns, (used_tokens, first_sequence + count, n_packs - count)
                )
            rank += count
    return placements


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(capacity, doc_lengths[doc_idx] - starts)
    binary_ids = to_binary_array(
        token_ids.astype("<u4"), _ID_BYTES * lengths_to_offsets(lengths)
    ).cast(pa.binary())
    return pa.record_batch(
        [doc_ids.take(doc_idx), starts, lengths, binary_ids, doc_lengths[doc_idx]],
        names=["doc_id", "start", "length", "ids", "doc_tokens"],
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], bucket_pieces: int
) -> DataFrame:
    """Return each row as a ``piece`` struct with a contiguous, 0-based ``rank`` within its length."""
    lengths = range(max(histogram, default=0) + 1)
    bucket_pieces = min(bucket_pieces, 1 + sum(histogram.values()) // 1000)
    buckets_per_length = [
        1 + histogram.get(length, 0) // bucket_pieces for length in lengths
    ]
    bucket_count = f"{long_array_literal(buckets_per_length)}[int(length)]"
    bucketed = pieces.selectExpr(
        "struct(*) AS piece",
        "length",
        "xxhash64(*) AS draw",
        f"pmod(draw, {bucket_count}) AS bucket",
    )
    bucket_sizes = aggregate(bucketed, ["length", "bucket"], "count(*) AS size")
    bucket_offsets = bucket_sizes.selectExpr(
        "length",
        "bucket",
        "sum(size) OVER (PARTITION BY length ORDER BY bucket) - size AS first",
    )
    rank_in_bucket = (
        "row_number() OVER (PARTITION BY length, bucket ORDER BY piece.doc_id, draw)"
    )
    return bucketed.join(bucket_offsets, ["length", "bucket"]).selectExpr(
        "piece", f"first + {rank_in_bucket} - 1 AS rank"
    )
