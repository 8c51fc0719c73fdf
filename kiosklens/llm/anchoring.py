"""Split texts into passages so that identical byte windows map to passages with the same anchor.

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash, which
depends only on the window's bytes. A *passage* is the text covered by consecutive windows that share
one occurrence of an anchor. Every window belongs to exactly one passage, and adjacent passages
overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from kiosklens.llm.arrays import flatten_bytes, mark_run_starts

PASSAGE_SCHEMA = """doc_id long, text_key long, start int, end int, overhang int, lead int,
    anchor long, variant long, copies long"""

_WINDOWS_PER_CHUNK = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


def anchored_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages and yield record batches matching ``PASSAGE_SCHEMA``.

    Input batches need the columns ``doc_id``, ``text_key``, ``text`` (binary) and ``copies``.

    ``lead`` is the anchor's offset in the passage, and ``variant`` is a hash of the passage's bytes.
    Periodic text produces runs of identical passages. Each run is collapsed into one row, where
    ``copies`` is the total count and ``overhang`` is how many bytes the run extends past ``end``.
    """
    finder = _AnchorFinder(window, anchor_bytes)
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        view, text_copies = memoryview(data), batch["copies"].to_numpy()
        # Also end a passage where its windows start or stop crossing a text boundary.
        boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
        for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
            chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, len(data) - window + 1)
            positions, hashes = finder.anchors(
                data[chunk_start : chunk_end + window - 1]
            )
            is_start = mark_run_starts(positions)
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))
                ]
                - chunk_start
            ] = True
            starts = chunk_start + np.flatnonzero(is_start)
            ends = np.append(starts[1:], chunk_end) + window - 1
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = ends <= offsets[text_indices + 1]
            starts, ends, text_indices = (
                starts[in_bounds],
                ends[in_bounds],
                text_indices[in_bounds],
            )

            digests = [
                xxh3_64_intdigest(view[s:e])
                for s, e in zip(starts.tolist(), ends.tolist())
            ]
            passage_hashes = np.array(digests, dtype=np.uint64).view(np.int64)
            run_starts = np.flatnonzero(mark_run_starts(text_indices, passage_hashes))
            run_lengths = np.diff(run_starts, append=len(starts))
            text_idx = text_indices[run_starts]
            anchor_pos = positions[starts[run_starts] - chunk_start]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "text_key": batch["text_key"].take(text_idx),
                    "start": (starts[run_starts] - offsets[text_idx]).astype(np.int32),
                    "end": (ends[run_starts] - offsets[text_idx]).astype(np.int32),
                    "overhang": (
                        ends[run_starts + run_lengths - 1] - ends[run_starts]
                    ).astype(np.int32),
                    "lead": (chunk_start + anchor_pos - starts[run_starts]).astype(
                        np.int32
                    ),
                    "anchor": hashes[anchor_pos].view(np.int64),
                    "variant": passage_hashes[run_starts],
                    "copies": text_copies[text_idx] * run_lengths,
                }
            )


class _AnchorFinder:
    """Find anchors one chunk at a time using a sliding-window minimum of rolling polynomial hashes."""

    def __init__(self, window: int, anchor_bytes: int) -> None:
        length = _WINDOWS_PER_CHUNK + window
        self._anchor_bytes = anchor_bytes
        self._choices = window - anchor_bytes + 1
        self._powers = np.cumprod(
            np.full(length, _HASH_BASE, dtype=np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._inverses = np.cumprod(
            np.full(length, pow(_HASH_BASE, -1, 1 << 64), dtype=np.uint64)
        )
        self._places = np.arange(length, dtype=np.uint64)
        self._place_mask = np.uint64((1 << length.bit_length()) - 1)

    def anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor position (leftmost on ties) and the hash at every position."""
        prefix_sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        hashes *= self._inverses[: len(hashes)]
        minima = hashes & ~self._place_mask | self._places[: len(hashes)]
        width = 1
        while width < self._choices:
            step = min(width, self._choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima & self._place_mask).view(np.int64), hashes
