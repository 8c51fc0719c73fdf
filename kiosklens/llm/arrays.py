"""Vectorised helpers for the batches of texts that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of the text, so tasks take it in portions of this size.
BATCH_BYTES = 2 << 20
SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these ``lengths`` starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """True at each position where any of the ``columns`` differs from the position before."""
    heads = np.zeros(len(columns[0]), dtype=bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def iter_batch_slices(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` sum to at most ``limit``; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_batch_slices(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[slice]:
    """``portions`` of texts that are not null, by their bytes."""
    return iter_batch_slices(pc.binary_length(texts).to_numpy(), limit)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, none null, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_span_lists(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray, count: int
) -> pa.Array:
    """For each of ``count`` owners, the maximal runs that its spans cover."""
    owners = owners.astype(np.int64) << 32
    starts = np.sort(owners + starts)
    ends = np.sort(owners + ends)
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] > ends[:-1]
    starts = starts[opens]
    ends = ends[np.roll(opens, -1)]
    runs = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return build_list_array(starts >> 32, runs, count)


def build_list_array(owners: np.ndarray, values: pa.Array, count: int) -> pa.Array:
    """One list for each of ``count`` owners, from ``values`` that are sorted by their owner."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_normalization_table(separators: Iterable[int]) -> bytes:
    """A byte translation that lowers A-Z and turns the ``separators`` into spaces."""
    separators = set(separators)
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end."""

    ids: np.ndarray
    """For each word, its position in ``vocabulary``."""
    vocabulary: pa.Array
    starts: np.ndarray
    """For each word, its first byte among the bytes of all texts."""
    lengths: np.ndarray
    offsets: np.ndarray
    """For each text, the position of its first word; then the number of words."""

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> Words:
        """Split ``texts`` at the separators of a ``folding_table``."""
        data, offsets = flatten_bytes(texts)
        return cls.split(
            np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
        )

    @classmethod
    def split(
        cls, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None
    ) -> Words:
        """Split flat bytes at spaces, between texts, and before the positions ``cuts``."""
        inside = data != SPACE
        edge = np.ones(len(data) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets] = True
        if cuts is not None:
            edge[cuts] = True
        starts = np.flatnonzero(edge[:-1] & inside)
        lengths = np.flatnonzero(edge[1:] & inside) + 1 - starts
        encoded = to_binary_array(
            data[inside], lengths_to_offsets(lengths)
        ).dictionary_encode()
        first_words = np.searchsorted(starts, offsets)
        return cls(
            encoded.indices.to_numpy(), encoded.dictionary, starts, lengths, first_words
        )

    @property
    def counts(self) -> np.ndarray:
        """For each text, its number of words."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)
