"""Shingle sets and their PartEnum signatures (after Arasu, Ganti and Kaushik, VLDB 2006).

Sets are compared within size bands, where the Hamming distance between similar sets is bounded. The
shingle hash space is split into partitions of three cells each. Every pair of cells in a partition
yields one signature: a digest of the set's elements in those cells. It takes two differing elements
to change all three signatures of a partition, and the partition count is chosen so that similar
sets are guaranteed to share signatures.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from kiosklens.llm.arrays import (
    Words,
    build_normalization_table,
    iter_text_batch_slices,
)

# The low bits of a signature encode its size band.
BAND_MASK = 63

_NORMALIZATION_TABLE = build_normalization_table([0x20, *range(0x09, 0x0E)])
_CELLS = 3
_SUBSETS = np.array(list(itertools.combinations(range(_CELLS), _CELLS - 1)))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for ``width``-word shingles and a Jaccard threshold of ``percent``."""

    width: int
    percent: int

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError("width must be at least 1 and percent between 1 and 100")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each binary text.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        for batch_slice in iter_text_batch_slices(texts):
            words = Words.of(texts[batch_slice], _NORMALIZATION_TABLE)
            vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
            hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
                words.ids
            ]
            padded = np.insert(hashes, np.repeat(words.offsets[1:], self.width), 0)
            shingles = np.zeros(len(padded) - self.width + 1, dtype=np.uint64)
            for word_idx in range(self.width):
                shingles = (
                    shingles + padded[word_idx : word_idx + len(shingles)]
                ) * _HASH_MULTIPLIER
                shingles ^= shingles >> np.uint64(32)
            for doc_idx, (start, n_words) in enumerate(
                zip(words.offsets, words.counts)
            ):
                start += doc_idx * self.width
                doc_shingles = np.sort(
                    shingles[
                        start : start + max(n_words - self.width + 1, min(n_words, 1))
                    ]
                )
                yield np.append(
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                )

    def similar(
        self, intersection_sizes: np.ndarray, candidate_sizes: np.ndarray, size: int
    ) -> np.ndarray:
        """Return a mask of the candidates that meet the Jaccard threshold with a set of ``size``."""
        return 100 * intersection_sizes >= self.percent * (
            candidate_sizes + size - intersection_sizes
        )

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return a set's signatures for its own band and any larger band that may contain a match."""
        size = len(elements)
        bands = range(
            max(size.bit_length(), 1), (100 * size // self.percent).bit_length() + 1
        )
        signatures = [self._sign(elements, band) for band in bands]
        return np.concatenate([elements[:0], *signatures]).view(np.int64)

    def quorum(self, band: int) -> int:
        """Return the minimum signature overlap of a similar pair in ``band``; it grows with the band."""
        max_size = (1 << band) - 1
        return 1 + self._differences(max_size, max_size) // 8

    def _differences(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between similar sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _sign(self, elements: np.ndarray, band: int) -> np.ndarray:
        """Return prefix-filtered signatures for ``band``, enough for similar sets to share a quorum.

        Every set sorts its signatures by descending element count and then index, so similar sets
        select shared signatures in the same order. This drops near-empty signatures, which would
        match unrelated sets.
        """
        max_size = (1 << band) - 1
        quorum = self.quorum(band)
        n_partitions = (2 * (self._differences(max_size, max_size) + quorum) + 2) // 3
        cell_ids = (elements >> np.uint64(32)).view(np.int64) * (
            n_partitions * _CELLS
        ) >> 32
        digests = np.zeros(n_partitions * _CELLS, dtype=np.uint64)
        np.add.at(digests, cell_ids, elements)
        digests = digests.reshape(n_partitions, _CELLS)[:, _SUBSETS].sum(axis=2).ravel()
        cell_sizes = np.bincount(cell_ids, minlength=n_partitions * _CELLS)
        subset_sizes = cell_sizes.reshape(n_partitions, _CELLS)[:, _SUBSETS].sum(axis=2)

        sort_keys = (
            np.arange(subset_sizes.size).reshape(subset_sizes.shape)
            - subset_sizes * subset_sizes.size
        )
        # Changing all of a partition's selected signatures takes one difference, or two if its last is selected.
        cost_breakpoints = np.sort(
            np.concatenate([sort_keys.min(axis=1), sort_keys.max(axis=1)])
        )
        max_match_size = min(max_size, 100 * len(elements) // self.percent)
        cutoff = cost_breakpoints[
            self._differences(len(elements), max_match_size) + quorum - 1
        ]
        selected_idx = np.flatnonzero(sort_keys <= cutoff)
        salted = (
            digests[selected_idx]
            + (selected_idx + 1).view(np.uint64) * _HASH_MULTIPLIER
        )
        return salted & ~np.uint64(BAND_MASK) | np.uint64(band)
