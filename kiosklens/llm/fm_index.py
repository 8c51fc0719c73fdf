"""An FM-index over one shard of integer symbols, with vectorised multi-pattern search."""

from __future__ import annotations

import numpy as np

from kiosklens.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard length.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1
_SAMPLE_STEP = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A wavelet tree stored as a pointerless wavelet matrix, with one bit vector per symbol bit.

    Each level stably partitions zeros before ones, least significant bit first, so the leaves are
    sorted. Traversing from a position to its leaf therefore gives the number of smaller symbols
    plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for shift in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << shift) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (the LF mapping).

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for shift, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols >> shift & 1 == 1
            )
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % _SAMPLE_STEP == 0
        self._rows, self._largest = len(text), text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find all occurrences of each row of ``patterns``; return row indices and text positions."""
        candidates = np.flatnonzero(
            ((patterns > 0) & (patterns <= self._largest)).all(axis=1)
        )
        low = np.zeros_like(candidates)
        high = np.full_like(candidates, self._rows)
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[candidates, column]
            low = self._transform.sorted_rank(low, symbols)
            high = self._transform.sorted_rank(high, symbols)
            has_match = low < high
            candidates = candidates[has_match]
            low = low[has_match]
            high = high[has_match]
        return np.repeat(candidates, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_STEP):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes.

    ``text`` must end with a sentinel 0 that appears nowhere else.
    """
    suffixes = np.arange(len(text))
    rank = np.empty(len(text), dtype=np.int32)
    tied = suffixes.copy()
    starts = suffixes.copy()
    keys = text.astype(np.int64)
    prefix_length = 1
    while len(tied):
        packed = np.sort(keys << _POSITION_BITS | starts)
        starts = packed & MAX_SYMBOLS
        is_group_start = mark_run_starts(packed >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(tied * is_group_start)
        suffixes[tied], rank[starts] = starts, group_ranks
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = group_ranks[still_tied] << _POSITION_BITS | rank[starts + prefix_length]
        prefix_length *= 2
    return suffixes
