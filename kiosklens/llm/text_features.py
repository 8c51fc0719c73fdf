"""Language-independent, document-level numeric text features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from kiosklens.llm.arrays import (
    Words,
    flatten_bytes,
    build_normalization_table,
    mark_run_starts,
)

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "line_break": b"\n",
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
}
# All remaining bytes fall into a final symbol class.
_SYMBOL_CLASS = len(_BYTE_CLASSES)
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members),
        _SYMBOL_CLASS,
    )
    for byte in range(256)
)
_NORMALIZATION_TABLE = build_normalization_table(string.whitespace.encode())

FEATURES = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "symbol_share",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per binary text; empty texts get all zeros."""
    words = Words.of(texts, _NORMALIZATION_TABLE)
    text_ids = words.owners
    word_counts = np.maximum(words.counts, 1)

    def average_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, weights=values, minlength=len(texts)) / word_counts

    prev_word_ids = np.roll(words.ids, 1).astype(np.int64)
    prev_word_ids[mark_run_starts(text_ids)] = -1
    bigram_ids = (
        pa.array(prev_word_ids << 32 | words.ids).dictionary_encode().indices.to_numpy()
    )
    is_new_word = mark_run_starts(np.sort(text_ids << 32 | words.ids))
    run_starts = np.flatnonzero(is_new_word)
    top_word_counts = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(
        top_word_counts, text_ids[run_starts], np.diff(run_starts, append=len(text_ids))
    )
    return np.column_stack(
        [
            _compute_byte_class_shares(texts),
            words.counts,
            average_by_text(words.lengths),
            average_by_text(words.lengths <= 3),
            average_by_text(words.lengths >= 15),
            average_by_text(is_new_word),
            top_word_counts / word_counts,
            average_by_text(prev_word_ids == words.ids),
            average_by_text(mark_run_starts(np.sort(text_ids << 32 | bigram_ids))),
        ]
    )


def _compute_byte_class_shares(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    counts = [
        np.bincount(text_classes, minlength=_SYMBOL_CLASS + 1)
        for text_classes in np.split(classes, offsets[1:-1])
    ]
    return np.array(counts) / np.maximum(np.diff(offsets), 1)[:, None]
