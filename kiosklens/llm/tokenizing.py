"""Tokenise batches of texts with a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import itertools
import json
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kiosklens.llm.arrays import Words, flatten_bytes, lengths_to_offsets, concat_ranges

# Pipeline of a lowercasing tokenizer that drops whitespace and never merges letters with trailing
# punctuation. A text's token ids are therefore the concatenation of its words' token ids.
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_ADDED_TOKEN = re.compile(r"<\|[a-z]+\|>")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\r", b"   ")
# Do not split before "|", which may be part of an added token.
_IS_PUNCTUATION = bytes(
    chr(byte) in string.punctuation and chr(byte) != "|" for byte in range(256)
)
# Words of only lowercase Latin letters are unchanged by normalisation and are never split.
_PLAIN_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)
_ENCODE_BATCH_SIZE = 4096


class BatchEncoder:
    """Encode batches to exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Tokenizers known to encode each word independently use a cache of about ``cache_words`` words.
    Any other tokenizer encodes whole texts. Truncation and padding are always disabled.
    """

    def __init__(self, tokenizer_json: str, cache_words: int = 1_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        steps_match = all(
            config[step] == expected for step, expected in _WORD_LEVEL_CONFIG.items()
        )
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._wordwise = steps_match and all(map(_ADDED_TOKEN.fullmatch, added_tokens))
        self._cache_words = cache_words
        byte_encode = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_spelling = {
            ord(letter): byte_encode(letter)[0][0] for letter in _PLAIN_LETTERS
        }
        self._clear_cache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the binary ``texts`` and the per-text offsets."""
        if not self._wordwise:
            ids, counts = _flatten_token_ids(self._encode_texts(texts.to_pylist()))
            return ids, lengths_to_offsets(counts)
        words = _pre_tokenize(texts)
        entries = self._cache_entries(words.vocabulary.to_numpy(zero_copy_only=False))[
            words.ids
        ]
        starts = self._offsets[entries]
        counts = self._offsets[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.offsets],
        )

    def _clear_cache(self) -> None:
        self._entry_of: dict[bytes, int] = {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._offsets = np.zeros(1, dtype=np.int64)

    def _cache_entries(self, words: np.ndarray) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        if len(self._entry_of) > self._cache_words:
            self._clear_cache()
        entries = np.fromiter(
            map(self._entry_of.get, words, itertools.repeat(-1)), np.int64
        )
        missing = np.flatnonzero(entries < 0)
        ids, counts = _flatten_token_ids(self._encode_words(words[missing]))
        entries[missing] = len(self._entry_of) + np.arange(len(missing))
        self._entry_of.update(zip(words[missing], entries[missing].tolist()))
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(counts)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return entries

    def _encode_texts(self, texts: Iterable[bytes]) -> Iterator[list[int]]:
        for batch in itertools.batched(texts, _ENCODE_BATCH_SIZE):
            decoded = [text.decode(errors="replace") for text in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_words(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """Encode words, skipping the expensive preprocessing steps for plain lowercase words."""
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            text = word.decode(errors="replace")
            if text.strip(_PLAIN_LETTERS):
                yield from self._encode_texts([word])
            else:
                byte_encoded = (
                    text if text.isascii() else text.translate(self._byte_spelling)
                )
                yield [token.id for token in tokenize(byte_encoded)]


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = [], []
    for id_list in id_lists:
        ids += id_list
        counts.append(len(id_list))
    return np.array(ids, dtype=np.uint32), np.array(counts, dtype=np.int64)


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split and lowercase texts only where doing so cannot change a word-level tokenizer's ids."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes().translate(_WHITESPACE_TO_SPACE)
    data = np.frombuffer(raw, np.uint8)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_letter = is_upper | ((data >= ord("a")) & (data <= ord("z")))
    is_punct = np.frombuffer(raw.translate(_IS_PUNCTUATION), bool)
    # Preserve case where it can affect composition with a combining accent or added-token matching.
    is_upper[:-1] &= data[1:] < 0x80
    if b"<|" in raw:
        has_token_prefix = pc.match_substring(texts, "<|").to_numpy(
            zero_copy_only=False
        )
        is_upper &= ~np.repeat(has_token_prefix, np.diff(offsets))
    lowercased = data + is_upper * np.uint8(ord("a") - ord("A"))
    return Words.split(
        lowercased, offsets, cuts=np.flatnonzero(is_letter[:-1] & is_punct[1:]) + 1
    )
