"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebook.llm.arrays import lengths_to_offsets, to_list_array

EOS_TOKEN_ID = 1

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

# Per-worker memory budget for the cache of word encodings.
_MEMO_BYTES = 48 * 2**20

_ENCODE_BATCH_SIZE = 512

_PROBE_TEXT = "It's  a\ttest,\n\n12 345 -- é \u0301x (end). Yes!! "

# Trailing punctuation is looked up separately, so a word does not need a cache entry for each punctuation variant.
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-z])([!#$%&*,.:;?]+)$"


@dataclass(frozen=True)
class Vocabulary:
    """The path to a tokenizer file accessible from every executor, and the EOS id appended to each document."""

    path: str
    end_id: int = EOS_TOKEN_ID

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. The only special token added is EOS, after each text."""
        ids, offsets = _get_encoder(self.path).encode(
            texts.cast(pa.string()).fill_null("")
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _by_parts(texts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Split texts on whitespace, encode each distinct part once, and reassemble the token ids of each text."""
    split = pc.ascii_split_whitespace(texts)
    parts = split.values.dictionary_encode()
    ids = encode_fn(parts.dictionary).take(parts.indices)
    return to_list_array(ids.values, ids.offsets.to_numpy()[split.offsets.to_numpy()])


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, provided the tokenizer ignores whitespace."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._encode_text(_PROBE_TEXT)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoded.ids, np.uint32), lengths_to_offsets(lengths)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses. ``words`` must be distinct."""
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            for start in range(0, len(new_words), _ENCODE_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        def encode_with_punctuation(words: pa.Array) -> pa.Array:
            return _by_parts(
                pc.replace_substring_regex(
                    words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
                ),
                self._ids_of,
            )

        return _by_parts(texts, encode_with_punctuation)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets."""
        if self._by_word:
            ids = self._encode_by_word(texts)
        else:
            ids = pa.array(
                [self._encode_text(text) for text in texts.to_pylist()],
                pa.list_(pa.uint32()),
            )
        return ids.values.to_numpy(), ids.offsets.to_numpy()


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)
