"""Vectorized word tokenization for batches of texts, without allocating a Python object per word.

A word is a maximal run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_column,
    hash_spans,
    offsets_to_segment_ids,
    ranges,
    mix64,
)

# Maps word bytes to lowercase and all other bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# UTF-8 lead bytes at or above this value are treated as scripts written without spaces, such as CJK.
_IDEOGRAPH_LEAD_BYTE = 0xE3


class TokenizedTexts:
    """A text column tokenized into words. With ``split_ideographs``, each ideograph starts a new word.

    Attributes:
        data: The concatenated bytes of all texts, each terminated by a newline.
        text_starts: The start offset of each text in ``data``.
        starts, ends: The start and end offsets of each word in ``data``.
        bounds: The word offsets that delimit each text.
        counts: The word count of each text.
    """

    def __init__(self, texts: pa.Array, split_ideographs: bool = False) -> None:
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, byte_offsets = flatten_binary_column(lines)
        self._folded = np.frombuffer(
            self.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._folded != 0, prepend=False))
        if split_ideographs:
            ideograph_boundaries = (
                np.flatnonzero(
                    (self._folded[1:] >= _IDEOGRAPH_LEAD_BYTE)
                    & (self._folded[:-1] != 0)
                ).repeat(2)
                + 1
            )
            boundaries = np.insert(
                boundaries,
                np.searchsorted(boundaries, ideograph_boundaries),
                ideograph_boundaries,
            )
        self.text_starts = byte_offsets[:-1]
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return ranges(0, self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = self._folded[self._folded != 0]
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def separated(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of the null-terminated words and their offsets within it."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        data = np.zeros(offsets[-1], np.uint8)
        data[is_word_byte] = self._folded[self._folded != 0]
        return data, offsets

    def breaks(self, texts: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset that splits each text before the given word index, which may be one past its last.

        The split follows the last whitespace after the previous word, so punctuation stays attached to its word.
        """
        previous_ends = np.append(0, self.ends)[word_indices]
        starts = np.append(self.starts, len(self.data))[word_indices]
        space_ends = np.append(0, np.flatnonzero(self.data <= ord(" ")) + 1)
        last_space_ends = space_ends[np.searchsorted(space_ends, starts, "right") - 1]
        split_offsets = (
            np.where(last_space_ends > previous_ends, last_space_ends, starts)
            - self.text_starts[texts]
        )
        lengths = np.diff(self.text_starts, append=len(self.data))[texts] - 1
        return np.select(
            [
                word_indices == self.bounds[texts],
                word_indices == self.bounds[texts + 1],
            ],
            [0, lengths],
            split_offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self._folded, self.starts, self.ends)

    def ngram_hashes(self, max_order: int) -> list[np.ndarray]:
        """Hash the n-gram ending at each word for n from 1 to ``max_order``, truncated at the start of its text."""
        word_hashes = self.hashes()
        first_words = self.bounds[:-1][self.counts > 0]
        ngrams = [mix64(word_hashes)]
        while len(ngrams) < max_order:
            context = np.roll(ngrams[-1], 1)
            context[first_words] = 0
            ngrams.append(mix64(context * GOLDEN_RATIO_64 + word_hashes))
        return ngrams
