"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard. All operations are vectorized."""

from __future__ import annotations

import numpy as np

from scorebook.llm.arrays import lengths_to_offsets, find_run_offsets

# Store every Nth text position of the suffix array. Any other position is recovered in fewer than N LF-mapping steps.
SAMPLE_RATE = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The text must end with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the sorted prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 8)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size, np.int64)
    pending_rows = suffixes = np.arange(size, dtype=np.int32)
    while len(pending_rows):
        sort_indices = np.argsort(keys)
        suffix_array[pending_rows] = suffixes = suffixes[sort_indices]
        group_offsets = find_run_offsets(keys[sort_indices])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(pending_rows[group_offsets[:-1]], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        pending_rows = pending_rows[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions into the zeros or ones, as selected by ``bits``, after a stable partition with zeros first."""
        ones_rank = self.ones_before(positions)
        return np.where(bits, self.zeros + ones_rank, positions - ones_rank)


class WaveletTree:
    """A wavelet tree over a symbol sequence, storing all nodes of each level in a single bit vector."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = find_run_offsets(symbols)[:-1]
        self._leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the given position. Every symbol must occur in the sequence."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.follow(positions, symbols >> level & 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector.at(positions)
            symbols += bits * (1 << level)
            positions = bit_vector.follow(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """A phrase search index over positive integer symbols that stores neither the text nor its full suffix array."""

    def __init__(self, text: np.ndarray) -> None:
        symbols = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for patterns given as slices of ``symbols``, where 0 marks an out-of-vocabulary symbol.

        Returns the first row and the row count of each pattern's matching suffix array interval.
        """
        intervals = np.zeros((2, len(starts)), np.int64)
        intervals[1] = self._smaller[-1]
        for matched_length in range(lengths.max(initial=0)):
            active = np.flatnonzero(
                (intervals[0] < intervals[1]) & (lengths > matched_length)
            )
            next_symbols = symbols[
                starts[active] + lengths[active] - matched_length - 1
            ]
            next_intervals = self._smaller[next_symbols] + self._preceding.rank(
                next_symbols, intervals[:, active]
            )
            intervals[:, active] = np.where(next_symbols > 0, next_intervals, 0)
        return intervals[0], intervals[1] - intervals[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF-mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
