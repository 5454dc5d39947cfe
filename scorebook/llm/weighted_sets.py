"""Weighted MinHash sampling and weighted Jaccard similarity for texts represented as weighted shingles."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from scorebook.llm.arrays import (
    GOLDEN_RATIO_64,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    mix64,
)

# Maximum number of shingle columns in each dense matrix.
_COLUMN_CHUNK_SIZE = 4096


class WeightedSets(NamedTuple):
    """Non-empty texts stored as sorted shingle hashes, including duplicates, with one weight per occurrence."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def _runs(self) -> np.ndarray:
        return find_run_offsets(offsets_to_segment_ids(self.bounds), self.shingles)

    def samples(self, num_samples: int) -> np.ndarray:
        """Draw ``num_samples`` hashed samples per text using improved consistent weighted sampling (Ioffe, 2010).

        The probability that two texts collide on a sample equals their weighted Jaccard similarity.
        """
        run_starts = self._runs()[:-1]
        shingles = self.shingles[run_starts]
        log_weights = np.log(np.add.reduceat(self.weights, run_starts))
        offsets = np.searchsorted(run_starts, self.bounds)
        starts, sizes = offsets[:-1], np.diff(offsets)
        samples = np.empty((len(starts), num_samples), np.uint64)
        for sample_index, seed in enumerate(
            mix64(np.arange(1, num_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        ):
            u1, u2, u3, u4, beta = _draw_uniforms(shingles ^ seed)
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            t = np.floor(log_weights / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_indices = np.flatnonzero(
                log_a == np.repeat(np.minimum.reduceat(log_a, starts), sizes)
            )
            selected = min_indices[np.searchsorted(min_indices, starts)]
            samples[:, sample_index] = mix64(
                shingles[selected]
                + t[selected].astype(np.int64).view(np.uint64) * GOLDEN_RATIO_64
                + seed
            )
        return samples

    def similarities(self) -> np.ndarray:
        """Compute the exact pairwise weighted Jaccard similarity matrix.

        Treating the n-th occurrence of a shingle as a distinct element makes the sum of minimum weights
        equal to the weight of the intersection, which can be computed as a matrix product.
        """
        text_indices = offsets_to_segment_ids(self.bounds)
        num_texts = len(self.bounds) - 1
        elements = (
            self.shingles
            + ranges(0, np.diff(self._runs())).view(np.uint64) * GOLDEN_RATIO_64
        )
        order = np.argsort(elements)
        doc_frequencies = np.diff(find_run_offsets(elements[order]))
        order = order[np.repeat(doc_frequencies > 1, doc_frequencies)]
        columns = offsets_to_segment_ids(find_run_offsets(elements[order]))

        intersection = np.zeros((num_texts, num_texts))
        for start, end in pairwise(find_run_offsets(columns // _COLUMN_CHUNK_SIZE)):
            element_indices = order[start:end]
            chunk_columns = columns[start:end] - columns[start]
            matrix = np.zeros((num_texts, chunk_columns[-1] + 1))
            matrix[text_indices[element_indices], chunk_columns] = np.sqrt(
                self.weights[element_indices], dtype=np.float64
            )
            intersection += matrix @ matrix.T
        totals = np.bincount(text_indices, self.weights, num_texts)
        np.fill_diagonal(intersection, totals)
        return intersection / (totals[:, None] + totals - intersection)


def _draw_uniforms(seeds: np.ndarray) -> list[np.ndarray]:
    """Draw five independent 21-bit uniform values in the open interval (0, 1) for each seed."""
    first_hash = mix64(seeds)
    second_hash = mix64(seeds + GOLDEN_RATIO_64)
    bit_fields = (
        first_hash,
        first_hash >> 21,
        first_hash >> 42,
        second_hash,
        second_hash >> 21,
    )
    return [
        ((field.astype(np.int32) & 2**21 - 1).astype(np.float32) + 0.5) / 2**21
        for field in bit_fields
    ]
