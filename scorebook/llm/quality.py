"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad. The bytes that the good dictionary saves over the
bad one, as a fraction of the text size, are mapped to a probability by a logistic calibration fitted on
held-out examples. Texts are compressed in chunks, because the history of a long text would soon outweigh
the dictionary. All parts of a text therefore count equally, regardless of its length. A highly repetitive
text leaves little for either dictionary to save, so the compression ratio is used as a second feature.

Each row is scored independently, regardless of its id. A null or empty text has zero saving under either
dictionary, and with no training examples every text scores 0.5.
Other columns, regardless of name, are ignored by scoring and preserved by the filter. Empty input gives empty output.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_column,
    offsets_to_segment_ids,
    ranges,
    sum_segments,
)
from scorebook.llm.documents import keeps_columns, select_text_columns
from scorebook.llm.learning import (
    LogisticCalibration,
    sample_labelled_examples,
    sample_by_hash,
)
from scorebook.llm.tasks import Columns, map_batches

MAX_EXAMPLES = 20_000
MAX_CHUNKS = 8_000
CHUNK_BYTES = 1024
DICTIONARY_BYTES = 110 * 1024
COMPRESSION_LEVEL = 3


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text evenly into the fewest chunks that fit ``CHUNK_BYTES``. Return the chunks and per-text offsets."""
    data, byte_offsets = flatten_binary_column(texts)
    text_sizes = np.diff(byte_offsets)
    chunk_counts = -(-text_sizes // CHUNK_BYTES)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
    chunk_starts = (
        byte_offsets[text_idx]
        + ranges(0, chunk_counts) * text_sizes[text_idx] // chunk_counts[text_idx]
    )
    return to_binary_array(
        data, np.append(chunk_starts, len(data))
    ), lengths_to_offsets(chunk_counts)


def _compute_compressed_sizes(chunks: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    ).compress
    return np.array([len(compress(chunk)) for chunk in chunks], np.int64)


class CompressionFeatures(NamedTuple):
    """The good dictionary's saving over the bad one and the smaller compressed size, as fractions of each text's size."""

    saving: np.ndarray
    ratio: np.ndarray

    def features(self) -> list[np.ndarray]:
        """Return both features on log-like scales, so that outliers do not dominate the calibration."""
        return [np.arcsinh(100 * self.saving), np.log(self.ratio)]


@dataclass(frozen=True)
class QualityModel:
    """Two size-bounded compression dictionaries and the calibration that maps their features to a probability."""

    good: bytes
    bad: bytes
    calibration: LogisticCalibration = LogisticCalibration((0.0, 1.0, 0.0))

    def measure(self, texts: pa.Array) -> CompressionFeatures:
        """Compress every text with both dictionaries and return its compression features."""
        chunks, offsets = _split_into_chunks(texts)
        chunk_list = chunks.to_pylist()
        baseline_sizes, *dict_sizes = (
            _compute_compressed_sizes(chunk_list, dictionary)
            for dictionary in (b"", self.good, self.bad)
        )
        # Cap at the no-dictionary size: a dictionary can cause worse matches, which says nothing about quality.
        good_sizes, bad_sizes = (
            sum_segments(np.minimum(sizes, baseline_sizes), offsets) + 1
            for sizes in dict_sizes
        )
        raw_sizes = np.diff(flatten_binary_column(texts)[1]) + 1
        return CompressionFeatures(
            (bad_sizes - good_sizes) / raw_sizes,
            np.minimum(np.minimum(good_sizes, bad_sizes) / raw_sizes, 1),
        )

    def scores(self, metrics: CompressionFeatures) -> np.ndarray:
        """Return the probability that each text is good, given its compression features."""
        return self.calibration.probabilities(metrics.features())


def _train_dictionary(examples_df: DataFrame, max_chunks: int) -> bytes:
    chunks_df = map_batches(
        examples_df, lambda batch: _split_into_chunks(batch["text"])[:1], "piece binary"
    )
    samples = (
        sample_by_hash(chunks_df, "piece", max_chunks).toArrow()["piece"].to_pylist()
    )
    # No training is needed when all samples fit in the dictionary.
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_chunks: int = MAX_CHUNKS,
) -> QualityModel:
    """Fit a quality model on at most ``max_examples`` documents that ``labels`` marks as good (1) or bad (0).

    Two thirds train the dictionaries, with up to ``max_chunks`` chunks each, and the rest are held out for calibration.
    """
    examples_df = sample_labelled_examples(docs, labels, label_col, max_examples)
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    good_df, bad_df = (
        examples_df.filter(~is_holdout & (F.col("label") == label)) for label in (1, 0)
    )
    model = QualityModel(
        _train_dictionary(good_df, max_chunks), _train_dictionary(bad_df, max_chunks)
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return *model.measure(batch["text"]).features(), batch["label"]

    holdout_table = map_batches(
        examples_df.filter(is_holdout),
        extract_features,
        "saving double, ratio double, label int",
    ).toArrow()
    *features, true_labels = (column.to_numpy() for column in holdout_table.columns)
    return replace(
        model,
        calibration=model.calibration.refitted(features, true_labels, stiffness=0.1),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the probability that it is good), and ``saving`` and ``ratio`` features."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        metrics = model.measure(batch["text"])
        return batch["doc_id"], model.scores(metrics), *metrics

    return map_batches(
        select_text_columns(docs),
        score_batch,
        "doc_id bigint, score double, saving double, ratio double",
    )


@keeps_columns
def drop_poor_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            model.scores(model.measure(batch["text"])) >= threshold
        ).columns

    return map_batches(docs, filter_batch, docs.schema)
