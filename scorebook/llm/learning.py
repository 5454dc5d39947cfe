"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.documents import select_text_columns
from scorebook.llm.storage import materialize

_MAX_NEWTON_STEPS = 100


def sample_by_hash(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Sample ``max_rows`` rows by a hash of ``column``, or return all rows if there are no more than that."""
    # Pre-filter so that partitions do not each send a full top-k to one task. The margin covers sampling variance.
    hash_bucket = F.pmod(F.xxhash64(column), F.lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < max_rows + 5 * isqrt(max_rows))
        .orderBy(hash_bucket, column)
        .limit(max_rows)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct ``text`` and ``label`` rows by a hash of their id.

    Labels other than 0 and 1, and those with a null id or no matching document, are ignored. An id or text
    with both labels is labelled 1, and an id with several texts uses the one that sorts first.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", f"try_cast(`{label_col}` AS int) AS label"
    )
    valid_labels = (
        valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = sample_by_hash(valid_labels, "doc_id", max_examples)
    joined = (
        select_text_columns(docs)
        .fillna("", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    examples = joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(examples.groupBy("text").agg(F.max("label").alias("label")))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LogisticCalibration:
    """A logistic model over a few features. ``coefficients`` holds the intercept, then one value per feature."""

    coefficients: Sequence[float]

    def probabilities(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        intercept, *slopes = self.coefficients
        return _sigmoid(
            intercept
            + sum(
                slope * values for slope, values in zip(slopes, features, strict=True)
            )
        )

    def refitted(
        self,
        features: Sequence[np.ndarray],
        labels: np.ndarray,
        stiffness: float,
        weights: np.ndarray | float = 1.0,
    ) -> LogisticCalibration:
        """Return the MAP estimate under a Gaussian prior centred on this model, or this model if there are no examples.

        ``stiffness`` is the L2 regularization strength and ``weights`` are the sample weights.
        """
        design_matrix = np.column_stack([np.ones(len(labels)), *features])
        prior = current = np.array(self.coefficients, float)

        def loss(coefficients: np.ndarray) -> float:
            logits = design_matrix @ coefficients
            log_loss = np.sum(weights * (np.logaddexp(0, logits) - labels * logits))
            return log_loss + stiffness / 2 * np.sum((coefficients - prior) ** 2)

        for _ in range(_MAX_NEWTON_STEPS):
            probs = _sigmoid(design_matrix @ current)
            gradient = design_matrix.T @ (weights * (probs - labels)) + stiffness * (
                current - prior
            )
            hessian = (
                design_matrix.T * (weights * probs * (1 - probs))
            ) @ design_matrix + stiffness * np.eye(len(prior))
            step = np.linalg.solve(hessian, gradient)
            while loss(current - step) > loss(current):
                step /= 2
            current = current - step
            if np.abs(step).max() < 1e-7:
                break
        # Round away floating-point differences caused by the order in which examples are summed.
        return LogisticCalibration(tuple(current.round(4).tolist()))
