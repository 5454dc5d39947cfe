"""Shared helpers for operators that read and edit document tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_column,
    to_list_array,
    offsets_to_segment_ids,
    ranges,
    sum_segments,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_KNOWN_COLUMNS = ("doc_id", "text", "n_chars")


def select_text_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect, plus any ``extra_columns``."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_columns
    )


def range_sort_documents(docs: DataFrame, *leading_columns: str) -> DataFrame:
    """Range-partition and sort by ``leading_columns``, then ``doc_id`` (nulls last), breaking ties by text hash."""
    sort_keys = [*leading_columns, F.col("doc_id").asc_nulls_last(), "tie_break"]
    partitioned_df = docs.withColumn(
        "tie_break", F.xxhash64("text")
    ).repartitionByRange(*sort_keys)
    return (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .drop("tie_break")
        .withColumn("part", F.spark_partition_id())
    )


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to temporarily alias extra columns, avoiding name collisions with its own columns."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        aliases = [
            name if name in _KNOWN_COLUMNS else f"extra_{index}"
            for index, name in enumerate(docs.columns)
        ]
        return (
            operator(docs.toDF(*aliases), *args, **kwargs)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


class Spans(NamedTuple):
    """Sorted, non-overlapping spans in a batch of texts, as UTF-8 byte offsets from the start of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def column(self) -> pa.Array:
        """Return an Arrow array with one ``SPANS_TYPE`` value per text."""
        return to_list_array(
            pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"]),
            self.bounds,
        )

    def sizes(self) -> np.ndarray:
        """Return the number of bytes covered by spans in each text."""
        return sum_segments(self.ends - self.starts, self.bounds)

    def cut_from(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Remove the spans from each text. If there is an integer ``n_chars`` column, recompute it for changed rows."""
        if not len(self.starts):
            return batch
        data, byte_offsets = flatten_binary_column(batch["text"])
        keep_mask = np.ones(len(data), bool)
        keep_mask[
            ranges(
                byte_offsets[offsets_to_segment_ids(self.bounds)] + self.starts,
                self.ends - self.starts,
            )
        ] = False
        texts = to_binary_array(
            data[keep_mask], byte_offsets - lengths_to_offsets(self.sizes())
        ).view(pa.string())
        replacements = {"text": texts}
        if "n_chars" in batch.schema.names and pa.types.is_integer(
            batch["n_chars"].type
        ):
            replacements["n_chars"] = pc.utf8_length(texts)
        for name, values in replacements.items():
            column = pc.if_else(
                np.diff(self.bounds) > 0, values.cast(batch[name].type), batch[name]
            )
            batch = batch.set_column(batch.schema.get_field_index(name), name, column)
        return batch
