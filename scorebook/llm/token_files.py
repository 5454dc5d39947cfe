"""Store a corpus as a single stream of token ids in compressed files that support random access.

Each file contains its token ids, block-encoded with :mod:`scorebook.llm.patched_blocks`, followed by the
byte offsets of the block boundaries, one record per document, and a footer with the offset and record counts.
The Parquet table ``manifest`` in the same folder lists the files in order, along with the global token
offset of each. The manifest is written last, so unlisted files, such as those left by a failed task, are
not part of the corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import patched_blocks
from scorebook.llm.arrays import to_binary_array, lengths_to_offsets, find_run_offsets
from scorebook.llm.documents import range_sort_documents, select_text_columns
from scorebook.llm.patched_blocks import VALUES_PER_BLOCK
from scorebook.llm.storage import create_file, open_file, materialize
from scorebook.llm.tasks import Columns, map_partitions
from scorebook.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from scorebook.operators.numbering import with_prefix_sums
from scorebook.sources.files import Location

_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8"), ("unnamed", "?")])

_IDS_PER_READ = 2**20


def _write_file(
    file: pa.NativeFile, batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> tuple[int, int]:
    """Tokenize the documents, write them to a file, and return the document and token counts."""
    record_batches = []
    block_sizes = []
    pending_ids = np.empty(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        data, sizes = patched_blocks.encode(ids)
        file.write(data)
        block_sizes.append(sizes)

    for batch in batches:
        ids, offsets = vocabulary.encode(batch["text"])
        fields = (
            batch["doc_id"].fill_null(0),
            np.diff(offsets),
            batch["doc_id"].is_null(),
        )
        record_batches.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            ids, [len(ids) - len(ids) % VALUES_PER_BLOCK]
        )
        write_blocks(full_blocks)
    write_blocks(pending_ids)
    block_offsets = lengths_to_offsets(np.concatenate(block_sizes))
    records = np.concatenate(record_batches)
    file.write(
        block_offsets.astype("<i8").tobytes()
        + records.tobytes()
        + _FOOTER.pack(len(block_offsets), len(records), _MAGIC)
    )
    return len(records), int(records["length"].sum())


class TokenFile:
    """Reader for an open token file. ``documents`` holds the document records and ``bounds`` their token offsets."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        num_offsets, num_documents, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("not a complete token file")
        metadata_size = 8 * num_offsets + _DOCUMENT_DTYPE.itemsize * num_documents
        metadata = file.read_at(metadata_size, footer_offset - metadata_size)
        self._block_starts = np.frombuffer(metadata, "<i8", num_offsets)
        self.documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, offset=8 * num_offsets
        )
        self.bounds = lengths_to_offsets(self.documents["length"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that overlap that range."""
        offsets = self._block_starts[
            start // VALUES_PER_BLOCK : (end - 1) // VALUES_PER_BLOCK + 2
        ]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return patched_blocks.decode(data, offsets[:-1] - offsets[0])[
            start % VALUES_PER_BLOCK :
        ][: end - start]


def write_token_files(docs: DataFrame, folder: str, vocabulary: Vocabulary) -> None:
    """Tokenize each text without truncation and write the ids to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only the EOS token. Duplicate rows are preserved, ties on ``doc_id`` are
    ordered deterministically, and null ids sort last. Extra columns are ignored regardless of name, and
    empty input produces an empty manifest.
    """
    location = Location(docs.sparkSession, folder)
    if (location / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    uri = location.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = first_batch["part"][0].as_py()
        file_name = f"{partition_id:06d}-{uuid4().hex}.ids"
        with create_file(uri, file_name) as file:
            num_documents, num_tokens = _write_file(
                file, chain([first_batch], batches), vocabulary
            )
        yield [partition_id], [file_name], [num_documents], [num_tokens]

    schema = "part int, file string, n_documents bigint, n_tokens bigint"
    files = materialize(
        map_partitions(
            range_sort_documents(select_text_columns(docs)), write_partition, schema
        )
    )
    with_prefix_sums(files, ["part"], {"start": F.col("n_tokens")}).write.parquet(
        (location / "manifest").path
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``."""
    location = Location(spark, folder)
    uri = location.uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(uri, entry["file"]) as file:
                token_file = TokenFile(file)
                for start, end in pairwise(
                    find_run_offsets(token_file.bounds[:-1] // _IDS_PER_READ)
                ):
                    records, offsets = (
                        token_file.documents[start:end],
                        token_file.bounds[start : end + 1],
                    )
                    ids = to_binary_array(
                        token_file.ids(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE),
                        offsets - offsets[0],
                    )
                    doc_ids = pa.array(
                        records["doc_id"].copy(), mask=records["unnamed"].copy()
                    )
                    yield doc_ids, entry["start"] + offsets[:-1], np.diff(offsets), ids

    manifest = spark.read.parquet((location / "manifest").path)
    files = manifest.repartition(max(manifest.count(), 1), "part")
    return map_partitions(
        files,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
