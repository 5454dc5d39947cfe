"""Jobs that run the corpus operators on a data directory with one Parquet file or directory per table.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import toxicity
from scorebook.llm.capture_index import add_capture_history, merge_runs
from scorebook.llm.decontamination import Benchmark, find_contamination
from scorebook.llm.language_model import score_leave_one_out
from scorebook.llm.near_duplicates import find_near_duplicate_clusters
from scorebook.llm.neighbours import build_index, search_index
from scorebook.llm.packing import pack_mixture
from scorebook.llm.quality import fit_quality, score_quality
from scorebook.llm.repeated_passages import find_repeated_passages
from scorebook.llm.token_files import read_token_files, write_token_files
from scorebook.llm.tokens import Vocabulary
from scorebook.llm.web_archives import read_records, write_archives
from scorebook.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Favour recall: dropping a high-quality document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3

# Every Nth vector id is used as a nearest-neighbour query.
QUERY_STRIDE = 100


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary() -> Vocabulary:
    """Load the word-level BPE vocabulary from the directory in the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding a deterministic 20% holdout used to measure accuracy."""
    return table(spark, data_dir, "labels").filter(~_is_held_out())


def _add_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        *scores_df.columns[2:],
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in the data directory."""
    return toxicity.fit_toxicity(
        table(spark, data_dir, "documents"), _load_training_labels(spark, data_dir)
    )


def compute_piece_checksums(pieces_df: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each document with its exact and near duplicates."""
    return find_near_duplicate_clusters(table(spark, data_dir, "documents"))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from the rest of the corpus."""
    return score_leave_one_out(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without passages that appear in an earlier document, and report what was removed."""
    return find_repeated_passages(table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is a multiple of ``QUERY_STRIDE``."""
    embeddings_df = table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings_df),
        embeddings_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Write the corpus to token files, then read back each document's start offset, token count and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(
        table(spark, data_dir, "documents"),
        folder,
        vocabulary or load_default_vocabulary(),
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and score all documents."""
    scores_df = toxicity.score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _add_predictions(scores_df, toxicity.TOXICITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and hash of the matching item ids."""
    contamination_df = find_contamination(
        table(spark, data_dir, "documents"),
        Benchmark(table(spark, data_dir, "benchmark")),
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return contamination_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and score all documents."""
    docs = table(spark, data_dir, "documents")
    return _add_predictions(
        score_quality(docs, fit_quality(docs, _load_training_labels(spark, data_dir))),
        QUALITY_THRESHOLD,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, merge the per-archive indexes, and read every record back through the merged index."""
    folder = folder or new_scratch_path(spark, "archives")
    index_df = add_capture_history(
        merge_runs(write_archives(table(spark, data_dir, "pages"), folder))
    )
    history_columns = (
        "entry.url_key",
        "entry.position",
        "entry.capture_number",
        "entry.n_captures",
    )
    records_df = read_records(index_df, folder)
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *history_columns,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Pack the corpus into windows that each preserve the corpus-wide source proportions."""
    return compute_piece_checksums(
        pack_mixture(
            table(spark, data_dir, "documents"), vocabulary or load_default_vocabulary()
        )
    )
