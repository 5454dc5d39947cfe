"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, which contains
the labels and the benchmark. All stages except the last preserve the input columns. See the underlying
operators for the handling of nulls, duplicate rows and very long texts. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm import jobs
from scorebook.llm.decontamination import Benchmark, decontaminate
from scorebook.llm.near_duplicates import drop_near_duplicates
from scorebook.llm.packing import pack_mixture
from scorebook.llm.repeated_passages import remove_repeated_passages
from scorebook.llm.storage import materialize
from scorebook.llm.toxicity import drop_toxic_documents


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic_documents(docs, jobs.train_toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it."""
    return remove_repeated_passages(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove short benchmark excerpts from the rest."""
    return decontaminate(docs, Benchmark(jobs.table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces packed into full context windows, each matching the source mixture."""
    return jobs.compute_piece_checksums(
        pack_mixture(docs, jobs.load_default_vocabulary())
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    df = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
