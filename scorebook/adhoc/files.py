"""Ad hoc queries on landed files, read from ``match_files`` or, for jobs that accept one, a ``landing`` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.variants import NULL_TOKENS
from scorebook.plans.documents import with_match_attributes
from scorebook.plans.parsing import (
    count_documents,
    parse_valid_documents,
    scan_documents,
    split_documents,
)
from scorebook.plans.raw import with_content_hash
from scorebook.quality.landed import extract_document_roots
from scorebook.schemas.documents import ROOT_COLUMNS
from scorebook.sources.inputs import Inputs
from scorebook.sources.landing import landing_from_folder, read_landing


def _load_landing_files(
    spark: SparkSession, data_dir: str, landing: str | None, file_name: str | None
) -> DataFrame:
    if landing is not None:
        return read_landing(spark, landing, file_name)
    files = Inputs(spark, data_dir).files()
    return files if file_name is None else files.filter(F.col("file_name") == file_name)


def landed_folders(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Return file count, total size and last upload time per folder. Files in ``landing`` are listed, not read."""
    if landing is None:
        listing = (
            Inputs(spark, data_dir)
            .files()
            .withColumn("size_bytes", F.octet_length("file_text"))
        )
    else:
        listing = landing_from_folder(spark, landing).listing
    return listing.groupBy(
        F.regexp_replace("file_name", "/?[^/]*$", "").alias("folder")
    ).agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_ts").alias("last_upload"),
    )


def landed_fixtures(
    spark: SparkSession,
    data_dir: str,
    file_name: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Read teams and match dates directly from the landed files, optionally filtered by ``file_name``."""
    documents = scan_documents(
        _load_landing_files(spark, data_dir, landing, file_name),
        {"info": ROOT_COLUMNS["info"]},
    )
    return with_match_attributes(documents).select(
        "file_name", "file_row", "match_date", "first_team", "second_team"
    )


def landed_roots(
    spark: SparkSession,
    data_dir: str,
    file_name: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Return each document's three top-level fields as JSON with lineage, optionally filtered by ``file_name``."""
    return extract_document_roots(
        _load_landing_files(spark, data_dir, landing, file_name)
    )


def document_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name, row number, content hash and upload time each landed document would be loaded with."""
    documents = parse_valid_documents(
        with_content_hash(Inputs(spark, data_dir).files())
    )
    return documents.select("file_name", "file_row", "stg_file_hashkey", "modified_ts")


def bundled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that contain an array of multiple documents."""
    return (
        count_documents(Inputs(spark, data_dir).files())
        .filter("documents > 1")
        .select("file_name", "documents")
    )


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, counting the documents it would accept and those it would reject for each reason."""
    documents = split_documents(Inputs(spark, data_dir).files())
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    return documents.groupBy(outcome).agg(F.count("*").alias("documents"))


def null_token_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that use a null placeholder string, by ``info`` key and placeholder."""
    documents = parse_valid_documents(
        Inputs(spark, data_dir).files(), "struct<info: map<string, string>>"
    )
    info_entries = documents.select(
        F.explode("document.info").alias("key_name", "token")
    )
    null_tokens = info_entries.filter(F.col("token").isin(*NULL_TOKENS))
    return null_tokens.groupBy("key_name", "token").agg(F.count("*").alias("documents"))


def values_at_path(
    spark: SparkSession, data_dir: str, path: str = "$.info.toss.decision"
) -> DataFrame:
    """Count landed documents by their value at a JSON path. Documents without the path are grouped under null."""
    documents = parse_valid_documents(Inputs(spark, data_dir).files(), "variant")
    value = F.try_variant_get("document", path, "string").alias("value")
    return documents.groupBy(value).agg(F.count("*").alias("documents"))


def playing_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields that are not yet in the declared schema: balls per over, floodlights and humidity."""
    documents = parse_valid_documents(
        Inputs(spark, data_dir).files(), "struct<info: variant>"
    )
    return documents.select(
        "file_name",
        "file_row",
        F.try_variant_get("document.info", "$.balls_per_over", "bigint").alias(
            "balls_per_over"
        ),
        F.try_variant_get("document.info", "$.conditions.floodlit", "boolean").alias(
            "floodlit"
        ),
        F.try_variant_get("document.info", "$.conditions.humidity", "double").alias(
            "humidity"
        ),
    )
