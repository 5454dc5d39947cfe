"""Inspect and profile landed files without loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.lists import length_of, sum_array
from scorebook.functions.numbers import sum_or_zero
from scorebook.functions.variants import json_type
from scorebook.operators.joins import with_group_totals
from scorebook.operators.reshape import stack
from scorebook.plans.documents import balls_in, explode_balls
from scorebook.plans.parsing import (
    count_documents,
    parse_valid_documents,
    scan_documents,
)
from scorebook.plans.raw import with_content_hash
from scorebook.schemas.documents import ROOT_COLUMNS, innings_type
from scorebook.schemas.spec import struct_of
from scorebook.sources.scratch import truncate_lineage

_VARIANT_MAP_TYPE = "map<string, variant>"


def extract_format_versions(files: DataFrame) -> DataFrame:
    """Return the format version, creation date and revision of every loadable document."""
    return scan_documents(files, {"meta": ROOT_COLUMNS["meta"]}).select(
        "file_name", "file_row", "meta.*"
    )


def extract_document_roots(files: DataFrame) -> DataFrame:
    """Return each loadable document's three top-level fields as JSON strings, with the lineage columns a load would add."""
    schema = struct_of(dict.fromkeys(ROOT_COLUMNS, "variant"))
    documents = parse_valid_documents(
        with_content_hash(files), schema, keep_digits=True
    )
    json_columns = (F.to_json(f"document.{root}").alias(root) for root in ROOT_COLUMNS)
    return documents.select(
        "file_name", "file_row", *json_columns, "stg_file_hashkey", "modified_ts"
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List each file with its size, loadable document count and, for duplicates, the first file with the same content."""
    with_size = with_content_hash(files).withColumn(
        "size_bytes", F.octet_length("file_text").cast("bigint")
    )
    inventory = with_group_totals(
        truncate_lineage(count_documents(with_size)),
        keys=["stg_file_hashkey"],
        spread_by=["file_name"],
        minimums={"original": F.col("file_name")},
    )
    return inventory.selectExpr(
        "file_name",
        "modified_ts",
        "size_bytes",
        "documents",
        "loaded",
        "CASE loaded WHEN 0 THEN 'failed' WHEN documents THEN 'loaded' ELSE 'partial' END AS load_status",
        "nullif(original, file_name) AS copy_of",
    )


def summarize_documents(files: DataFrame) -> DataFrame:
    """Return the main attributes of each loadable document as typed columns, with its player and ball counts."""
    documents = scan_documents(
        files, {"info": ROOT_COLUMNS["info"], "innings": innings_type(ball_fields=())}
    )
    return documents.select(
        "file_name",
        "file_row",
        "info.season",
        F.col("info.event.match_number").alias("season_match_number"),
        "info.overs",
        "info.city",
        "info.gender",
        "info.team_type",
        "info.outcome.winner",
        sum_array(
            F.map_values("info.players"),
            lambda names: length_of(F.array_compact(names)),
        ).alias("listed_players"),
        sum_array("innings", balls_in).alias("balls"),
    )


def compute_run_totals(files: DataFrame) -> DataFrame:
    """Aggregate balls and runs by season and team, and count balls with missing or unparseable runs."""
    root_types = {
        "info": "struct<season: string>",
        "innings": innings_type(["runs", "extras"]),
    }
    balls = explode_balls(
        scan_documents(files, root_types).select("info.season", "innings")
    )
    return balls.groupBy("season", F.col("team_name").alias("team")).agg(
        F.count("*").alias("balls"),
        sum_or_zero("ball.runs.batter").alias("batter_runs"),
        sum_or_zero(sum_array(F.map_values("ball.extras"))).alias("extra_runs"),
        F.count_if(F.isnull("ball.runs.batter")).alias("unreadable_balls"),
    )


def profile_json_keys(files: DataFrame) -> DataFrame:
    """Profile top-level, ``meta`` and ``info`` keys by JSON type, with document counts and first and last seen times."""

    def describe_fields(parent: str, fields: Column) -> dict[str, Column]:
        types = F.transform_values(fields, lambda _, value: json_type(value))
        return {"parent": F.lit(parent), "types": types}

    document = F.col("document")
    nested_objects = (
        describe_fields(root, document[root].try_cast(_VARIANT_MAP_TYPE))
        for root in ("meta", "info")
    )
    objects = stack(describe_fields("root", document), *nested_objects)
    return (
        parse_valid_documents(files, _VARIANT_MAP_TYPE)
        .select("modified_ts", objects)
        .select(
            "modified_ts", "parent", F.explode("types").alias("key_name", "json_type")
        )
        .groupBy("parent", "key_name", "json_type")
        .agg(
            F.count("*").alias("documents"),
            F.min("modified_ts").alias("first_seen"),
            F.max("modified_ts").alias("last_seen"),
        )
    )
