"""Parse the text of landed files into match documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scorebook.functions.lists import length_of
from scorebook.functions.variants import (
    ANY_ARRAY_TYPE,
    ANY_OBJECT_TYPE,
    build_variant_leaf_schema,
    cast_variant_leaves,
    cast_variant,
)
from scorebook.operators.reshape import flatten
from scorebook.plans.oversized import LONG_DIGITS, parse_by_document
from scorebook.schemas.documents import ROOT_COLUMNS
from scorebook.schemas.spec import struct_of
from scorebook.shipping import ship_package

_ROOT_TYPES = struct_of(
    {"meta": ANY_OBJECT_TYPE, "info": "variant", "innings": ANY_ARRAY_TYPE}
)
_JSON_WHITESPACE = " \t\n\r"

# A JSON object can never be cast to this type, so requesting it avoids the cost of building documents.
_PLACEHOLDER_TYPE = "boolean"


def _parse_files(files: DataFrame, keep_digits: bool) -> DataFrame:
    """Add ``is_json``, ``parsed`` (an array starting with the file's value) and ``pieces`` (the fallback result).

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text's
    hash is appended as a sentinel, and the parse is valid only if the hash is the second element.
    Only files that fail this check leave the JVM, so the fallback parser can distinguish malformed
    files from oversized ones.
    """
    ship_package(files.sparkSession)
    sentinel = F.xxhash64("file_text")
    wrapped_text = F.concat(
        F.lit("["), "file_text", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_fully_parsed = F.try_variant_get("parsed", "$[1]", "bigint").eqNullSafe(sentinel)
    if keep_digits:
        is_fully_parsed &= ~F.col("file_text").rlike(LONG_DIGITS)
    return (
        files.withColumn("parsed", F.try_parse_json(wrapped_text))
        .withColumn("refused_text", F.when(~is_fully_parsed, F.col("file_text")))
        .withColumn("pieces", parse_by_document(F.col("refused_text"), keep_digits))
        .withColumn("is_json", F.isnull("refused_text") | F.isnotnull("pieces"))
    )


def _cast_documents(kind: str) -> Column:
    """Return an array of the file's documents (top-level array elements or its single value) cast to ``kind``."""
    return F.coalesce(
        F.transform("pieces", lambda doc: F.try_variant_get(doc, "$", kind)),
        F.try_variant_get("parsed", "$[0]", f"array<{kind}>"),
        F.array(F.try_variant_get("parsed", "$[0]", kind)),
    )


def _rejection_reason(roots: Column, place: Column) -> Column:
    return (
        F.when(F.isnotnull("pieces") & F.isnull(F.get("pieces", place)), "too_large")
        .when(roots.isNull(), "not_object")
        .when(roots["meta"].isNull(), "bad_meta")
        .when(roots["info"].isNull() | F.is_variant_null(roots["info"]), "bad_info")
        .when(roots["innings"].isNull(), "bad_innings")
    )


def _with_rejection_reasons(files: DataFrame, keep_digits: bool = False) -> DataFrame:
    """Parse files and add ``reason``, an array with each document's rejection reason, or null if it is valid."""
    is_blank = F.btrim("refused_text", F.lit(_JSON_WHITESPACE)) == ""
    parse_error = F.array(F.when(is_blank, "empty_file").otherwise("invalid_json"))
    reasons = F.when(
        F.col("is_json"), F.transform(_cast_documents(_ROOT_TYPES), _rejection_reason)
    ).otherwise(parse_error)
    return _parse_files(files, keep_digits).withColumn("reason", reasons)


def count_documents(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with per-file counts of all documents (``documents``) and valid ones (``loaded``)."""
    counts = {
        "documents": F.when(F.col("is_json"), length_of("reason")).otherwise(0),
        "loaded": length_of(F.filter("reason", F.isnull)),
    }
    return (
        _with_rejection_reasons(files)
        .withColumns(counts)
        .select(*files.drop("file_text").columns, *counts)
    )


def split_documents(
    files: DataFrame, kind: str = _PLACEHOLDER_TYPE, keep_digits: bool = False
) -> DataFrame:
    """Explode files into one row per document, without a shuffle. An unparseable file produces one row.

    ``file_text`` is replaced with ``file_row`` (the 1-based position in the file, or 0 for an
    unparseable file), ``document`` (cast to the SQL type ``kind``) and, for rejected rows, ``reason``
    and ``rejected_text``. An empty top-level array produces no rows. With ``keep_digits``, an
    integer that is too long for any numeric type becomes a string instead of a double.
    """
    is_json = F.col("is_json")
    texts = (
        F.when(~is_json, F.array("refused_text"))
        .when(
            F.exists("reason", F.isnotnull),
            F.transform(_cast_documents("variant"), lambda value: F.to_json(value)),
        )
        .otherwise(F.array())
    )
    documents = F.when(is_json, _cast_documents(kind)).otherwise(F.array())

    passthrough_columns = [name for name in files.columns if name != "file_text"]
    zipped = F.arrays_zip("reason", texts.alias("text"), documents.alias("document"))
    validated = _with_rejection_reasons(files, keep_digits).select(
        *passthrough_columns, is_json, zipped.alias("parts")
    )
    return flatten(validated, "parts", "part", "place").select(
        *passthrough_columns,
        F.when(is_json, F.col("place")).otherwise(0).alias("file_row"),
        "part.document",
        "part.reason",
        F.when(F.isnotnull("part.reason"), F.col("part.text")).alias("rejected_text"),
    )


def parse_valid_documents(
    files: DataFrame, kind: str = _PLACEHOLDER_TYPE, keep_digits: bool = False
) -> DataFrame:
    """Return the rows of :func:`split_documents` whose three root fields are all valid."""
    return (
        split_documents(files, kind, keep_digits)
        .filter("reason IS NULL")
        .drop("reason", "rejected_text")
    )


def scan_documents(
    files: DataFrame, roots: Mapping[str, str] = ROOT_COLUMNS
) -> DataFrame:
    """Parse files directly into typed documents. Pass a narrower ``roots`` schema to skip casting unused fields."""
    schema = DataType.fromDDL(struct_of(roots))
    documents = parse_valid_documents(
        files, build_variant_leaf_schema(schema), keep_digits=True
    )
    columns = {
        field.name: cast_variant_leaves(f"document.{field.name}", field.dataType)
        for field in schema
    }
    return documents.withColumns(columns).drop("document")


def apply_document_schema(raw: DataFrame) -> DataFrame:
    """Cast the raw table's variant root columns to the declared document schema."""
    schema = DataType.fromDDL(struct_of(ROOT_COLUMNS))
    header_fields = [field for field in schema if field.name != "innings"]
    structured = raw.withColumns(
        {
            field.name: F.col(field.name).try_cast(
                build_variant_leaf_schema(field.dataType)
            )
            for field in header_fields
        }
    )
    columns = {
        field.name: cast_variant_leaves(field.name, field.dataType)
        for field in header_fields
    }
    return structured.withColumns(
        columns | {"innings": cast_variant("innings", schema["innings"].dataType)}
    )
