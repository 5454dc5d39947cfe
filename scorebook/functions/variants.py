"""Strict per-value casting of parsed JSON variants.

Spark's built-in casts are too lenient for manually entered data (``true`` becomes 1 and ``2.5`` becomes 2),
and its JSON reader can null out sibling fields when one value is malformed. Documents are therefore cast in
two steps: first to a *variant-leaf schema*, the declared schema with a variant at every leaf, and then with
a strict conversion per leaf. An invalid value becomes null without affecting other fields.

This is slow, and most documents do not need it. When every leaf already has its declared type, no
coercion can occur, so a fast path uses Spark's cast to produce the same result in one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from scorebook.functions.text import DIGITS_PATTERN, ISO_DATE_PATTERN
from scorebook.schemas.spec import struct_of

# Strings that upstream feeds use to represent null.
NULL_TOKENS = ("I\n", "null", "")

# Cast targets that accept any JSON object or array and inspect only its top-level members.
ANY_OBJECT_TYPE = "map<string, boolean>"
ANY_ARRAY_TYPE = "array<boolean>"

# Matches the type Spark infers for a JSON integer that exceeds 64 bits.
_LONG_INTEGER_PATTERN = r"\ADECIMAL\((19|[23][0-9]),0\)"

# Values with undeclared fields nested deeper than this fall back to per-leaf conversion.
_UNDECLARED_DEPTH = 6


def build_variant_leaf_schema(kind: DataType) -> str:
    """Build the DDL type string for ``kind`` with every leaf type replaced by variant."""
    match kind:
        case StructType():
            return struct_of(
                {
                    field.name: build_variant_leaf_schema(field.dataType)
                    for field in kind
                }
            )
        case ArrayType():
            return f"array<{build_variant_leaf_schema(kind.elementType)}>"
        case MapType():
            return f"map<string, {build_variant_leaf_schema(kind.valueType)}>"
    return "variant"


def cast_variant_leaves(column: str, kind: DataType) -> Column:
    """Cast a column from the variant-leaf schema of ``kind`` to ``kind``.

    String fields accept any string except a null token, or an integer, which is converted to its digits.
    Integer fields also accept a string of ASCII digits. Date fields require a yyyy-MM-dd string.
    """
    return F.expr(_build_cast_sql(column, kind, _leaf_conversion))


def cast_variant(column: str, kind: DataType) -> Column:
    """Cast a variant column to ``kind`` using the rules of :func:`cast_variant_leaves`."""
    matches_schema = F.schema_of_variant(F.col(column)).rlike(
        rf"\A{_build_schema_pattern(kind)}\z"
    )
    fast_path_sql = _build_cast_sql(
        f"try_cast({column} AS {kind.simpleString()})", kind, _build_null_token_sql
    )
    return F.when(matches_schema, F.expr(fast_path_sql)).otherwise(
        cast_variant_leaves(
            f"try_cast({column} AS {build_variant_leaf_schema(kind)})", kind
        )
    )


def _build_schema_pattern(kind: DataType) -> str:
    """Build a regex matching ``schema_of_variant`` output when each leaf of ``kind`` is absent, null or correctly typed."""
    match kind:
        case StructType():
            declared_pattern = "|".join(
                f"{field.name}: {_build_schema_pattern(field.dataType)}"
                for field in kind
            )
            nested_pattern = (
                "(?:<(?:[^<>`]|" * _UNDECLARED_DEPTH
                + "(?!)"
                + ")*+>)" * _UNDECLARED_DEPTH
            )
            undeclared_pattern = rf"(?!(?:{'|'.join(kind.names)}):)\w++: \w++(?:\(\d+,\d+\)|{nested_pattern})?+"
            return f"(?:VOID|OBJECT<(?:(?:{declared_pattern}|{undeclared_pattern})(?:, |(?=>)))*+>)"
        case ArrayType():
            return f"(?:VOID|ARRAY<{_build_schema_pattern(kind.elementType)}>)"
        case MapType():
            return rf"(?:VOID|OBJECT<(?:\w++: {_build_schema_pattern(kind.valueType)}(?:, |(?=>)))*+>)"
        case StringType() | LongType():
            return f"(?:VOID|{kind.simpleString().upper()})"
    return "VOID"


def _build_null_token_sql(value: str, kind: DataType) -> str:
    return (
        f"CASE WHEN {value} NOT IN {NULL_TOKENS!r} THEN {value} END"
        if kind == StringType()
        else value
    )


def _build_cast_sql(
    value: str,
    kind: DataType,
    build_leaf_sql: Callable[[str, DataType], str],
    depth: int = 0,
) -> str:
    """Build the cast as a SQL string, since a full document has too many leaves for individual Column API calls."""
    lambda_var = f"item_{depth}"
    match kind:
        case StructType():
            fields = (
                f"'{f.name}', {_build_cast_sql(f'{value}.`{f.name}`', f.dataType, build_leaf_sql, depth)}"
                for f in kind
            )
            return f"CASE WHEN {value} IS NOT NULL THEN named_struct({', '.join(fields)}) END"
        case ArrayType():
            return f"transform({value}, {lambda_var} -> {_build_cast_sql(lambda_var, kind.elementType, build_leaf_sql, depth + 1)})"
        case MapType():
            return f"transform_values({value}, (key, {lambda_var}) -> {_build_cast_sql(lambda_var, kind.valueType, build_leaf_sql, depth + 1)})"
    return build_leaf_sql(value, kind)


def _leaf_conversion(value: str, kind: DataType) -> str:
    source_type = f"schema_of_variant({value})"
    text = f"CAST({value} AS string)"
    match kind:
        case StringType():
            return f"""CASE
                WHEN {source_type} = 'STRING' THEN CASE WHEN {text} NOT IN {NULL_TOKENS!r} THEN {text} END
                WHEN {source_type} = 'BIGINT' OR {source_type} RLIKE r'{_LONG_INTEGER_PATTERN}' THEN {text} END"""
        case LongType():
            return f"""CASE
                WHEN {source_type} = 'BIGINT' OR ({source_type} = 'STRING' AND {text} RLIKE r'{DIGITS_PATTERN}')
                THEN try_cast({value} AS bigint) END"""
        case DateType():
            return f"CASE WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({value} AS date) END"
    raise TypeError(f"no JSON conversion to {kind.simpleString()}")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(value.try_cast(ANY_OBJECT_TYPE).isNotNull(), "object")
        .when(value.try_cast(ANY_ARRAY_TYPE).isNotNull(), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type == "VOID", "null")
        .otherwise("number")
    )
