"""Validation reports for constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.numbers import sum_or_zero
from scorebook.operators.reshape import union_all
from scorebook.schemas.spec import TableSpec, bigints, strings
from scorebook.sources.literals import create_literal_df


def _aggregate_per_column(
    df: DataFrame, table_name: str, metrics: Mapping[str, str]
) -> DataFrame:
    """Aggregate all columns in a single pass and return one row of metrics per column."""
    structs = ", ".join(
        f"struct('{column}' AS column_name, {fields})"
        for column, fields in metrics.items()
    )
    report = df.selectExpr(f"array({structs}) AS report")
    return report.select(F.lit(table_name).alias("table_name"), F.inline("report"))


def null_report(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``checked_rows``, ``null_rows`` and whether it ``passed``."""
    metrics = {
        name: f"count(*) AS checked_rows, count(*) - count(`{name}`) AS null_rows"
        for name in columns
    }
    return _aggregate_per_column(df, table_name, metrics).withColumn(
        "passed", F.col("null_rows") == 0
    )


def width_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per column that has a ``declared_width``, with its ``violations`` and ``widest`` width.

    Width is the character count for strings and the digit count, excluding the sign, for numbers.
    """
    metrics = {}
    for name, limit in spec.widths.items():
        text_expr = (
            f"`{name}`"
            if spec.columns[name] == "string"
            else f"replace(CAST(`{name}` AS string), '-')"
        )
        metrics[name] = (
            f"{limit}L AS declared_width, count_if(length({text_expr}) > {limit}) AS violations, "
            f"CAST(max(length({text_expr})) AS bigint) AS widest"
        )
    return _aggregate_per_column(df, spec.name, metrics)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated values of ``key`` with their ``row_count``."""
    return df.groupBy(*key).agg(F.count("*").alias("row_count")).filter("row_count > 1")


def find_primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each null or duplicate ``key_value`` in a table's id column, with its ``row_count``."""
    counts = df.groupBy(F.col(spec.id_column).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    violations = counts.filter("row_count > 1 OR key_value IS NULL")
    return violations.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(spec.id_column).alias("column_name"),
        "*",
    )


def _bitmap_word_index(column: str) -> Column:
    """Return the index of an id's 64-bit bitmap word. Adjacent ids are stored together, so few words are shuffled."""
    return F.shiftright(column, 6).alias("word")


def _bitmap_bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, CAST(`{column}` & 63 AS int))")


def profile_ids(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the ``row_count``, number of ``distinct_ids`` and ``max_id`` for each ``table_name``."""
    spark = next(iter(tables.values())).sparkSession
    # A zero-count placeholder row per table keeps empty tables in the result.
    placeholders = create_literal_df(
        spark,
        {"table_name": "string", **bigints("id", "rows")},
        ((spec.name, None, 0) for spec in tables),
    )
    id_dfs = (
        df.select(F.lit(spec.name), spec.id_column, F.lit(1))
        for spec, df in tables.items()
    )
    by_word = reduce(DataFrame.union, id_dfs, placeholders).groupBy(
        "table_name", _bitmap_word_index("id")
    )
    return (
        by_word.agg(
            F.sum("rows").alias("rows"),
            F.bit_or(_bitmap_bit_mask("id")).alias("ids"),
            F.max("id").alias("id"),
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero(F.bit_count("ids")).alias("distinct_ids"),
            F.max("id").alias("max_id"),
        )
    )


def _count_key_violations(key_values: DataFrame) -> DataFrame:
    """Count violations per ``check_no``, where ``owner`` is the primary key check that each id refers to."""
    is_primary = F.col("check_no") == F.col("owner")
    # Foreign keys are also grouped by id, so that the rows referencing each missing id can be counted.
    bitmaps = key_values.groupBy(
        "check_no", "owner", _bitmap_word_index("id"), F.when(~is_primary, F.col("id"))
    ).agg(F.count("*").alias("rows"), F.bit_or(_bitmap_bit_mask("id")).alias("ids"))
    parent_bitmap = F.bit_or(F.when(is_primary, F.col("ids")).otherwise(0)).over(
        Window.partitionBy("owner", "word")
    )
    pk_violations = F.col("rows") - F.coalesce(F.bit_count("ids"), F.lit(0))
    fk_violations = F.when(F.col("ids").bitwiseAND(parent_bitmap) == 0, F.col("rows"))
    violations = bitmaps.select(
        "check_no",
        F.when(is_primary, pk_violations).otherwise(fk_violations).alias("violations"),
    )
    return violations.groupBy("check_no").agg(F.sum("violations").alias("violations"))


def key_report(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count the violations of every primary and foreign key declared among ``tables``.

    Primary key violations are nulls and duplicates after the first occurrence. Foreign key violations
    are rows whose non-null value is missing from the parent table. All keys are checked together, so every
    table is scanned once and only distinct values are shuffled.

    Returns:
        One row per key: check_name, table_name, column_name and violations.
    """
    pk_specs = [spec for spec in tables if spec.key]
    checks = [("primary_key", spec.name, spec.key) for spec in pk_specs]
    key_dfs = []
    for spec, df in tables.items():
        table_checks = (
            [(pk_specs.index(spec), pk_specs.index(spec), spec.key)] if spec.key else []
        )
        for column, parent in spec.parents.items():
            table_checks.append((len(checks), pk_specs.index(parent), column))
            checks.append(("foreign_key", spec.name, column))
        structs = ", ".join(
            f"({check} AS check_no, {pk_check} AS owner, `{name}` AS id)"
            for check, pk_check, name in table_checks
        )
        key_dfs.append(df.selectExpr(f"inline(array({structs}))"))

    totals = _count_key_violations(
        union_all(key_dfs).filter("id IS NOT NULL OR check_no = owner")
    )
    check_metadata = create_literal_df(
        totals.sparkSession,
        {"check_no": "int", **strings("check_name", "table_name", "column_name")},
        ((check_no, *check) for check_no, check in enumerate(checks)),
    )
    return check_metadata.join(totals, "check_no", "left").drop("check_no").fillna(0)
