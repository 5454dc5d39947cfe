"""Build small DataFrames from literal values on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.constants import collection_literal
from scorebook.schemas.spec import struct_of


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame that needs no Python worker and whose size is known to the optimizer."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    if not records:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
        return single_row_df.filter("false").selectExpr(*null_exprs)
    return single_row_df.select(
        F.inline(collection_literal(records, f"array<{struct_of(columns)}>"))
    )
