"""Helpers for creating and comparing small test tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(spec, records):
    """Build an Arrow table from dicts using the spec's schema; missing values become null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(spec.schema))
    )


def make_df(spark, spec, records):
    return spark.createDataFrame(make_arrow_table(spec, records), spec.schema)


def df_from_tuples(spark, schema, rows):
    """Build a DataFrame from tuples, avoiding the Python workers that ``createDataFrame`` starts for a list."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_tables(data_dir, tables):
    for spec, records in tables.items():
        pq.write_table(
            make_arrow_table(spec, records), data_dir / f"{spec.name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return repr(value) if isinstance(value, list | dict) else value


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or list of tuples to a multiset of rows."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def assert_equals_sql(df, connection, query):
    actual = df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual) == to_multiset(expected)


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
