"""Readers for a data directory containing one Parquet file or directory per input table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import inputs
from scorebook.schemas.documents import BALL_FIELDS, innings_type
from scorebook.schemas.spec import TableSpec


class Inputs:
    """Reads the input tables under ``data_dir`` with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def _read(self, spec: TableSpec, **type_overrides: str) -> DataFrame:
        schema = spec.with_columns({**spec.columns, **type_overrides}).schema
        return self._spark.read.schema(schema).parquet(
            f"{self._data_dir}/{spec.name}.parquet"
        )

    def files(self) -> DataFrame:
        """Read the landed files, one row per file.

        JSON compresses so well that a few Parquet splits can take hours to parse, so the table is
        repartitioned across all cores when its splits would occupy at most half of them.
        """
        files = self._read(inputs.MATCH_FILES)
        parallelism = self._spark.sparkContext.defaultParallelism
        return (
            files.repartition(parallelism, "file_name")
            if 2 * files.rdd.getNumPartitions() <= parallelism
            else files
        )

    def resends(self) -> DataFrame:
        """Read the re-uploaded files. Each supersedes the landed file with the same name."""
        return self._read(inputs.MATCH_RESENDS)

    def documents(self, ball_fields: Iterable[str] = BALL_FIELDS) -> DataFrame:
        """Read the loaded versions of the match documents.

        Spark does not prune fields nested three arrays deep, so jobs pass the ball fields they need.
        """
        return self._read(inputs.MATCH_RAW, innings=innings_type(ball_fields))

    def headers(self) -> DataFrame:
        """Read the match headers, one row per match, before playoff labelling and venue cleaning."""
        return self._read(inputs.MATCH_HEADERS)

    def players(self) -> DataFrame:
        """Read the rosters, one row per match, team and player."""
        return self._read(inputs.MATCH_PLAYERS)

    def deliveries(self) -> DataFrame:
        """Read the deliveries, one row per ball, extra type and wicket."""
        return self._read(inputs.MATCH_DELIVERIES)

    def venue_rules(self) -> DataFrame:
        """Read the manually maintained correction rules for venue and city names."""
        return self._read(inputs.VENUE_RULES)

    def venue_sheets(self) -> DataFrame:
        """Read the manually entered venue details."""
        return self._read(inputs.VENUE_SHEETS)
