"""Parquet tables with atomic writes.

Every write goes to a new directory and becomes visible through a single commit log record, which
lists the table's files in named *segments*. Files are immutable, so a job can read the table it is
overwriting, and a failed job leaves the previous version readable. Superseded files are retained
for readers that are still running; cleaning them up is the storage owner's responsibility.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.joins import join_null_safe
from scorebook.operators.reshape import conform_to_schema
from scorebook.schemas.spec import TableSpec
from scorebook.settings import default_setting
from scorebook.sources.files import TEMP_FILE_PREFIX, CommitLog, Location, draft_folder
from scorebook.sources.literals import create_literal_df
from scorebook.sources.scratch import new_scratch_path

Segments = dict[str, list[str]]

# The segment that an overwrite writes to, and the column that routes a row to a quarantine table.
DEFAULT_SEGMENT = "whole"
REJECTED_SEGMENT = "rejected"

_SEGMENT_FOLDER = "segment"

# Maximum concurrent file writers per task. A task sorts its rows by partition only if it needs more.
MAX_OPEN_FILES = 32

_WRITE_OPTIONS = {
    # Shredding would store a field's integers as decimals if any document has a fractional value there.
    "spark.sql.variant.inferShreddingSchema": "false",
    # The commit log marks a write as complete, so no _SUCCESS file is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class MissingValuesError(ValueError):
    """Raised when required columns contain nulls. The table is left unchanged."""


class Table:
    """A stored table. Writes resolve columns by name, cast them and fill missing ones with null."""

    def __init__(
        self,
        location: Location,
        spec: TableSpec,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        self.spec = spec
        self.location = location
        self._notes = dict(notes or {})
        self._journal = CommitLog(location / "_journal")

    def noting(self, **notes: Any) -> Table:
        """Return a handle to the same table that saves this metadata with each commit."""
        return type(self)(self.location, self.spec, self._notes | notes)

    def notes(self) -> dict[str, Any]:
        """Return the metadata saved with the latest commit."""
        return self._journal.latest().get("notes", {})

    def version(self) -> int:
        """Return the number of commits to the table."""
        return self._journal.length()

    def segments(self) -> Segments:
        """Return the current files and directories of each segment, relative to the table directory."""
        return self._journal.latest().get("segments", {})

    def columns(self) -> dict[str, str]:
        """Return the declared columns plus any added through schema evolution."""
        return {**self.spec.columns, **self._journal.latest().get("added", {})}

    def add_column(self, name: str, kind: str) -> None:
        """Permanently add a column to the schema. It is null in existing rows, so no file is rewritten."""
        commit = self._journal.latest()
        if self.columns().get(name, kind) != kind:
            raise ValueError(f"{self.spec} already has a column {name} of another type")
        self._journal.add(commit | {"added": commit.get("added", {}) | {name: kind}})

    def read(self, segments: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all segments or the named ones. Later writes do not affect the result."""
        current_segments = self.segments()
        names = current_segments if segments is None else segments
        return self._scan(
            [path for name in names for path in current_segments.get(name, ())]
        )

    def read_except(self, segment: str) -> DataFrame:
        """Read all segments but one, so that a retried batch does not see its own earlier output."""
        return self.read(name for name in self.segments() if name != segment)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on its columns. Files with no match have only those columns read."""
        return join_null_safe(
            self._scan(sorted(self._files_holding(keys_df))),
            keys_df,
            keys_df.columns,
            "left_semi",
        )

    def replace(self, df: DataFrame, quarantine: Table | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        With a ``quarantine``, rows whose ``rejected`` column is true overwrite that table instead, in
        the same pass over the input.
        """
        return self._store(df, DEFAULT_SEGMENT, quarantine, keep_others=False)

    def append(
        self, df: DataFrame, segment: str | None = None, quarantine: Table | None = None
    ) -> int:
        """Append ``df`` without rewriting existing files and return the number of rows written.

        Appending to a named ``segment`` again replaces the earlier attempt's rows, which makes
        batch retries idempotent. ``quarantine`` works as in :meth:`replace`.
        """
        return self._store(df, segment or uuid4().hex, quarantine, keep_others=True)

    def replace_partitions(
        self, df: DataFrame, segment: Column | str, emptied: Iterable[str] = ()
    ) -> int:
        """Overwrite the segments that ``segment`` assigns rows to. Others are kept unless listed in ``emptied``."""
        segment_col = F.col(segment) if isinstance(segment, str) else segment
        segmented_df = conform_to_schema(df, self.columns()).withColumn(
            _SEGMENT_FOLDER, segment_col
        )
        with draft_folder(self.location) as staging_dir:
            row_count = self._write(segmented_df, staging_dir, split_by=_SEGMENT_FOLDER)
            new_segments = {
                unquote(name.partition("=")[2]): [f"{staging_dir.name}/{name}"]
                for name in staging_dir.children()
            }
        self._publish(self.segments() | dict.fromkeys(emptied, []) | new_segments)
        return row_count

    def merge(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Atomically delete the rows that match ``keys_df`` on its columns and insert ``df``.

        Only files with a matching row are rewritten. ``keys_df`` is read twice, so it should be cheap.
        """
        affected_files = self._files_holding(keys_df)
        df = conform_to_schema(df, self.columns())
        if affected_files:
            unmatched_df = join_null_safe(
                self._scan(sorted(affected_files)),
                keys_df,
                keys_df.columns,
                "left_anti",
            )
            df = df.unionByName(unmatched_df)
        with draft_folder(self.location) as staging_dir:
            row_count = self._write(df, staging_dir)
        self._publish(
            self._without(self.segments(), affected_files)
            | {staging_dir.name: [staging_dir.name] if row_count else []}
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``, using a :meth:`merge` with no inserts."""
        self.merge(self.read([]), keys_df)

    def fold(
        self,
        segments: Sequence[str],
        target_segment: str,
        sort_columns: Sequence[str] = (),
    ) -> None:
        """Compact several segments into one, optionally sorted by ``sort_columns`` to enable data skipping."""
        df = self.read(segments)
        with draft_folder(self.location) as staging_dir:
            self._write(
                (
                    df.repartitionByRange(*sort_columns).sortWithinPartitions(
                        *sort_columns
                    )
                    if sort_columns
                    else df
                ),
                staging_dir,
            )
        self._publish(
            self.segments()
            | dict.fromkeys(segments, [])
            | {target_segment: [staging_dir.name]}
        )

    def drop_segment(self, segment: str) -> None:
        """Remove a segment from the table, if it exists."""
        if segment in self.segments():
            self._publish(self.segments() | {segment: []})

    def clear(self) -> None:
        """Truncate the table."""
        if self.segments():
            self._publish({})

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self.location.spark
        spec = self.spec.with_columns(self.columns())
        if not paths:
            return create_literal_df(spark, spec.columns)
        return spark.read.schema(spec.schema).parquet(
            *((self.location / path).path for path in paths)
        )

    def _files_holding(self, keys_df: DataFrame) -> set[str]:
        if not self.segments():
            return set()
        stored_keys_df = (
            self.read().select(*keys_df.columns, "_metadata.file_path").distinct()
        )
        files_df = (
            join_null_safe(stored_keys_df, keys_df, keys_df.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        return {
            unquote(uri[uri.rindex(f"/{TEMP_FILE_PREFIX}") + 1 :])
            for (uri,) in files_df.collect()
        }

    def _without(self, segments: Segments, files: set[str]) -> Segments:
        """Remove ``files`` from the segments, expanding each affected directory into its remaining files."""
        affected_dirs = {file.rpartition("/")[0] for file in files}
        files_by_dir = {
            directory: [
                f"{directory}/{name}" for name in (self.location / directory).children()
            ]
            for directory in affected_dirs
        }
        return {
            name: [
                file
                for path in paths
                for file in files_by_dir.get(path, [path])
                if file not in files
            ]
            for name, paths in segments.items()
        }

    def _store(
        self, df: DataFrame, segment: str, quarantine: Table | None, keep_others: bool
    ) -> int:
        with draft_folder(self.location) as staging_dir:
            if quarantine is None:
                row_count = self._write(
                    conform_to_schema(df, self.columns()), staging_dir
                )
                path = staging_dir.name
            else:
                columns = {
                    **self.columns(),
                    **quarantine.columns(),
                    REJECTED_SEGMENT: "boolean",
                }
                row_count = self._write(
                    conform_to_schema(df, columns),
                    staging_dir,
                    split_by=REJECTED_SEGMENT,
                    own=f"NOT {REJECTED_SEGMENT}",
                )
                quarantine._adopt(
                    staging_dir / f"{REJECTED_SEGMENT}=true",
                    staging_dir.name,
                    segment,
                    keep_others,
                )
                path = f"{staging_dir.name}/{REJECTED_SEGMENT}=false"
        self._publish(
            (self.segments() if keep_others else {})
            | {segment: [path] if row_count else []}
        )
        return row_count

    def _adopt(
        self, source_dir: Location, name: str, segment: str, keep_others: bool
    ) -> None:
        """Move in the partition that another table staged for this one, if it exists, and commit the segment."""
        paths = []
        if source_dir.exists():
            source_dir.move_to(self.location / name)
            paths.append(name)
        self._publish((self.segments() if keep_others else {}) | {segment: paths})

    def _write(
        self,
        df: DataFrame,
        staging_dir: Location,
        split_by: str | None = None,
        own: str = "true",
    ) -> int:
        """Write ``df`` to staging, counting and null-checking the rows that match ``own`` in the same pass."""
        observation = Observation()
        null_count_exprs = (
            F.expr(f"count_if({own} AND `{name}` IS NULL) AS `{name}`")
            for name in self.spec.required
        )
        observed_df = df.observe(
            observation, F.expr(f"count_if({own}) AS _rows"), *null_count_exprs
        )
        with default_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(MAX_OPEN_FILES),
        ):
            observed_df.write.options(**_WRITE_OPTIONS).parquet(
                staging_dir.path, partitionBy=split_by
            )
        metrics = observation.get
        null_counts = {
            name: metrics[name] for name in self.spec.required if metrics[name]
        }
        if null_counts:
            raise MissingValuesError(
                f"{self.spec} has nulls in required columns: {null_counts}"
            )
        return metrics["_rows"]

    def _publish(self, segments: Segments) -> None:
        non_empty_segments = {name: paths for name, paths in segments.items() if paths}
        added_columns = self._journal.latest().get("added", {})
        self._journal.add(
            {
                "notes": self._notes,
                "added": added_columns,
                "segments": non_empty_segments,
            }
        )


class Warehouse:
    """A directory of tables, laid out as ``<root>/<layer>/<table>``.

    Without a ``root`` the warehouse is a new directory in the session's shared scratch space. With a
    ``build`` name, every table records which build wrote it, so that a restart can skip it.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, build: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "warehouse"))
        self.build = build

    def table(self, spec: TableSpec) -> Table:
        """Return the table that ``spec`` declares. It reads as empty until it is written."""
        return Table(
            self.root / spec.layer / spec.name,
            spec,
            {"build": self.build} if self.build else None,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(spec).read()

    def read_all(self, specs: Iterable[TableSpec]) -> dict[TableSpec, DataFrame]:
        """Read the current snapshots of several tables."""
        return {spec: self.read(spec) for spec in specs}

    def is_finished(self, spec: TableSpec) -> bool:
        """Return whether the current build has already written the table."""
        return (
            self.build is not None
            and self.table(spec).notes().get("build") == self.build
        )

    def store(self, spec: TableSpec, create_df: Callable[[], DataFrame]) -> DataFrame:
        """Overwrite a table with ``create_df()``, unless this build already wrote it, and read it back."""
        if not self.is_finished(spec):
            self.table(spec).replace(create_df())
        return self.read(spec)
