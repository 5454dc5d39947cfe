"""Publish the star schema as CSV folders at stable paths."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorebook.concurrency import map_concurrently
from scorebook.operators.reshape import conform_to_schema
from scorebook.schemas.spec import TableSpec, bigints, strings
from scorebook.sources.csv_folders import read_csv, write_csv
from scorebook.sources.files import CommitLog, Location, draft_folder
from scorebook.sources.literals import create_literal_df
from scorebook.sources.scratch import new_scratch_path


class RowCountError(RuntimeError):
    """Raised when a table's row count differs from the expected count."""


class ExportManifest(NamedTuple):
    """An exported table's files, their read-back statistics and the publication that wrote them."""

    table_name: str
    header: str
    row_count: int
    null_cells: int
    text_chars: int
    files: list[str]
    fingerprint: str
    publication: str


_MANIFEST_COLUMNS = {
    **strings("table_name", "header"),
    **bigints("row_count", "null_cells", "text_chars"),
    "files": "array<string>",
    **strings("fingerprint", "publication"),
}


def _table_checksum(spec: TableSpec) -> Column:
    """Combine the row count and the sum of row hashes into a checksum sensitive to duplicates but not row order."""
    row_hash = F.xxhash64(*spec.columns, *(F.isnull(name) for name in spec.columns))
    return F.concat_ws(" ", F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).alias(
        "fingerprint"
    )


def _export_table(
    spec: TableSpec, df: DataFrame, staging_dir: Location
) -> ExportManifest:
    table_dir = staging_dir / spec.name
    observation = Observation()
    written_count = write_csv(
        df.observe(observation, _table_checksum(spec)), spec, table_dir.path
    )
    null_count_expr = " + ".join(f"count_if(`{name}` IS NULL)" for name in spec.columns)
    length_exprs = [
        f"coalesce(sum(length(`{name}`)), 0)"
        for name, dtype in spec.columns.items()
        if dtype == "string"
    ]
    stats = (
        read_csv(table_dir.spark, spec, table_dir.path)
        .selectExpr("count(*)", null_count_expr, " + ".join(length_exprs) or "0")
        .first()
    )
    if stats[0] != written_count:
        raise RowCountError(
            f"{spec} has {written_count} rows, but its CSV files hold {stats[0]}"
        )
    files = table_dir.children()
    return ExportManifest(
        spec.name,
        (table_dir / files[0]).first_line(),
        *stats,
        files,
        observation.get["fingerprint"],
        staging_dir.name,
    )


def _move_files(manifest: ExportManifest, source: Location, target: Location) -> None:
    table_dir = source / manifest.table_name
    for name in set(manifest.files).intersection(
        table_dir.children() if table_dir.exists() else ()
    ):
        (table_dir / name).move_to(target / manifest.table_name / name)


class Export:
    """A CSV export that serves each table's files to dashboards directly from ``<root>/<table name>/``.

    Changed tables are staged under ``_publications`` and validated by reading them back. Only when all pass are
    their files swapped with the published ones, which are archived there. A failed export therefore leaves the
    previous one intact, and files not written by a publication are never deleted or modified. Readers can see a
    mix of old and new files only during the swap; if it is interrupted, the next publication completes it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self._root = Location(spark, root or new_scratch_path(spark, "export"))
        self._publications = self._root / "_publications"
        self._journal = CommitLog(self._root / "_journal")

    def publish(
        self, tables: Mapping[TableSpec, DataFrame], build_id: str | None = None
    ) -> list[str]:
        """Replace the files of the tables whose rows have changed, and return the names of those tables."""
        self._complete()
        current_manifests = {
            manifest.table_name: manifest for manifest in self._receipts()
        }

        def export_if_changed(spec: TableSpec) -> ExportManifest | None:
            df = conform_to_schema(tables[spec], spec.columns)
            return (
                None
                if self._is_published(spec, df, current_manifests.get(spec.name))
                else _export_table(spec, df, staging_dir)
            )

        with draft_folder(self._publications) as staging_dir:
            new_manifests = {
                manifest.table_name: manifest
                for manifest in map_concurrently(
                    self._root.spark, export_if_changed, tables
                )
                if manifest
            }
        replaced_manifests = [
            current_manifests[name]
            for name in new_manifests
            if name in current_manifests
        ]
        pending_commit = {
            "build": build_id,
            "tables": list((current_manifests | new_manifests).values()),
        }
        self._journal.add(
            {
                "change": pending_commit,
                "outgoing": replaced_manifests,
                "incoming": list(new_manifests.values()),
            }
        )
        self._complete()
        return list(new_manifests)

    def _is_published(
        self, spec: TableSpec, df: DataFrame, manifest: ExportManifest | None
    ) -> bool:
        table_dir = self._root / spec.name
        if (
            manifest is None
            or not table_dir.exists()
            or not set(manifest.files) <= set(table_dir.children())
        ):
            return False
        return df.select(_table_checksum(spec)).first()[0] == manifest.fingerprint

    def _complete(self) -> None:
        """Apply the pending file moves in the journal, skipping any completed by an earlier attempt."""
        record = self._journal.latest()
        if "change" not in record:
            return
        for manifest in map(ExportManifest._make, record["outgoing"]):
            _move_files(manifest, self._root, self._publications / manifest.publication)
        for manifest in map(ExportManifest._make, record["incoming"]):
            _move_files(manifest, self._publications / manifest.publication, self._root)
        self._journal.add(record["change"])

    def _receipts(self) -> list[ExportManifest]:
        return [
            ExportManifest(*fields)
            for fields in self._journal.latest().get("tables", ())
        ]

    def build(self) -> str | None:
        """Return the id of the build that produced the current export."""
        return self._journal.latest().get("build")

    def folder(self) -> Location:
        """Return the export root, which contains one subfolder named after each table."""
        if not self._receipts():
            raise FileNotFoundError(f"{self._root.path} holds no complete export")
        return self._root

    def read(self, spec: TableSpec) -> DataFrame:
        """Read one table of the current export from its CSV files."""
        return read_csv(self._root.spark, spec, (self.folder() / spec.name).path)

    def receipts(self) -> DataFrame:
        """Return one row per table in the current export, with the fields of :class:`ExportManifest`."""
        return create_literal_df(self._root.spark, _MANIFEST_COLUMNS, self._receipts())
