"""Load landed files into the raw table.

A document's three root fields are stored as variants, which preserves fields not yet in any schema.
Invalid files and documents never fail a load: they are written to a quarantine table in the same pass.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ranking import first_per_group
from scorebook.operators.reshape import conform_to_schema, union_all
from scorebook.plans.parsing import split_documents
from scorebook.schemas.documents import ROOT_COLUMNS
from scorebook.schemas.layers import LOAD_HISTORY, RAW_MATCHES, REJECTED_DOCUMENTS
from scorebook.schemas.spec import struct_of
from scorebook.sources.landing import LandingSource, landing_from_table
from scorebook.sources.scratch import interim_table
from scorebook.sources.tables import REJECTED_SEGMENT, Warehouse

FILE_KEY = ["stg_file_name", "stg_file_hashkey"]

_RUN_PREFIX = "run-"


class LoadResult(NamedTuple):
    """File and row counts for one incremental load."""

    files_landed: int
    files_taken: int = 0
    files_without_rows: int = 0
    rows_added: int = 0


def with_content_hash(files: DataFrame) -> DataFrame:
    """Add ``stg_file_hashkey``, the SHA-256 hash of the file's text."""
    return files.withColumn("stg_file_hashkey", F.sha2("file_text", 256))


def build_raw_rows(files: DataFrame) -> DataFrame:
    """Return each document's root fields and lineage columns, with a ``rejected`` flag on rows to quarantine."""
    documents = split_documents(
        with_content_hash(files),
        struct_of(dict.fromkeys(ROOT_COLUMNS, "variant")),
        keep_digits=True,
    )
    return _with_lineage(documents).selectExpr(
        "*", "document.*", f"reason IS NOT NULL AS {REJECTED_SEGMENT}"
    )


def _with_lineage(documents: DataFrame) -> DataFrame:
    return documents.withColumnsRenamed(
        {
            "file_name": "stg_file_name",
            "file_row": "stg_file_row_number",
            "modified_ts": "stg_modified_ts",
        }
    )


def find_rejected_documents(files: DataFrame) -> DataFrame:
    """Return the rows that loading ``files`` would quarantine, without building the valid documents."""
    return (
        _with_lineage(split_documents(with_content_hash(files)))
        .filter("reason IS NOT NULL")
        .drop("document")
    )


def load_files(files: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the raw and quarantine tables from ``files`` and return the number of documents loaded."""
    loaded_count = warehouse.table(RAW_MATCHES).replace(
        build_raw_rows(files), warehouse.table(REJECTED_DOCUMENTS)
    )
    warehouse.table(LOAD_HISTORY).clear()
    return loaded_count


def append_files(files: DataFrame, warehouse: Warehouse, batch_name: str) -> int:
    """Append the content of ``files`` to the raw and quarantine tables. Idempotent per ``batch_name``."""
    return warehouse.table(RAW_MATCHES).append(
        build_raw_rows(files), batch_name, warehouse.table(REJECTED_DOCUMENTS)
    )


def _read_load_history(warehouse: Warehouse) -> DataFrame:
    """Read the load history. Full and streaming loads record none, so their files are inferred from their rows."""
    tables = map(warehouse.table, (RAW_MATCHES, REJECTED_DOCUMENTS))
    untracked_dfs = (
        table.read(
            name for name in table.segments() if not name.startswith(_RUN_PREFIX)
        )
        for table in tables
    )
    return union_all(
        conform_to_schema(df, LOAD_HISTORY.columns)
        for df in (warehouse.read(LOAD_HISTORY), *untracked_dfs)
    )


def get_latest_file_states(warehouse: Warehouse) -> DataFrame:
    """Return the latest load history record for each file name."""
    latest_first = [F.desc("run_no"), F.desc("stg_modified_ts"), "stg_file_hashkey"]
    return first_per_group(
        _read_load_history(warehouse), ["stg_file_name"], latest_first
    )


def _find_new_or_modified_files(listing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the listed files that are new or whose modification time or size changed since last recorded."""
    latest_states = get_latest_file_states(warehouse).selectExpr(
        "stg_file_name", "stg_modified_ts", "size_bytes AS seen_bytes"
    )
    is_unchanged = "file_name = stg_file_name AND modified_ts = stg_modified_ts AND coalesce(size_bytes = seen_bytes, true)"
    return interim_table(listing.join(latest_states, F.expr(is_unchanged), "left_anti"))


def load_new_files(
    files: DataFrame | LandingSource, warehouse: Warehouse, trust_times: bool = False
) -> LoadResult:
    """Append the files that have not been loaded before, identified by name and content hash.

    With ``trust_times``, files with an unchanged modification time and size are not read, so the cost
    of a run depends mostly on its new files. Otherwise, the content of every file is hashed.

    The run number is derived from the load history, which is written last. A run that fails before
    then is retried under the same number, and the retry overwrites the rows of the failed attempt.
    """
    landing = files if isinstance(files, LandingSource) else landing_from_table(files)
    raw_table = warehouse.table(RAW_MATCHES)
    history_table = warehouse.table(LOAD_HISTORY)
    run_no = history_table.version() + 1
    files_landed = landing.listing.count()
    batch_name = f"{_RUN_PREFIX}{run_no}"
    candidates = (
        _find_new_or_modified_files(landing.listing, warehouse)
        if trust_times
        else landing.listing
    )
    if candidates.isEmpty():
        return LoadResult(files_landed)

    file_hashes = with_content_hash(landing.read(candidates)).select(
        "file_name", "stg_file_hashkey"
    )
    hashed_files = _with_lineage(candidates.join(file_hashes, "file_name"))
    if not trust_times:
        hashed_files = hashed_files.join(
            get_latest_file_states(warehouse), FILE_KEY, "left_anti"
        )
    loaded_keys = (
        _read_load_history(warehouse)
        .select(*FILE_KEY)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    hashed_files = interim_table(hashed_files.join(loaded_keys, FILE_KEY, "left"))
    candidate_count, new_file_count = hashed_files.selectExpr(
        "count(*)", "count_if(known IS NULL)"
    ).first()
    if not candidate_count:
        return LoadResult(files_landed)

    new_files = hashed_files.filter("known IS NULL")
    new_listing = new_files.selectExpr(
        "stg_file_name AS file_name", "size_bytes", "stg_modified_ts AS modified_ts"
    )
    rows_added = append_files(landing.read(new_listing), warehouse, batch_name)

    # Also record already-loaded content that has a new timestamp, with a null document count, so it is not re-read.
    document_counts = raw_table.read([batch_name]).groupBy("stg_file_name").count()
    history_columns = {
        "documents": F.expr("if(known, NULL, coalesce(count, 0))"),
        "run_no": F.lit(run_no),
    }
    history_table.append(
        hashed_files.join(document_counts, "stg_file_name", "left").withColumns(
            history_columns
        ),
        batch_name,
    )
    return LoadResult(
        files_landed,
        new_file_count,
        history_table.read([batch_name]).filter("documents = 0").count(),
        rows_added,
    )
