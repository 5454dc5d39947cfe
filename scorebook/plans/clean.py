"""The clean layer: flat match, player and delivery tables that share the same match numbers.

Ids must be gap-free across whole tables, but the flattened rows are never sorted. Only an *index*
with one narrow row per document is sorted; it holds the number of matches, players and deliveries that
precede each document. After joining these offsets, each document's rows are numbered within one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.concurrency import run_concurrently
from scorebook.functions.cricket import parse_document_date
from scorebook.operators.constraints import key_report
from scorebook.operators.numbering import (
    max_or_zero,
    number_duplicates,
    with_row_number,
    with_prefix_sums,
)
from scorebook.operators.sizing import estimate_num_partitions
from scorebook.plans.documents import (
    complete_delivery_rows,
    complete_player_rows,
    delivery_rows,
    listed_balls,
    listed_players,
    player_rows,
    with_match_attributes,
)
from scorebook.plans.matches import prepare_matches
from scorebook.schemas.audit import CLEAN_CHECKS
from scorebook.schemas.documents import VERSION_KEY
from scorebook.schemas.inputs import MATCH_HEADERS
from scorebook.schemas.layers import (
    CLEAN_DELIVERIES,
    CLEAN_MATCHES,
    CLEAN_PLAYERS,
    REJECTED_DELIVERIES,
    REJECTED_PLAYERS,
)
from scorebook.schemas.spec import TableSpec
from scorebook.sources.tables import REJECTED_SEGMENT, Warehouse

CLEAN_TABLES = (CLEAN_MATCHES, CLEAN_PLAYERS, CLEAN_DELIVERIES)

# Rows that match on these columns are duplicates. A file can be resent with new content but its old timestamp.
_DOCUMENT_KEY = (*VERSION_KEY, "stg_file_hashkey")


@dataclass(frozen=True)
class DetailTable:
    """A clean table that has many rows per match.

    Attributes:
        spec: The target table for valid rows.
        quarantine: The target table for rows that are missing a required value.
        flatten: Flattens documents into rows; valid rows get their position in the document as ``place``.
        count: Returns the number of valid rows in a document.
        size: Returns the number of array elements a document holds for this table, valid or not.
    """

    spec: TableSpec
    quarantine: TableSpec
    flatten: Callable[[DataFrame], DataFrame]
    count: Callable[[], Column]
    size: Callable[[], Column]

    @property
    def match_column(self) -> str:
        """The foreign key column that holds the match number."""
        (column,) = self.spec.parents
        return column


PLAYERS = DetailTable(
    CLEAN_PLAYERS, REJECTED_PLAYERS, player_rows, complete_player_rows, listed_players
)
DELIVERIES = DetailTable(
    CLEAN_DELIVERIES,
    REJECTED_DELIVERIES,
    delivery_rows,
    complete_delivery_rows,
    listed_balls,
)
DETAIL_TABLES = (PLAYERS, DELIVERIES)


def _select_sort_keys(documents_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents_df.select(
        *_DOCUMENT_KEY,
        parse_document_date().alias("match_date"),
        F.col("info.event.match_number").alias("season_match"),
        *extra_columns,
    )


def _chronological_order() -> list[Column | str]:
    """Return the match sort order. Lineage columns break ties, so numbering is independent of input order."""
    return [
        F.asc_nulls_last("match_date"),
        F.asc_nulls_last("season_match"),
        *_DOCUMENT_KEY,
    ]


def _index(documents_df: DataFrame, details: Sequence[DetailTable]) -> DataFrame:
    """Return one row per document version with ``copies``, ``size``, valid row counts per detail table and offsets."""
    counts = {
        "copies": F.lit(1),
        **{detail.spec.name: detail.count() for detail in details},
    }
    size = sum((detail.size() for detail in details), F.lit(1)).alias("size")
    counts_df = _select_sort_keys(
        documents_df, size, *(count.alias(name) for name, count in counts.items())
    )
    versions_df = counts_df.groupBy(*_DOCUMENT_KEY).agg(
        F.max("match_date").alias("match_date"),
        F.max("season_match").alias("season_match"),
        *(F.sum(name).alias(name) for name in ("size", *counts)),
    )
    weights = {f"{name}_before": F.col(name) for name in counts}
    return with_prefix_sums(versions_df, _chronological_order(), weights).drop(
        "match_date", "season_match"
    )


def number_documents(
    documents_df: DataFrame, details: Sequence[DetailTable] = (), after: int = 0
) -> DataFrame:
    """Add the match attributes, a chronological ``match_number`` and the id offsets for ``details``.

    Numbering starts at ``after + 1``. Every row counts as a match, so duplicates and older versions
    get their own numbers.
    """
    index_df = _index(documents_df, details)
    max_copies, total_size = index_df.selectExpr(
        "coalesce(max(copies), 0)", "coalesce(sum(size), 0)"
    ).first()
    num_partitions = estimate_num_partitions(documents_df.sparkSession, total_size)
    copies_df = number_duplicates(
        with_match_attributes(documents_df), _DOCUMENT_KEY, max_copies, num_partitions
    )
    # Force a sort-merge join: documents compress so well that their size on disk could trigger a broadcast.
    joined_df = copies_df.join(index_df.drop("size").hint("merge"), list(_DOCUMENT_KEY))
    return joined_df.withColumn(
        "match_number", F.col("copies_before") + F.col("copy") + after + 1
    )


def flatten_matches(numbered: DataFrame) -> DataFrame:
    """Return one flat row per numbered document, before playoff labelling and venue cleaning."""
    return numbered.select(*MATCH_HEADERS.columns)


def _build_detail_rows(
    numbered: DataFrame, detail: DetailTable, after: int = 0
) -> DataFrame:
    """Flatten numbered documents. Valid rows get ids from ``after + 1``; the rest are flagged as rejected."""
    count_column = detail.spec.name
    id_offset = F.expr(
        f"{after} + {count_column}_before + copy * ({count_column} DIV copies)"
    )
    detail_df = detail.flatten(numbered.withColumn("last_id", id_offset)).withColumn(
        REJECTED_SEGMENT, F.isnotnull("reason")
    )
    row_id = F.when(~F.col(REJECTED_SEGMENT), F.col("last_id") + F.col("place"))
    return detail_df.withColumns(
        {detail.spec.key: row_id, detail.match_column: F.col("match_number")}
    )


def store_detail(
    numbered: DataFrame, detail: DetailTable, warehouse: Warehouse
) -> None:
    """Overwrite a detail table and its quarantine table with the rows of numbered documents."""
    warehouse.table(detail.spec).replace(
        _build_detail_rows(numbered, detail), warehouse.table(detail.quarantine)
    )


def append_detail(
    numbered: DataFrame, detail: DetailTable, warehouse: Warehouse, segment: str
) -> None:
    """Append the rows of numbered documents to a detail table as ``segment``, with ids above all other segments."""
    table = warehouse.table(detail.spec)
    detail_df = _build_detail_rows(
        numbered, detail, after=max_or_zero(table.read_except(segment), detail.spec.key)
    )
    table.append(detail_df, segment, warehouse.table(detail.quarantine))


def write_clean_tables(
    documents_df: DataFrame, venue_rules: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the three clean tables, skipping any that the current build has already completed."""
    pending_details = [
        detail for detail in DETAIL_TABLES if not warehouse.is_finished(detail.spec)
    ]
    numbered = number_documents(documents_df, pending_details)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            CLEAN_MATCHES,
            lambda: prepare_matches(flatten_matches(numbered), venue_rules),
        ),
        *(
            partial(store_detail, numbered, detail, warehouse)
            for detail in pending_details
        ),
    )


def audit_clean_tables(warehouse: Warehouse) -> None:
    """Validate the clean layer's three primary keys and two foreign keys and store the report."""
    warehouse.store(CLEAN_CHECKS, lambda: key_report(warehouse.read_all(CLEAN_TABLES)))


def get_document_by_match_number(
    documents_df: DataFrame, match_number: int
) -> DataFrame:
    """Return the document that is assigned ``match_number``, or an empty DataFrame if it is out of range.

    The document key is found from the sort keys alone and then pushed down to the scan as a filter,
    so the innings of other documents are not read.
    """
    key_columns = [F.col(name).cast("string") for name in _DOCUMENT_KEY]
    numbered = with_row_number(
        _select_sort_keys(documents_df), _chronological_order(), "number"
    )
    key_row = (
        numbered.filter(F.col("number") == match_number).select(*key_columns).first()
    )
    predicate = F.lit(key_row is not None)
    for name, value in zip(_DOCUMENT_KEY, key_row or (), strict=False):
        predicate &= F.col(name) == value
    return (
        documents_df.filter(predicate)
        .limit(1)
        .withColumn("match_number", F.lit(match_number).cast("bigint"))
    )
