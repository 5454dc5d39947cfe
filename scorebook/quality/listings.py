"""Detect changes in a landing folder using only file names, sizes and modification times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.schemas.spec import TableSpec
from scorebook.sources.landing import LISTING_COLUMNS, landing_from_folder
from scorebook.sources.tables import Warehouse

LAST_LISTING = TableSpec(
    "audit", "landing_listing", LISTING_COLUMNS, required=tuple(LISTING_COLUMNS)
)


def detect_listing_changes(folder: str, warehouse: Warehouse) -> DataFrame:
    """List the folder, store the listing, and mark each file as new, removed, changed or unchanged."""
    table = warehouse.table(LAST_LISTING)
    previous_df = table.read().toDF("file_name", "previous_bytes", "previous_ts")
    table.replace(landing_from_folder(warehouse.spark, folder).listing)
    status = (
        F.when(F.isnull("previous_bytes"), "new")
        .when(F.isnull("size_bytes"), "removed")
        .when(
            F.expr("previous_bytes = size_bytes AND previous_ts = modified_ts"),
            "unchanged",
        )
        .otherwise("changed")
    )
    joined_df = previous_df.join(table.read(), "file_name", "full")
    return joined_df.select(
        "file_name", status.alias("file_status"), *joined_df.columns[1:]
    )
