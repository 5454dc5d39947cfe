"""Repairs to the stored match table, applied one update at a time, with an audit log of every changed value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.reshape import stack
from scorebook.plans.matches import REPAIRS, resolve_rule_conflicts
from scorebook.schemas.layers import UNLABELLED_MATCHES
from scorebook.schemas.spec import TableSpec, bigints, strings
from scorebook.sources.tables import Warehouse

CHANGE_LOG = TableSpec(
    "audit",
    "match_changes",
    {
        **bigints("match_number", "step_no"),
        **strings("column_name", "old_value", "new_value"),
    },
)


def apply_repair(step_no: int, venue_rules: DataFrame, warehouse: Warehouse) -> None:
    """Apply step ``step_no`` (1-based) of ``REPAIRS`` to the stored match table.

    The change log is written first, keyed by the table version, so an update that fails between the two
    writes can be retried without duplicating log entries. An update that changes nothing rewrites no files.
    """
    repair = REPAIRS[step_no - 1]
    table = warehouse.table(UNLABELLED_MATCHES)
    updated_df = repair.apply(
        table.read().withColumn("old", F.struct(*repair.columns)),
        resolve_rule_conflicts(venue_rules),
    )
    change_records = (
        {
            "column_name": F.lit(name),
            "old_value": F.col("old")[name],
            "new_value": F.col(name),
        }
        for name in repair.columns
    )
    comparison_df = updated_df.select(
        "match_number", F.lit(step_no).alias("step_no"), stack(*change_records)
    )
    changes_df = comparison_df.filter("NOT old_value <=> new_value")
    if warehouse.table(CHANGE_LOG).append(changes_df, f"version-{table.version()}"):
        table.replace(updated_df)


def read_change_history(warehouse: Warehouse) -> DataFrame:
    """Return the change log with the current value of each changed field as ``final_value``."""
    repaired_columns = list(
        dict.fromkeys(name for repair in REPAIRS for name in repair.columns)
    )
    current_values_df = warehouse.read(UNLABELLED_MATCHES).unpivot(
        "match_number", repaired_columns, "column_name", "final_value"
    )
    log_df = warehouse.read(CHANGE_LOG)
    return log_df.join(
        current_values_df, ["match_number", "column_name"], "left"
    ).select(*log_df.columns, "final_value")
