"""Table specifications and helpers for declaring schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


def bigints(*names: str) -> dict[str, str]:
    """Declare ``bigint`` columns."""
    return dict.fromkeys(names, "bigint")


def strings(*names: str) -> dict[str, str]:
    """Declare ``string`` columns."""
    return dict.fromkeys(names, "string")


def struct_of(fields: Mapping[str, str]) -> str:
    """Return the SQL type of a struct with the given fields."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Name, schema and constraints of a table.

    Attributes:
        layer: The warehouse directory that contains the table.
        name: The table name, unique across layers.
        columns: Column names and SQL types, in storage order.
        key: The primary key column. Violations are reported.
        required: Non-nullable columns. A violation fails the write.
        parents: Foreign key columns and the tables they reference. Violations are reported.
        widths: Maximum number of digits or characters per column. Violations are reported.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        """The name of the first column, which holds the row ID. The ID is not necessarily unique."""
        return next(iter(self.columns))

    def with_columns(self, columns: Mapping[str, str]) -> TableSpec:
        """Return a copy of this spec with different columns. Columns missing from the data files read as null."""
        return replace(self, columns=columns)

    def __repr__(self) -> str:
        return f"{self.layer}.{self.name}"
