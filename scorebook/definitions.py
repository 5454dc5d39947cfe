"""Reference SQL queries that define each job's expected output.

Each package stores them in its ``sql`` directory, with one file per job plus a few shared fragments. They
target DuckDB, read from views named after the input tables, and are not designed to scale. The tests compare
each job against its query, which also serves as a concise specification of the result.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load ``<name>.sql``, recursively replacing each ``${fragment}`` placeholder with the SQL of that name."""
    paths = [
        path
        for root in (_SQL_DIR, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"expected one SQL file named {name}, found {len(paths)}")
    template = Template(paths[0].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            fragment: load_sql_definition(fragment, *extra_roots)
            for fragment in template.get_identifiers()
        }
    )
