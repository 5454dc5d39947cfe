"""Job discovery and SQL view registration for warehouse tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scorebook.adhoc import dates, deliveries, documents, files, matches, tables
from scorebook.analytics import jobs as analytics
from scorebook.models import jobs as models
from scorebook.plans import jobs as plans
from scorebook.quality import jobs as quality
from scorebook.schemas import audit, layers, star
from scorebook.schemas.spec import TableSpec
from scorebook.sources.tables import Warehouse

JOB_MODULES = (
    plans,
    quality,
    analytics,
    models,
    files,
    documents,
    matches,
    deliveries,
    dates,
    tables,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Each takes a session, a data directory and any options, and returns a DataFrame."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each existing warehouse table as a temporary view of the same name, and return the view names."""
    module_members = vars(layers) | vars(star) | vars(audit)
    declared_specs = {
        spec for spec in module_members.values() if isinstance(spec, TableSpec)
    }
    existing_specs = [
        spec for spec in declared_specs if warehouse.table(spec).version()
    ]
    for spec in existing_specs:
        warehouse.read(spec).createOrReplaceTempView(spec.name)
    return sorted(spec.name for spec in existing_specs)
