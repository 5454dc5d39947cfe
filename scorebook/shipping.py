"""Distribute this package to executors for jobs that use Python workers."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from scorebook.sources.files import Location
from scorebook.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and add it to the SparkContext so Python workers can import it without installing it."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        target = Location(spark, new_scratch_path(spark, _PACKAGE_DIR.name) + ".zip")
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _shipped_contexts.add(spark.sparkContext)
