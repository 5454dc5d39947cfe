"""SparkSession factory for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables are highly compressed, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build runs many small, similar stages. These two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_spark_session(
    cores: int | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on ``cores`` local cores, or on the master set by ``spark-submit`` if omitted."""
    conf = dict(DEFAULT_SPARK_CONF)
    if cores is not None:
        conf["spark.master"] = f"local[{cores}]"
        conf["spark.sql.shuffle.partitions"] = str(cores)
        conf["spark.driver.memory"] = "8g"
    conf.update(conf_overrides or {})
    return SparkSession.builder.appName("scorebook").config(map=conf).getOrCreate()
