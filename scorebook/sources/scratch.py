"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.files import Location, passing_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if configured_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="scorebook-"))
        return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None) or get_checkpoint_dir(spark)
    ).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def interim_table(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in a temporary directory that is deleted on application exit.

    This is slightly more expensive than :func:`truncate_lineage`, but enables column pruning and gives
    Spark accurate size statistics, which determine whether it can use a broadcast join.
    """
    spark = df.sparkSession
    with passing_folder(Location(spark, _get_scratch_root(spark))) as temp_dir:
        df.write.parquet(
            temp_dir.path, partitionBy=partition_by, compression=compression
        )
    return spark.read.schema(df.schema).parquet(temp_dir.path)
