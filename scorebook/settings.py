"""Temporary Spark config defaults for steps that run on externally created sessions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session already defines it.

    The setting is reference-counted and unset when the last thread using it exits the context.
    """
    with _settings_lock:
        is_managed = (spark, name) in _setting_ref_counts or spark.conf.get(
            name, None
        ) is None
        if is_managed:
            spark.conf.set(name, value)
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)
