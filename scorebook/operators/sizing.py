"""Shuffle partition sizing based on row counts.

Spark coalesces shuffle partitions by their compressed size. Delivery data repeats the same few names and
numbers, so a partition that is small when compressed can take gigabytes in the task that sorts it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import SparkSession

# Sorting this many flat rows, or nested array elements, takes about 100 MB.
ROWS_PER_TASK = 400_000

# Fewer rows than this are not worth the overhead of a task, even if cores stay idle.
_MIN_ROWS_PER_TASK = 20_000


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that uses the available cores and bounds the number of rows per partition."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    # Spark does not treat a single partition as hash-partitioned by key and may reshuffle it for a join.
    return max(ceil(num_rows / ROWS_PER_TASK), parallelism, 2)
