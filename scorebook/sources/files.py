"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

TEMP_FILE_PREFIX = "write-"


class Location:
    """A file or directory on any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, in the format Spark uses to report input files."""
        return self._system.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden ones that Spark's readers skip."""
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str:
        """Read the first line of a UTF-8 file of any size."""
        java_io = self.spark._jvm.java.io
        stream = self._system.open(self._handle)
        try:
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.create(text.encode())

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def draft_folder(parent: Location) -> Iterator[Location]:
    """Yield a unique directory path for a single write, and delete the directory if the write fails."""
    staging_dir = (
        parent
        / f"{TEMP_FILE_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    )
    try:
        yield staging_dir
    except Exception:
        staging_dir._system.delete(staging_dir._handle, True)
        raise


@contextmanager
def passing_folder(parent: Location) -> Iterator[Location]:
    """Yield a unique temporary directory path for a single write, to be deleted on application exit."""
    temp_dir = parent / f"interim-{uuid4().hex}"
    try:
        yield temp_dir
    finally:
        temp_dir._system.deleteOnExit(temp_dir._handle)


class CommitLog:
    """A directory of sequentially numbered JSON records, where the latest describes the current state.

    Each record is published with an atomic rename, so readers never see a partial record. This makes
    it the commit point for output written by many tasks. Concurrent writers are not supported.
    """

    def __init__(self, log_dir: Location) -> None:
        self._folder = log_dir
        self._length = 0
        self._last_read = 0, "{}"

    def _record(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

    def length(self) -> int:
        """Return the number of records, using a galloping search to avoid listing a large log directory."""
        length, stride = self._length, 1
        while stride:
            if self._record(length + stride).exists():
                length += stride
                stride *= 2
            else:
                stride //= 2
        self._length = length
        return length

    def latest(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if the log is empty."""
        length = self.length()
        if length != self._last_read[0]:
            self._last_read = length, self._record(length).read_text()
        return json.loads(self._last_read[1])

    def add(self, record: dict[str, Any]) -> None:
        """Atomically append ``record`` to the log."""
        temp_file = self._folder / f"pending-{uuid4().hex}"
        temp_file.create_text(json.dumps(record, indent=1))
        temp_file.move_to(self._record(self.length() + 1))
