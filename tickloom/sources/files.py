"""List directories and store small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._handle).toUri().getPath()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._handle).isFile()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def read_json(self) -> Any:
        stream = self._system.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, document: Any) -> None:
        """Write a new JSON document atomically. Fails if the path already exists."""
        staging = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._system.create(staging._handle, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        staging.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fails if the target already exists."""
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise FileExistsError(
                f"Could not publish {target.path}: is another writer at work?"
            )

    @contextmanager
    def drafted(self) -> Iterator[Location]:
        """Yield a hidden staging location, and rename it to this path if the block succeeds.

        Any previous version is archived in the sibling `_superseded` directory.
        """
        parent = Location(self.spark, self._handle.getParent().toString())
        # Spark treats a name containing "=" as a partition directory, even if it is hidden.
        name = self._handle.getName().replace("=", "-")
        version = f"{name}-{datetime.now():%Y%m%dT%H%M%S}-{uuid4().hex}"
        staging = parent / f"_draft-{version}"
        yield staging
        if self.exists():
            self.move_to(parent / SUPERSEDED / version)
        staging.move_to(self)

    def size(self) -> int:
        """Return the size in bytes of this file, or of everything under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def new_folder(self, prefix: str, keep: bool) -> ManagedFolder:
        """Create a unique subdirectory, deleted on application exit unless `keep` is set."""
        directory = ManagedFolder(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")
        directory.make_folder()
        if not keep:
            self._system.deleteOnExit(directory._handle)
        return directory

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a unique subdirectory and delete it when the block exits."""
        directory = self.new_folder(prefix, keep=True)
        try:
            yield directory
        finally:
            directory.remove()


class ManagedFolder(Location):
    """A directory created by `new_folder` in this run. Only these locations can be deleted."""

    def remove(self) -> None:
        self._system.delete(self._handle, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
