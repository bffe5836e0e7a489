"""Folder operations on any Hadoop-compatible file system.

Existing data is never overwritten, and only ``temporary`` folders are deleted, when their context exits. New content
is written to a hidden staging path and then renamed into place, so readers never see partial writes. Like Spark's
streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not self.path:
            raise ValueError("a folder is required, but the path is empty")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the non-hidden entries in this folder."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        if not len(statuses):
            return []
        # Fetch the listing as a single string to avoid three Py4J calls per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        names = f",{listing}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[
            1:
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        target._parent.create()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def staged(self) -> Iterator[Folder]:
        """Yield a hidden staging path and rename it to this path if the block succeeds."""
        staging = self._parent / f"_staging-{uuid.uuid4().hex}"
        yield staging
        staging.move_to(self)

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Yield a hidden temporary subfolder and delete it on exit."""
        folder = self / f"_scratch-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            folder._file_system.delete(folder._hadoop_path, True)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))

    def write_json(self, name: str, content: Any) -> None:
        self.write_text(name, json.dumps(content, indent=2))

    def write_text(self, name: str, text: str) -> None:
        with (self / name).staged() as staging:
            stream = self._file_system.create(staging._hadoop_path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @property
    def _parent(self) -> Folder:
        return Folder(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
