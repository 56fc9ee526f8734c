"""A minimal wrapper around the Hadoop FileSystem API, for any file system Spark supports."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def names(self) -> set[str]:
        """Return the names of the direct children, or an empty set if the folder is missing."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return set()
        # Join the paths in the JVM to fetch them in one Py4J call instead of two per entry.
        paths = self._java("fs.FileUtil").stat2Paths(file_system.listStatus(path))
        listing = self.spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        )
        return {
            entry.rpartition("/")[2]
            for entry in listing.mkString("\0").split("\0")
            if entry
        }

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._hadoop()
        return file_system.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        file_system, path = self._hadoop()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        file_system, path = self._hadoop()
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())

    def files(self) -> list[tuple[str, int]]:
        """Recursively list files as (URI, modification time in epoch milliseconds) pairs.

        As in Spark's readers, files and folders whose names start with `_` or `.` are skipped.
        """
        file_system, path = self._hadoop()
        files, pending_dirs = [], [path]
        while pending_dirs:
            for status in file_system.listStatus(pending_dirs.pop()):
                entry = status.getPath()
                if entry.getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending_dirs.append(entry)
                else:
                    files.append(
                        (entry.toUri().toString(), status.getModificationTime())
                    )
        return files

    def holds(self, other: Folder) -> bool:
        """Return whether `other` is this folder or one of its descendants."""
        return other._qualified().startswith(self._qualified())

    def may_match(self, other: Folder) -> bool:
        """Return whether this path, as a glob, can match `other` or its ancestor or descendant."""
        segments = other._qualified().split("/")[:-1]
        return any(
            all(
                self._java("fs.GlobPattern")(glob_segment).matches(segment)
                for glob_segment, segment in zip(pattern.split("/")[:-1], segments)
            )
            for pattern in self._java("fs.GlobExpander").expand(self._qualified())
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder to record that a step has completed."""
        (self / name).write_text("")

    def _qualified(self) -> str:
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString().rstrip("/") + "/"

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def _hadoop(self) -> tuple[Any, Any]:
        path = self._java("fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class WorkFolder:
    """A uniquely named folder under `parent`. Unlike a plain `Folder`, it supports deletion."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}.{uuid4().hex}"
        self.folder = parent / self.name

    @staticmethod
    def label_of(name: str) -> str:
        """Extract the label from a work folder name."""
        return name.rpartition(".")[0]

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only `subpath` within it if given."""
        file_system, path = (self.folder / subpath)._hadoop()
        file_system.delete(path, True)
