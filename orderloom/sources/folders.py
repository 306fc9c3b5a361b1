"""File operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop file system wrapper rooted at a folder. All names are relative to that folder."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._new_path(self / name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def until_exit(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = self._make_unique(prefix)
        self._fs.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        path = self._make_unique(prefix)
        try:
            yield path.toString()
        finally:
            self._fs.delete(path, True)

    def _make_unique(self, prefix: str):
        path = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        return path

    def move(self, source: str, target: str) -> None:
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(self / target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {self / source} to {self / target}")

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
