"""Path utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 32


class SharedPath:
    """A file or folder path, for metadata and small marker files only. Spark handles data I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._files.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = copy.copy(self)
        child._text = f"{self._text.rstrip('/')}/{name}"
        return child

    @property
    def _path(self):
        return self._path_class(self._text)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those that Spark treats as hidden."""
        return sorted(name for name, _ in self._entries())

    def data_files(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files that Spark would read."""
        for name, status in self._entries():
            if status.isDirectory():
                yield from (
                    f"{name}/{subpath}" for subpath in (self / name).data_files()
                )
            else:
                yield name

    def _entries(self) -> Iterator[tuple]:
        for status in self._files.listStatus(self._path) if self.exists() else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        destination = target._path
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path, destination):
            raise OSError(f"Could not move {self} to {target}.")

    def move_data_into(self, target: SharedPath) -> list[str]:
        """Move data files into ``target`` concurrently, keeping and returning relative paths."""
        files = list(self.data_files())
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(lambda file: (self / file).move_to(target / file), files))
        return files


class TempFolder:
    """A temporary folder created at an unused path. This library deletes no other folders."""

    def __init__(self, parent: SharedPath, name: str | None = None) -> None:
        self.path = parent / (name or uuid.uuid4().hex)
        if self.path.exists():
            raise FileExistsError(f"{self.path} exists already.")
        self.path.make_folder()

    def remove(self) -> None:
        self.path._files.delete(self.path._path, True)
