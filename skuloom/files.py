"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which is independent of the default file system."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_if_free(self, source: str, target: str) -> bool:
        """Rename ``source`` unless ``target`` exists. Return whether the rename succeeded."""
        if self.exists(target):
            return False
        return self._system.rename(self._path(source), self._path(target))

    def claim(self, path: str, text: str) -> bool:
        """Atomically create a file if it does not exist. Return whether this call created it.

        Only one concurrent writer succeeds on HDFS and ADLS Gen2, where rename never overwrites,
        and on POSIX mounts, where a hard link gives the same guarantee. S3 supports neither.
        """
        temp_path = f"{path}.draft-{uuid4().hex}"
        self.write_text(temp_path, text)
        if self._system.getUri().getScheme() != "file":
            return self.move_if_free(temp_path, path)
        try:
            os.link(
                *(self.qualified(p).removeprefix("file:") for p in (temp_path, path))
            )
        except FileExistsError:
            return False
        finally:
            self._system.delete(self._path(temp_path), False)
        return True


class TemporaryDirectory(HadoopFileSystem):
    """A new, uniquely named directory under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self.location = f"{parent}/skuloom-scratch-{uuid4().hex}"
        self._own = self._path(self.location)
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._own)
        self._system.delete(self._own, True)
