"""Small-file operations on the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a shared mount. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(path)
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root_path).toString()
        self._temporaries = {}

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the basenames of all paths matching a glob pattern, in name order."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises :class:`FileExistsError` if it already exists."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.pending"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        self._temporaries[temp_path.toString()] = temp_path
        return temp_path.toString()

    def discard(self, temp_folder: str) -> None:
        """Delete a folder early. It must come from this instance's :meth:`make_temporary`."""
        temp_path = self._temporaries.pop(temp_folder)
        self._fs.delete(temp_path, True)
        self._fs.cancelDeleteOnExit(temp_path)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        temp_folder = self.make_temporary(prefix)
        try:
            yield temp_folder
        finally:
            self.discard(temp_folder)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
