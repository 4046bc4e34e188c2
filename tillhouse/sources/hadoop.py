"""File operations not covered by Spark's readers, on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop-compatible file system, used for small metadata files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, resolved against the default file system."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def made(self) -> HadoopFolder:
        """Create the directory if it does not exist, and return ``self``."""
        self._fs.mkdirs(self._path)
        return self

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_file_of(self, min_bytes: int) -> bool:
        """Return whether the directory contains a file of at least ``min_bytes`` bytes."""
        return any(
            status.getLen() >= min_bytes and status.isFile()
            for status in self._fs.listStatus(self._path)
        )

    def partition_folders(self, depth: int) -> list[str]:
        """List a table's partition directories as relative paths. An unpartitioned table has one, the empty path."""
        if not depth:
            return [""]
        statuses = self._fs.globStatus(self._child("/".join(["*=*"] * depth)))
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Raise ``FileExistsError`` if it exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str) -> object:
        return self._path_class(self._path, name)
