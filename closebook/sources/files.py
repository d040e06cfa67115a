"""Directory listing and small text file I/O on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.layout import SchemaSpec, create_literal_df, to_ddl


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last matching path in name order, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        count = len(matches)
        return matches[count - 1].getPath().toString() if count else None

    def _matches(self, pattern: str) -> Sequence:
        statuses = self._system.globStatus(self._path(pattern))
        return () if statuses is None else statuses

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target exists."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete only that directory on exit."""
        folder = f"{parent}/closebook-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: SchemaSpec, **options: object
) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns are null; empty ``paths`` gives an empty DataFrame."""
    return (
        spark.read.schema(to_ddl(schema)).parquet(*paths, **options)
        if paths
        else create_literal_df(spark, [], schema)
    )
