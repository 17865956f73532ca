"""Lightweight metadata operations for local, HDFS and object store paths."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def is_same(self, uri: str, path: str) -> bool:
        """Return whether ``path`` resolves to the fully qualified ``uri``, including its scheme."""
        return self._path(uri).equals(self._hadoop.makeQualified(self._path(path)))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._hadoop.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._hadoop.listStatus(path)
        )

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file, creating parent directories as needed."""
        stream = self._hadoop.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories. ``target`` must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove_file(self, path: str) -> None:
        """Delete a single file. Callers must only pass files written by the current run."""
        self._hadoop.delete(self._path(path), False)

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(directory))

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def release(self, temp_dir: str) -> None:
        """Immediately delete a ``temporary_folder`` from this run. Other paths are ignored."""
        if self._hadoop.cancelDeleteOnExit(self._path(temp_dir)):
            self._hadoop.delete(self._path(temp_dir), True)
