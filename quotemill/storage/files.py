"""Lightweight file utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk, accessed with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._locate(""))

    def names(self, subfolder: str = "", before: float | None = None) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist.

        Args:
            before: Exclude entries modified after this time, in epoch seconds.
        """
        path = self._locate(subfolder)
        if not self._fs.exists(path):
            return []
        entries = self._fs.listStatus(path)
        if before is not None:
            entries = [
                entry
                for entry in entries
                if entry.getModificationTime() <= 1_000 * before
            ]
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._fs.exists(self._locate(name))

    def size(self) -> int:
        """Return the total size in bytes of the folder, or of the file if the path is a file."""
        return self._fs.getContentSummary(self._locate("")).getLength()

    def read_text(self, name: str) -> str:
        """Return the content of a small text file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._locate(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            error_type = FileExistsError if self._fs.exists(target_path) else OSError
            raise error_type(f"{self.path}/{name} could not be published")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder."""
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"{self.path}/{name} could not be moved")

    def remove(self, name: str) -> None:
        """Remove a file or subfolder."""
        self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._to_path(f"{self.path}/{name}")
