"""Folder operations on Spark's configured Hadoop file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# A ``maxFileAge`` large enough that a file stream never ignores old files.
UNLIMITED_FILE_AGE = "36500d"


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't share Spark's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def make(self, name: str = "") -> str:
        self._files.mkdirs(self._at(name))
        return self / name

    def make_temporary(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"pricevault-{uuid4().hex}"
        path = self.make(name)
        self._files.deleteOnExit(self._at(name))
        return path

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
