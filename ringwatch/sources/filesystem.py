"""Small-file I/O through the session's Hadoop FileSystem API, supporting any URI that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. All path arguments are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path_class(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        return f"{self._root}/{path}"

    def full_uri(self, path: str) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its own directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def size(self, folder: str) -> int:
        return self._hadoop.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_if_absent(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if ``path`` already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(path) and self._hadoop.rename(temp_path, self._path(path)):
            return True
        if not self.exists(path):
            raise OSError(f"{self.uri(path)} could not be created.")
        return False

    def move(self, path: str, target: str) -> None:
        """Move ``path`` to ``target``, which must not already exist."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"{self.uri(path)} could not be moved to {self.uri(target)}.")

    def _path(self, path: str):
        return self._path_class(self.uri(path))
