"""Hadoop FileSystem helpers for file operations other than DataFrame reads and writes."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system available to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._resolve().getFileSystem(hadoop_conf)

    def _resolve(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._resolve(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        if not self._files.delete(self._resolve(), True) and self.exists():
            raise OSError(f"{self.path} could not be removed")

    def names(self, name: str = "") -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._resolve(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sorted order, or None if nothing matches."""
        entries = self._files.globStatus(self._resolve(pattern))
        return entries[-1].getPath().getName() if entries else None

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file in place. This is not atomic, so readers may see partial content."""
        stream = self._files.create(self._resolve(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        temp_path = self._resolve(temp_name)
        if self.exists(name) or not self._files.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
