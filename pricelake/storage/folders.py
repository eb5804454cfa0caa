"""Lightweight metadata operations through the Hadoop FileSystem API, using Spark's configuration."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._system.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    def child(self, name: str) -> str:
        """Return the URI of ``name`` inside this folder."""
        return f"{self.uri}/{name}"

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop.Path(self.child(name)))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        matches = self._system.globStatus(self._hadoop.Path(self.child(pattern))) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop.Path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._hadoop.Path(self.child(f"{name}.{uuid.uuid4().hex}.draft"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._hadoop.Path(self.child(name))):
            raise OSError(f"Could not create {self.child(name)}")
