"""Path utilities for Spark's configured file systems, and a version log of small JSON records."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConcurrentWriteError


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._filesystem.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._filesystem.exists(self._child(name))

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._child(""))

    def subfolders(self, name: str) -> list[str]:
        entries = self._filesystem.listStatus(self._child(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def file_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each data file in a directory."""
        entries = self._filesystem.listStatus(self._child(name))
        return [
            entry.getLen()
            for entry in entries
            if not entry.getPath().getName().startswith(("_", "."))
        ]

    def read_text(self, name: str) -> str:
        stream = self._filesystem.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists."""
        if self.exists(name):
            return False
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        is_created = self._filesystem.rename(temp_path, self._child(name))
        if not is_created and not self.exists(name):
            raise OSError(f"cannot create {self.uri}/{name}")
        return is_created


class VersionLog:
    """A commit log (``_versions/1.json``, ``2.json``, ...) whose latest record defines a directory's published data."""

    def __init__(self, location: Location):
        self._location = location

    def _has(self, version: int) -> bool:
        return self._location.exists(f"_versions/{version}.json")

    def latest(self) -> int:
        """Return the latest version, or 0 if none. Uses binary search because streams add a version per batch."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def read(self, version: int) -> dict:
        return json.loads(self._location.read_text(f"_versions/{version}.json"))

    def scan(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the fields in ``schema`` from all records. The log must be non-empty; corrupt records fail the read."""
        reader = spark.read.schema(schema).options(
            pathGlobFilter="*.json", mode="FAILFAST"
        )
        return reader.json(f"{self._location.uri}/_versions")

    def write(self, version: int, record: dict) -> None:
        if not self._location.create_text(
            f"_versions/{version}.json", json.dumps(record)
        ):
            raise ConcurrentWriteError(
                f"version {version} of {self._location.uri} was written by another job"
            )
