"""File listing and small metadata file I/O on any Spark-supported file system (local, HDFS, S3)."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession

# At or above this file count, listing with a Spark job is faster than querying each file from the driver.
_MANY_FILES = 200


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves consistently on every node."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def data_files(self) -> dict[str, int]:
        """Return sizes by path for the files Spark would read: this file, or this directory's non-hidden files."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._data_statuses(self._hadoop_path)
        }

    def fingerprint(self) -> str:
        """Compute a digest that changes when a data file under this path is added, removed or rewritten."""
        statuses = (
            list(islice(self._data_statuses(self._hadoop_path), _MANY_FILES))
            if self.exists()
            else []
        )
        if len(statuses) < _MANY_FILES:
            return digest(
                sorted(
                    (s.getPath().toString(), s.getLen(), s.getModificationTime())
                    for s in statuses
                )
            )
        files_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        return digest(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )

    def read_json(self) -> Any:
        """Read a value written by ``write_json``."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, value: Any) -> None:
        """Create a JSON file atomically."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(value).encode())
        if self.exists() or not self._fs.rename(temp_path, self._hadoop_path):
            raise FileExistsError(
                f"Cannot create {self.path}; is another job writing the same output?"
            )

    def _data_statuses(self, hadoop_path) -> Iterator:
        for status in self._fs.listStatus(hadoop_path):
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self._data_statuses(status.getPath())
            else:
                yield status


class ScratchFolder(Location):
    """A uniquely named temporary directory, created on initialization and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/lanecost-{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory early to free space. Call only once nothing reads from it."""
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)


def digest(value: Any) -> str:
    """Return a short, deterministic hash of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()[:24]
