"""File utilities for any storage Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Output of a completed or interrupted Spark write: data files, partitions, markers and checksums.
_OUTPUT_FILE_GLOB = "{part-*,*=*,_*,.spark-staging-*,.*.crc}"

# Exceptions raised on read when a file or its checksum was only partially written.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(entry.getPath().getName() for entry in self._matches("*"))

    def find(self, pattern: str) -> list[str]:
        """Recursively list the relative paths whose basename matches a glob pattern."""
        matches, prefix = [], ""
        while self._matches(f"{prefix}*"):
            paths = (
                entry.getPath().toString() for entry in self._matches(prefix + pattern)
            )
            matches += [
                "/".join(path.split("/")[-1 - prefix.count("/") :]) for path in paths
            ]
            prefix += "*/"
        return sorted(matches)

    def require_replaceable(self) -> None:
        """Raise `FileExistsError` if the path holds anything other than previous Spark output.

        Spark's overwrite mode deletes whatever is at the path, so this guards against typos.
        """
        has_other_files = len(self._matches("*")) > len(
            self._matches(_OUTPUT_FILE_GLOB)
        )
        if has_other_files or self._system.isFile(self._path):
            raise FileExistsError(
                f"{self._path} is not an earlier output, so it is not replaced"
            )

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing contents."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._new_path(self._path, pattern)) or ()


class JsonStateFile:
    """A small JSON state object that tolerates concurrent reads and interrupted writes.

    Writes alternate between two files. Reads use the valid file with the highest version number.
    """

    def __init__(self, spark: SparkSession, path_prefix: str) -> None:
        self._files = [
            HadoopPath(spark, f"{path_prefix}_{slot}.json") for slot in range(2)
        ]

    def read(self) -> dict | None:
        """Return the latest state, or None if none has been written."""
        return self._latest()["content"]

    def write(self, content: dict) -> None:
        """Write a new version of the state."""
        version = self._latest()["number"] + 1
        self._files[version % 2].write_text(
            json.dumps({"number": version, "content": content})
        )

    def _latest(self) -> dict:
        snapshots = [
            {"number": -1, "content": None},
            *filter(None, map(_try_read_json, self._files)),
        ]
        return max(snapshots, key=lambda snapshot: snapshot["number"])


def _try_read_json(file: HadoopPath) -> dict | None:
    try:
        return json.loads(file.read_text())
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
            return None
        raise


class TemporaryFolder(HadoopPath):
    """A uniquely named directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/tallyhouse-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
