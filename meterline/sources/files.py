"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def depth(self, path: str) -> int:
        """Return the number of path components, counted from the file system root."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).depth()

    def usage(self, folder: str) -> tuple[int, int]:
        """Return a folder's recursive file count and total size in bytes."""
        fs, hadoop_path = self._locate(folder)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, folder: str) -> Callable[[], None]:
        """Create a folder that is deleted on application exit. It must not already exist.

        Returns a cleanup callback that deletes it early.
        """
        fs, hadoop_path = self._locate(folder)
        if fs.exists(hadoop_path):
            raise FileExistsError(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return remove

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, path: str, content: dict[str, Any]) -> None:
        self.write_text(path, json.dumps(content, indent=2) + "\n")

    def read_json(self, path: str) -> dict[str, Any] | None:
        """Parse a JSON file. Return None if it is missing or invalid, e.g. after an interrupted write."""
        if not self.exists(path):
            return None
        try:
            return json.loads(self.read_text(path))
        except ValueError:
            return None
