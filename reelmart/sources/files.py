"""File utilities for any Hadoop-compatible file system that Spark can access."""

import tempfile
import uuid
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

from reelmart.session import runs_locally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_OWNED_SCRATCH_FOLDERS: set[str] = set()


class FileSystem:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the path as a fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def bytes_in(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was created by another writer")

    def create_scratch(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = f"{parent.rstrip('/')}/reelmart-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))
        return directory

    def remove_scratch(self, directory: str) -> None:
        """Delete a directory allocated by `scratch_folder` in this application; reject any other."""
        if directory not in _OWNED_SCRATCH_FOLDERS:
            raise ValueError(f"{directory} is not a scratch folder of this application")
        _OWNED_SCRATCH_FOLDERS.remove(directory)
        self._system.delete(self._path(directory), True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not runs_locally(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Allocate a path in the shared directory. Its contents are deleted on application exit."""
    directory = (
        f"{_scratch_root(spark.sparkContext, shared_folder(spark))}/{uuid.uuid4().hex}"
    )
    _OWNED_SCRATCH_FOLDERS.add(directory)
    return directory


@cache
def _scratch_root(context: SparkContext, parent: str) -> str:
    return FileSystem(context, parent).create_scratch(parent)
