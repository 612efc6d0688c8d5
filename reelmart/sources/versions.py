"""Versioned directories, where the latest committed version is current.

Overwriting a Parquet directory in place deletes the old rows before the new ones exist. Instead,
each write goes to a new `table_version=N` directory and ends by adding a commit marker. Readers
use the latest marker, so partial writes are never visible. Only one writer at a time is
supported.
"""

import json
import re

from pyspark.sql import SparkSession

from reelmart.sources.files import FileSystem

COMMIT_MARKER = "_FINISHED.json"
VERSION_COLUMN = "table_version"
VERSION_DIR_PATTERN = re.compile(rf"{VERSION_COLUMN}=(\d+)")


class Versions:
    """Manages the versions stored under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileSystem(spark, path)

    def folder(self, version: int) -> str:
        """Return the directory path for a version."""
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def next_number(self) -> int:
        """Return the next version number after all committed and uncommitted versions."""
        return max(self._numbers(), default=0) + 1

    def finish(self, version: int, record: dict) -> dict:
        """Commit a version. The record's `live` entry lists all versions it depends on."""
        record = {"live": [version], **record}
        self._files.create_text(self._marker(version), json.dumps(record))
        return record

    def note(self, record: dict) -> dict:
        """Commit a metadata-only version."""
        return self.finish(self.next_number(), record)

    def current(self) -> dict | None:
        """Return the latest commit record, or None if nothing has been committed."""
        for version in sorted(self._numbers(), reverse=True):
            if self._files.exists(self._marker(version)):
                return json.loads(self._files.read_text(self._marker(version)))
        return None

    def superseded(self) -> list[str]:
        """List older directories the current version does not reference, for retention cleanup."""
        record = self.current()
        if record is None:
            return []
        unreferenced = sorted(set(self._numbers()) - set(record["live"]))
        return [
            self.folder(version)
            for version in unreferenced
            if version < max(record["live"])
        ]

    def _marker(self, version: int) -> str:
        return f"{self.folder(version)}/{COMMIT_MARKER}"

    def _numbers(self) -> list[int]:
        matches = map(VERSION_DIR_PATTERN.fullmatch, self._files.names_in(self.path))
        return [int(match[1]) for match in matches if match]


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the superseded version directories under a path."""
    version_store = Versions(spark, path)
    fs = FileSystem(spark, path)
    if version_store.current():
        return version_store.superseded()
    entries = (f"{path}/{name}" for name in sorted(fs.names_in(path)))
    return [
        version_dir
        for entry in entries
        if fs.is_folder(entry)
        for version_dir in list_superseded_versions(spark, entry)
    ]
