"""Commit log for publishing multi-file output atomically.

A job writes uniquely named data files, then appends a versioned JSON record that references them.
Readers use the latest record, so a job that fails before committing leaves only orphaned files.
"""

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from threadtone.sources.files import Files


@dataclass(frozen=True)
class Commit:
    """A commit record and its version. Version 0 is the empty state before any commit."""

    version: int = 0
    record: dict[str, Any] = field(default_factory=dict)


class CommitLog:
    """Commit log for a directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = Files(spark)
        self._folder = f"{folder}/_commits"
        self._newest = Commit()

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def newest(self) -> Commit:
        """Return the latest commit, including commits made by other processes."""
        # Versions are contiguous, so exponential search finds the latest without listing files.
        version, step = self._newest.version, 1
        while step:
            found = self._files.exists(self._path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version > self._newest.version:
            self._newest = Commit(
                version, json.loads(self._files.read_text(self._path(version)))
            )
        return self._newest

    def commit(self, base: Commit, record: dict[str, Any]) -> Commit:
        """Commit ``record`` as the version after ``base``. Fail if that version already exists."""
        self._files.create_text(
            self._path(base.version + 1), json.dumps(record, indent=1)
        )
        self._newest = Commit(base.version + 1, record)
        return self._newest
