"""Atomic publishing of files through a commit log.

Spark's overwrite mode deletes the old data before writing the new, so a job that fails midway
leaves neither. Instead, new data is written to a new directory, and a small versioned commit file
then lists the directories that make up the current snapshot::

    <location>/_commits/0000000002.json
    <location>/data/<random name>/...

Readers use the highest version. Files are never modified or deleted, so an active reader keeps a
consistent snapshot. Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from tillwatch.runtime import files

_DATA_PREFIX = "data/"


@dataclass(frozen=True)
class CommitLog:
    """The versioned commit log for a storage location."""

    spark: SparkSession
    location: str

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit, or None if the log is empty.

        Versions are contiguous, so exponential search stays cheap even for long-running streams.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not version:
            return None
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def commit(self, entry: dict[str, Any]) -> None:
        """Publish ``entry`` under its ``version``.

        Raises:
            FileExistsError: a concurrent writer has already committed that version.
        """
        path = self._commit_path(entry["version"])
        files.create_text_file(self.spark, path, json.dumps(entry, indent=1))

    def new_folder(self) -> str:
        """Generate a unique data directory path. It is relative, so the location can be moved."""
        return _DATA_PREFIX + uuid4().hex

    def path_of(self, folder: str) -> str:
        """Resolve a data directory against the location; external paths are returned unchanged."""
        return (
            posixpath.join(self.location, folder)
            if folder.startswith(_DATA_PREFIX)
            else folder
        )

    def _commit_path(self, version: int) -> str:
        return posixpath.join(self.location, "_commits", f"{version:010d}.json")


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new directory path and commit it as the next version if the block succeeds."""
    commit_log = CommitLog(spark, location)
    previous_commit = commit_log.latest()
    data_dir = commit_log.new_folder()
    yield commit_log.path_of(data_dir)
    commit_log.commit(
        {
            "version": previous_commit["version"] + 1 if previous_commit else 1,
            "folder": data_dir,
        }
    )


def get_published_dir(spark: SparkSession, location: str) -> str:
    """Return the data directory of the latest commit at ``location``.

    Raises:
        FileNotFoundError: the location has no commits.
    """
    commit_log = CommitLog(spark, location)
    latest_commit = commit_log.latest()
    if latest_commit is None:
        raise FileNotFoundError(f"Nothing has been saved at {location}")
    return commit_log.path_of(latest_commit["folder"])
