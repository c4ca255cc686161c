"""Versioned output folders with atomic commits.

Overwriting a Parquet table in place corrupts it if the job fails midway, and is impossible when
the job also reads it. Instead, each write goes to its own folder and ends by creating a commit
marker, and readers only see committed versions. Concurrent writers are not supported. Cleanup of
old versions is left to the storage retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.sources import files

_VERSION_NAME = re.compile(r"v([0-9]+)")


@dataclass(frozen=True)
class Versions:
    """Manages the versions stored under one folder."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Return the path of a version's data folder."""
        return f"{self.folder}/v{version:08d}"

    def committed(self) -> list[int]:
        """Return the committed version numbers, newest first."""
        return sorted(self._numbers_in(f"{self.folder}/_committed"), reverse=True)

    def is_committed(self, version: int) -> bool:
        """Return whether a version is committed, without listing the other versions."""
        return files.exists(self.spark, self._marker(version))

    def stamp(self, version: int) -> str:
        """Return a token that identifies a committed version even if the folder is recreated."""
        return f"{version}@{files.get_modification_time(self.spark, self._marker(version))}"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the currently committed versions."""
        return Snapshot(self, tuple(self.committed()))

    def unfinished(self) -> int | None:
        """Return the latest version number if it is uncommitted, otherwise None."""
        latest_version = max(self._numbers_in(self.folder), default=None)
        return None if latest_version in self.committed() else latest_version

    def unused_number(self) -> int:
        """Return the next version number, skipping any used by uncommitted writes."""
        return max(self._numbers_in(self.folder), default=0) + 1

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a version's folder (a new one by default) and commit it if the block succeeds."""
        if version is None:
            version = self.unused_number()
        yield self.path(version)
        files.mark(self.spark, self._marker(version))

    def _marker(self, version: int) -> str:
        return f"{self.folder}/_committed/v{version:08d}"

    def _numbers_in(self, folder: str) -> list[int]:
        matches = map(_VERSION_NAME.fullmatch, files.list_names(self.spark, folder))
        return [int(match[1]) for match in matches if match]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a folder's committed versions, newest first."""

    versions: Versions
    numbers: tuple[int, ...]

    def paths(self) -> list[str]:
        """Return the path of each version, newest first."""
        return [self.versions.path(version) for version in self.numbers]

    def stamp(self) -> str | None:
        """Return the latest version's token for :meth:`since`, or None if there are no versions."""
        return self.versions.stamp(self.numbers[0]) if self.numbers else None

    def since(self, token: str) -> list[str] | None:
        """Return the paths of versions after ``token``, or None if it is not from this history."""
        version = int(token.partition("@")[0])
        if version not in self.numbers or self.versions.stamp(version) != token:
            return None
        return self.paths()[: self.numbers.index(version)]
