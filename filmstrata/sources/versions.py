"""Versioned folders with atomic commits.

Each version is staged under a hidden name and then renamed, so readers never see a partial write.
Like Spark's streaming checkpoints, this requires a file system with atomic renames. Published
versions are immutable.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import SparkSession

from filmstrata.folders import Folder

_VERSION_NAME = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Draft:
    """An unpublished version staged in ``folder``."""

    number: int
    folder: str


class VersionedFolder:
    """Manages the numbered version folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: list[int] = []

    def has(self, version: int) -> bool:
        """Return whether ``version`` is published."""
        return Folder(self.spark, self._path(version)).exists()

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        matches = map(_VERSION_NAME.fullmatch, Folder(self.spark, self.root).names())
        return sorted(int(match[1]) for match in matches if match)

    def part(self, version: int, name: str) -> str:
        """Return the path of subfolder ``name`` in ``version``."""
        return f"{self._path(version)}/{name}"

    def every_part(self, name: str) -> str:
        """Return a glob for subfolder ``name`` in all published versions, including future ones."""
        return f"{self.root}/v*/{name}"

    def has_part(self, version: int, name: str) -> bool:
        """Return whether ``version`` contains subfolder ``name``."""
        return Folder(self.spark, self.part(version, name)).exists()

    def part_bytes(self, version: int, name: str) -> int:
        """Return the total size of the subfolder's files in bytes."""
        return Folder(self.spark, self.part(version, name)).size()

    def draft(self, version: int | None = None) -> Draft:
        """Return a draft with a unique staging path for ``version``, by default the next one."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        return Draft(version, f"{self.root}/_draft-{uuid.uuid4().hex}")

    def publish(self, draft: Draft) -> None:
        """Commit the draft atomically, or raise if another writer has published that version."""
        target = Folder(self.spark, self._path(draft.number))
        renamed = not target.exists() and Folder(self.spark, draft.folder).rename_to(
            target
        )
        # If the target was created concurrently, the rename nests the draft inside it, still hidden.
        if not renamed or self.has_part(draft.number, basename(draft.folder)):
            raise OSError(f"could not publish version {draft.number} of {self.root}")
        self._published.append(draft.number)

    def expire(self, before: int) -> None:
        """Delete versions older than ``before``, but only those published by this instance."""
        while self._published and self._published[0] < before:
            Folder(self.spark, self._path(self._published.pop(0))).remove()

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"
