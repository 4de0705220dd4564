"""Versioned outputs, which are replaced by publishing a new version rather than deleting the old one.

Every write goes to a new ``version=N`` subfolder and is committed once its marker file exists.
An interrupted run therefore leaves the previous version readable, and a job can read the same
output that it is replacing. A version that depends on earlier ones lists them in its marker, so readers
only need the latest marker. Only one process may write to an output at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from demandcast.sources.filesystem import FileSystem

MARKER_FILE = "_PUBLISHED.json"
_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class Version:
    """One version of an output. ``notes`` holds the metadata stored in the marker file, such as the writer's report."""

    number: int
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark, self.path)
        self._written: list[Version] = []

    def published(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            marker_path = f"{self.folder_of(number)}/{MARKER_FILE}"
            if self.files.exists(marker_path):
                yield Version(
                    number,
                    self.folder_of(number),
                    json.loads(self.files.read_text(marker_path)),
                )

    def latest(self) -> Version | None:
        return next(self.published(), None)

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return version

    def is_made_from(self, inputs: list[str]) -> bool:
        """Return whether the latest version's ``made_from`` metadata matches ``inputs``, so it can be reused."""
        version = self.latest()
        return version is not None and version.notes.get("made_from") == inputs

    def has_versions(self) -> bool:
        """Return whether any version folder exists, committed or not."""
        return bool(self._numbers())

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version with an empty folder, and commit it if the block exits without an error."""
        number = max(self._numbers(), default=0) + 1
        version = Version(number, self.folder_of(number), metadata)
        self.files.make_folder(version.path)
        yield version
        self.files.write_text(
            f"{version.path}/{MARKER_FILE}", json.dumps(version.notes, indent=1)
        )
        self._written.append(version)

    def discard_own(self, keep: Collection[int]) -> None:
        """Delete the versions published by this instance, except those in ``keep``. Other runs are unaffected."""
        for version in [
            version for version in self._written if version.number not in keep
        ]:
            self.files.remove_own_folder(version.path)
            self._written.remove(version)

    def folder_of(self, number: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{number:06d}"

    def _numbers(self) -> list[int]:
        suffixes = (
            name.removeprefix(_VERSION_PREFIX)
            for name in self.files.children(self.path, _VERSION_PREFIX)
        )
        return [int(suffix) for suffix in suffixes if suffix.isdecimal()]
