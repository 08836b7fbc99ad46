"""Versioned outputs with atomic commits.

Each write goes to a new numbered directory and is committed by adding a marker file. Readers use the
latest committed version, so a failed job leaves the previous output in place and in-flight reads
are unaffected. Each output supports only one writer at a time.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lanecost.errors import MissingInputError
from lanecost.sources.files import Location

_COMMIT_MARKER = "_finished.json"
_VERSION_PATTERN = re.compile(r"v\d{8}")


def version_name(number: int) -> str:
    """Return the directory name for a version number."""
    return f"v{number:08d}"


@dataclass(frozen=True)
class Version:
    """A committed write, with its commit metadata in ``notes``."""

    name: str
    path: str
    notes: dict[str, Any]

    @property
    def number(self) -> int:
        """The 1-based sequence number of this version, counting uncommitted writes too."""
        return int(self.name[1:])


class Output:
    """A versioned table, report or model stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self._last_seen = 0

    def publish(self, write_fn: Callable[[str], None], **metadata: Any) -> Version:
        """Call ``write_fn`` to populate a new directory, then commit it as the current version."""
        name = version_name(self._last_started() + 1)
        path = f"{self.folder.path}/{name}"
        write_fn(path)
        (self.folder / f"{name}/{_COMMIT_MARKER}").write_json(metadata)
        return Version(name, path, metadata)

    def record(self, **metadata: Any) -> Version:
        """Publish a metadata-only version."""
        return self.publish(lambda path: None, **metadata)

    def version_names(self) -> list[str]:
        """List all version names, committed or not, oldest first."""
        return [
            name for name in self.folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def version(self, name: str) -> Version | None:
        """Return the named version, or ``None`` if it has not been committed."""
        marker = self.folder / f"{name}/{_COMMIT_MARKER}"
        return (
            Version(name, f"{self.folder.path}/{name}", marker.read_json())
            if marker.exists()
            else None
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        newest_first = map(version_name, range(self._last_started(), 0, -1))
        return next(filter(None, map(self.version, newest_first)), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``MissingInputError`` if there is none."""
        version = self.latest()
        if version is None:
            parent, _, name = self.folder.path.rpartition("/")
            raise MissingInputError(
                f"'{name}' is missing from {parent}. Run the job that stores it first."
            )
        return version

    def _last_started(self) -> int:
        """Return the highest version number, committed or not.

        The directory is listed only until a version is found. Later calls probe for the next
        version name, so their cost does not grow with the version history.
        """
        if not self._last_seen:
            self._last_seen = max(
                (int(name[1:]) for name in self.version_names()), default=0
            )
        else:
            while (self.folder / version_name(self._last_seen + 1)).exists():
                self._last_seen += 1
        return self._last_seen
