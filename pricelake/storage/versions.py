"""Atomic replacement of Parquet output on a plain file system or object store.

A writer writes to a new numbered folder and then adds a small commit marker. Readers only consider
committed folders, so they never see a partial write and a failed job needs no rollback.
Nothing is overwritten or deleted. Assumes a single writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pricelake.storage.folders import Folder

COMMIT_MARKER = "_COMMITTED.json"
# An empty file here reserves each version number. Numbers are contiguous, so finding the latest needs no listing.
CLAIMS_FOLDER = "_claims"


@dataclass(frozen=True)
class Version:
    """A committed version folder and its commit metadata. Names sort in commit order."""

    name: str
    info: dict[str, Any]


class VersionedFolder(Folder):
    """A folder of numbered versions."""

    def begin(self) -> str:
        """Reserve the next version name. Folders left by failed writers are never reused."""
        name = _format_version_name(self._count() + 1)
        self.write_text(f"{CLAIMS_FOLDER}/{name}", "")
        return name

    def commit(self, name: str, metadata: dict[str, Any]) -> Version:
        """Write the commit marker, making the version visible to readers."""
        self.write_text(f"{name}/{COMMIT_MARKER}", json.dumps(metadata, indent=1))
        return Version(name, metadata)

    def version(self, name: str) -> Version:
        return Version(name, json.loads(self.read_text(f"{name}/{COMMIT_MARKER}")))

    def history(self) -> Iterator[Version]:
        """Lazily iterate over the committed versions, newest first."""
        names = map(_format_version_name, range(self._count(), 0, -1))
        return (
            self.version(name) for name in names if self.has(f"{name}/{COMMIT_MARKER}")
        )

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def _count(self) -> int:
        def is_unclaimed(number: int) -> bool:
            return not (
                self.has(f"{CLAIMS_FOLDER}/{_format_version_name(number)}")
                or self.has(_format_version_name(number))
            )

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 4
        return bisect_left(range(1, upper_bound), True, key=is_unclaimed)


def _format_version_name(number: int) -> str:
    return f"v{number:08d}"
