"""Versioned folders with atomic commits, so readers never see a partial write.

Each write goes to a new numbered subfolder, such as ``00000001-snapshot`` or ``00000002-batch-17``,
and is committed by its ``_SUCCESS`` marker. Readers load the latest committed snapshot and the
versions after it, so a failed job leaves the previous contents in place. A compacted version
labelled ``merged-<level>-<first>`` supersedes the versions from number ``first`` up to itself.
This module never deletes anything. Only one job may write to a folder at a time.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from matinee.filesystem import glob_paths

SNAPSHOT = "snapshot"
MARKER = "_SUCCESS"

_NUMBER_PATTERN = "[0-9]" * 8
_WRITE_NAME = re.compile(r"/(\d{8})-([^/]+)$")
_MERGED = re.compile(r"merged-(?P<level>\d+)-(?P<first>\d+)")


class VersionEntry(NamedTuple):
    number: int
    label: str
    path: str

    @property
    def level(self) -> int:
        """The compaction level: how many times this version's rows have been compacted."""
        match = _MERGED.fullmatch(self.label)
        return int(match["level"]) if match else 0

    @property
    def replaces_from(self) -> int:
        match = _MERGED.fullmatch(self.label)
        return (
            int(match["first"])
            if match
            else 0 if self.label == SNAPSHOT else self.number
        )


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def next_write(self, label: str) -> VersionEntry:
        number = 1 + max(
            (version.number for version in self._writes("*", "")), default=0
        )
        return VersionEntry(number, label, f"{self.path}/{number:08d}-{label}")

    def finished_writes(self, label: str = "*") -> list[VersionEntry]:
        return self._writes(label, f"/{MARKER}")

    def live_writes(self) -> list[VersionEntry]:
        """Return the committed versions that make up the current contents, oldest first."""
        versions = self.finished_writes()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        live = []
        for version in versions:
            live = [
                *(prior for prior in live if prior.number < version.replaces_from),
                version,
            ]
        return live

    def obsolete_paths(self) -> list[str]:
        """Return the subfolders that new readers no longer need, for a retention job to remove.

        The latest incremental write is always retained, since a replayed batch looks for its label.
        """
        live = self.live_writes()
        deltas = [v for v in self.finished_writes() if v.replaces_from == v.number]
        older = (
            version
            for version in self._writes("*", "")
            if version.number < live[-1].number
        )
        return [
            version.path for version in older if version not in (*live, *deltas[-1:])
        ]

    def _writes(self, label: str, suffix: str) -> list[VersionEntry]:
        paths = glob_paths(self.spark, f"{self.path}/{_NUMBER_PATTERN}-{label}{suffix}")
        matches = (_WRITE_NAME.search(path.removesuffix(suffix)) for path in paths)
        return [
            VersionEntry(int(match[1]), match[2], match.string) for match in matches
        ]
