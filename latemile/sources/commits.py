"""Commit protocol for replacing outputs atomically, so that readers never see missing or partial data.

Spark's overwrite mode deletes the old files before writing the new ones, so a job that fails in
between loses the table. Instead, each write goes to a new versioned subdirectory and becomes visible when an
empty marker file with the same name is created under `_commits`. Assumes one writer per output at a time.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from latemile.sources.files import Location

MARKERS_DIR = "_commits"
JOINT = "joint"
_VERSION_DIGITS = 8


class Commit(NamedTuple):
    """A write that covers the last `span` versions, with its rows partitioned into `buckets` directories."""

    version: int
    label: str
    span: int
    buckets: int
    path: str

    @property
    def marker(self) -> str:
        table_dir, _, name = self.path.rpartition("/")
        return f"{_marker_folder(table_dir, self.version)}/{name}"


class MultiTableTransaction:
    """A group of commits to tables under one directory. None is visible until the transaction is published."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str | None = None):
        self.name = name or f"{JOINT}{uuid.uuid4().hex}"
        self._marker = Location(spark, f"{base_dir}/_{JOINT}/{self.name}")

    def is_published(self) -> bool:
        return self._marker.exists()

    def publish(self) -> None:
        self._marker.create()


class CommitLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def newest_first(self, before: int | None = None) -> Iterator[Commit]:
        """Yield published commits with versions below `before`, in descending order. Markers are listed lazily."""
        if before:
            yield from self._filed_in(_marker_folder(self.folder, before - 1), before)
            before = (before - 1) // 10 * 10
        yield from self._filed_in(
            f"{self.folder}/{MARKERS_DIR}",
            10**_VERSION_DIGITS if before is None else before,
        )

    def commits(self) -> list[Commit]:
        """Return all published commits, sorted by version and then by label."""
        return sorted(self.newest_first())

    def latest(self, before: int | None = None) -> Commit | None:
        return next(self.newest_first(before), None)

    def prepare(
        self,
        label: str,
        version: int | None = None,
        span: int = 1,
        buckets: int = 1,
        joint: MultiTableTransaction | None = None,
    ) -> Commit:
        """Return an unpublished commit. Each attempt gets a unique path, isolating it from files of failed writes."""
        if version is None:
            latest = self.latest()
            version = latest.version + 1 if latest else 0
        attempt_id = joint.name if joint else uuid.uuid4().hex[:8]
        return self._commit(
            f"{version:0{_VERSION_DIGITS}d}_{span}_{buckets}_{label}_{attempt_id}"
        )

    def publish(self, commit: Commit) -> None:
        Location(self.spark, commit.marker).create()

    def _filed_in(self, marker_dir: str, before: int) -> Iterator[Commit]:
        entries = Location(self.spark, marker_dir).names()
        names = [
            name
            for name in reversed(entries)
            if int(name[:_VERSION_DIGITS].ljust(_VERSION_DIGITS, "0")) < before
        ]
        for subdir in filter(str.isdigit, names):
            yield from self._filed_in(f"{marker_dir}/{subdir}", before)
        commits = (self._commit(name) for name in names if not name.isdigit())
        yield from filter(self._is_visible, sorted(commits, reverse=True))

    def _is_visible(self, commit: Commit) -> bool:
        base_dir = self.folder.rpartition("/")[0]
        attempt_id = commit.path.rpartition("_")[2]
        return (
            not attempt_id.startswith(JOINT)
            or MultiTableTransaction(self.spark, base_dir, attempt_id).is_published()
        )

    def _commit(self, name: str) -> Commit:
        version, span, buckets, rest = name.split("_", 3)
        return Commit(
            int(version),
            rest.rpartition("_")[0],
            int(span),
            int(buckets),
            f"{self.folder}/{name}",
        )


def _marker_folder(table_dir: str, version: int) -> str:
    """Return a version's marker directory. Sharding by prefix, ten versions per directory, avoids full listings."""
    digits = f"{version:0{_VERSION_DIGITS}d}"
    return "/".join([table_dir, MARKERS_DIR, digits[:-4], digits[:-2], digits[:-1]])
