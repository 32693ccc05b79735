"""Parquet tables that stay readable during overwrites, upserts and backfills."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from latemile.operators.combine import union_all
from latemile.operators.dedupe import latest_per_key
from latemile.sources.commits import Commit, CommitLog, MultiTableTransaction
from latemile.sources.files import Location
from latemile.sources.parquet import write_parquet

# Commit labels, suffixed with the table's key columns if any, e.g. `changes.order_id`. A change commit sorts
# before the snapshot of the same version, which already includes it.
CHANGES = "changes"
SNAPSHOT = "snapshot"
CHANGES_PER_FOLD = 10
MAX_PENDING_CHANGES = 50
ROWS_PER_BUCKET = 200_000
BUCKET_COLUMN = "key_bucket"


class StoredTable:
    """A merge-on-read table stored as a snapshot plus change commits, so an upsert writes only changed rows.

    Compaction is tiered: every ten change commits are compacted into one, then every ten of those, and so on. A
    row is therefore rewritten once per digit of the version number, and a read opens at most a few dozen directories.

    An `indexed` table buckets large writes by a hash of the first key column. The bucket count grows with the
    row count, so the cost of a key lookup is independent of table size.

    Streaming jobs pass an explicit `version` for each micro-batch. Rewriting a committed version is a no-op,
    which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, indexed: bool = False):
        self.spark = spark
        self._indexed = indexed
        self._log = CommitLog(spark, folder)

    def exists(self, before: int | None = None) -> bool:
        return self._log.latest(before) is not None

    def has_reached(self, version: int) -> bool:
        latest = self._log.latest()
        return latest is not None and latest.version >= version

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        roughly: bool = False,
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        If `among` is given, semi join against it on all its columns. Buckets are pruned, and rows are filtered
        before changes are applied. If `roughly` is set, only prune buckets, so non-matching rows may be returned.
        """
        active_commits = self._live(before)
        if not active_commits:
            raise FileNotFoundError(
                f"No table has been published in {self._log.folder}"
            )
        return self._combined(active_commits, among, roughly)

    def read_or_empty(
        self, template_df: DataFrame, before: int, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the columns of `template_df`, or return an empty DataFrame if no earlier version exists."""
        return (
            self.read(before, among).select(template_df.columns)
            if self.exists(before)
            else template_df.limit(0)
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted or appended in `version`."""
        return self._scan(self._find(CHANGES, version))

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        key: Sequence[str] = (),
        joint: MultiTableTransaction | None = None,
    ) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        return self._add(df, SNAPSHOT, key, version, joint)

    def append(self, df: DataFrame, version: int | None = None) -> int:
        """Append rows. Use only on append-only tables."""
        return self.merge(df, (), version)

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        version: int | None = None,
        joint: MultiTableTransaction | None = None,
    ) -> int:
        """Upsert the rows of `df`, which must be unique on `key`."""
        row_count = self._add(df, CHANGES, key, version, joint)
        if len(active_commits := self._live()) > MAX_PENDING_CHANGES:
            self.compact()
        elif active_commits:
            self._fold(active_commits)
        return row_count

    def compact(self) -> None:
        """Compact pending changes into a new snapshot so reads are a plain scan. Concurrent upserts are allowed."""
        if len(active_commits := self._live()) > 1:
            self._indexed |= any(commit.buckets > 1 for commit in active_commits)
            self.replace(
                self._combined(active_commits),
                active_commits[-1].version,
                _key_columns(active_commits[-1]) if self._indexed else (),
            )

    def superseded(self) -> list[str]:
        """Return the paths of obsolete commit markers and data directories, without deleting them.

        The previous version is retained because a stream that fails mid-batch replays from it.
        """
        latest = self._log.latest()
        obsolete = (
            set(self._log.newest_first(latest.version))
            - set(self._live(latest.version))
            if latest
            else ()
        )
        return [
            path for commit in sorted(obsolete) for path in (commit.marker, commit.path)
        ]

    def _add(
        self,
        df: DataFrame,
        kind: str,
        key: Sequence[str],
        version: int | None,
        joint: MultiTableTransaction | None = None,
    ) -> int:
        if version is not None and self._find(kind, version):
            return 0
        return self._write(
            df, self._log.prepare(".".join([kind, *key]), version, joint=joint), joint
        )

    def _write(
        self, df: DataFrame, commit: Commit, joint: MultiTableTransaction | None = None
    ) -> int:
        """Write and publish a commit. Rows are written unbucketed first, as the bucket count depends on the row count."""
        row_count = write_parquet(df, commit.path)["rows"]
        self._log.publish(commit)
        num_buckets = 2 ** (row_count // ROWS_PER_BUCKET).bit_length()
        if self._indexed and _key_columns(commit) and num_buckets > 1:
            bucketed_commit = self._log.prepare(
                commit.label, commit.version, commit.span, num_buckets, joint
            )
            bucketed_df = self._scan(commit).withColumn(
                BUCKET_COLUMN, _bucket(_key_columns(commit)[0], num_buckets)
            )
            write_parquet(
                bucketed_df.hint("rebalance", BUCKET_COLUMN),
                bucketed_commit.path,
                partition_by=[BUCKET_COLUMN],
            )
            self._log.publish(bucketed_commit)
        return row_count

    def _fold(self, active_commits: Sequence[Commit]) -> None:
        version, span = active_commits[-1].version, 1
        while version and version % (span * CHANGES_PER_FOLD) == 0:
            span *= CHANGES_PER_FOLD
        to_compact = [
            commit
            for commit in active_commits
            if commit.label.startswith(CHANGES) and commit.version > version - span
        ]
        if len(to_compact) > 1:
            compacted_span = version - to_compact[0].version + to_compact[0].span
            compacted_df = self._combined(to_compact).hint("rebalance")
            self._write(
                compacted_df,
                self._log.prepare(to_compact[-1].label, version, compacted_span),
            )

    def _combined(
        self,
        commits: Sequence[Commit],
        among: DataFrame | None = None,
        roughly: bool = False,
    ) -> DataFrame:
        key, max_buckets, bucket_ids = (
            _key_columns(commits[-1]),
            max(commit.buckets for commit in commits),
            None,
        )
        if among is not None and max_buckets > 1 and key and key[0] in among.columns:
            # Bucket counts are powers of two, so a key's bucket ID at the largest count determines it at any smaller one.
            bucket_ids = [
                row[0]
                for row in among.select(_bucket(key[0], max_buckets))
                .distinct()
                .collect()
            ]

        def filter_rows(df: DataFrame) -> DataFrame:
            return (
                df
                if among is None or roughly
                else df.join(among, among.columns, "left_semi")
            )

        base_df, *change_dfs = (self._scan(commit, bucket_ids) for commit in commits)
        if not change_dfs or not key:
            return filter_rows(union_all([base_df, *change_dfs]))
        updates_df = union_all(
            df.withColumn("_version", lit(index)) for index, df in enumerate(change_dfs)
        )
        unchanged_df = filter_rows(base_df).join(updates_df, key, "left_anti")
        if len(change_dfs) > 1:
            updates_df = latest_per_key(updates_df, key, "_version")
        return union_all([filter_rows(updates_df.drop("_version")), unchanged_df])

    def _find(self, kind: str, version: int) -> Commit | None:
        candidates = takewhile(
            lambda commit: commit.version == version,
            self._log.newest_first(version + 1),
        )
        return next(
            (
                commit
                for commit in candidates
                if commit.label.startswith(kind) and commit.span == 1
            ),
            None,
        )

    def _live(self, before: int | None = None) -> list[Commit]:
        """Return the minimal list of commits needed to reconstruct the table, oldest first."""
        active_commits = []
        for commit in self._log.newest_first(before):
            if active_commits and commit.version == active_commits[0].version:
                continue
            active_commits.insert(0, commit)
            if commit.label.startswith(SNAPSHOT):
                break
            if commit.span > 1:
                return self._live(commit.version - commit.span + 1) + active_commits
        return active_commits

    def _scan(
        self, commit: Commit, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        buckets_to_read = {bucket % commit.buckets for bucket in bucket_ids or ()}
        if (
            bucket_ids is None
            or commit.buckets == 1
            or len(buckets_to_read) > commit.buckets / 2
        ):
            return self.spark.read.parquet(commit.path).drop(BUCKET_COLUMN)

        def iter_existing_paths(buckets: Iterable[int]) -> Iterator[str]:
            paths = (f"{commit.path}/{BUCKET_COLUMN}={bucket}" for bucket in buckets)
            return (path for path in paths if Location(self.spark, path).exists())

        if paths := list(iter_existing_paths(buckets_to_read)):
            return self.spark.read.parquet(*paths)
        return self.spark.read.parquet(
            next(iter_existing_paths(range(commit.buckets)))
        ).limit(0)


def _key_columns(commit: Commit) -> list[str]:
    return commit.label.split(".")[1:]


def _bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(col(column).cast("string")), lit(num_buckets))


class PartitionedTable:
    """A table partitioned by one string column, whose partitions can be overwritten independently."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, column: str
    ):
        self.spark = spark
        self.schema = schema
        self.column = column
        self._log = CommitLog(spark, folder)

    def exists(self) -> bool:
        return self._log.latest() is not None

    def read(self) -> DataFrame:
        snapshot, partition_commits = None, {}
        for commit in self._log.commits():
            if commit.label == SNAPSHOT:
                snapshot, partition_commits = commit, {}
            else:
                partition_commits[commit.label] = commit
        if snapshot is None:
            raise FileNotFoundError(
                f"No table has been published in {self._log.folder}"
            )
        unchanged_df = self._scan(snapshot).where(
            ~col(self.column).isin(list(partition_commits))
        )
        return union_all([unchanged_df, *map(self._scan, partition_commits.values())])

    def replace(self, df: DataFrame) -> int:
        return self._write(df, SNAPSHOT)

    def replace_partition(self, partition_value: str, df: DataFrame) -> int:
        """Overwrite one partition with the matching rows of `df`, emptying it if none match."""
        return self._write(
            df.where(col(self.column) == partition_value), partition_value
        )

    def _write(self, df: DataFrame, label: str) -> int:
        commit = self._log.prepare(label)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = df.hint("rebalance", self.column)
        row_count = write_parquet(
            rebalanced_df, commit.path, partition_by=[self.column]
        )["rows"]
        self._log.publish(commit)
        return row_count

    def _scan(self, commit: Commit) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(commit.path)
