"""A versioned Parquet table that supports upserts and deletes by key."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiledger.filesystem import StoredPath, count_consecutive
from epiledger.operators.skew import filter_by_keys
from epiledger.sinks.folders import write_table
from epiledger.sources.tables import read_subfolders

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_DELETED = "_deleted"


class _Commit(NamedTuple):
    version: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.kind}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    Each commit writes only its changed rows to a new folder and becomes visible once the write
    completes. Committed folders are immutable, so an interrupted write cannot corrupt the table.
    A full snapshot is written every `snapshot_every` commits, which bounds the number of folders
    a read scans. Older folders are only needed for history and may be emptied, provided their
    `_SUCCESS` markers are kept. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def next_version(self) -> int:
        """Return the version after the last completed commit, or 0 for a new table."""
        return count_consecutive(
            lambda version: self._is_finished(_initial_commit(version))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version `before`."""
        commits = self._live_commits(before)
        snapshot = self._scan(commits[:1]).select(self._columns)
        if len(commits) <= 1:
            return snapshot
        changes = self._scan(commits[1:])
        unchanged = snapshot.join(changes, self._key, "left_anti").select(self._columns)
        return unchanged.union(self._newest(changes))

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` that match `keys`, which has a subset of the key columns.

        Rows are filtered during the scan, so looking up a few keys does not shuffle the table.
        """
        commits = self._live_commits(before)
        if not commits:
            return self.read(before)
        matched = filter_by_keys(self._scan(commits), keys)
        return self._newest(matched) if commits[1:] else matched.select(self._columns)

    def commit(
        self, version: int, changes: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Commit `changes` as `version`, deleting rows that match `delete_if` and upserting others.

        `changes` must have at most one row per key. Versions are sequential from 0. Recommitting
        the latest version, as when a stream replays a batch after a restart, leaves it unchanged.
        """
        expected = self.next_version()
        if version < expected - 1:
            raise ValueError(f"{self._folder} is already past version {version}")
        if version > expected:
            raise ValueError(f"{self._folder} lacks version {expected}")
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        if version < expected:
            # A stateful stream only commits its state when the batch is consumed.
            changes.write.format("noop").mode("append").save()
        elif version == 0:
            self._write(
                changes.filter(~is_deleted).select(self._columns),
                _initial_commit(version),
            )
        else:
            flagged_changes = changes.select(*self._columns, is_deleted.alias(_DELETED))
            self._write(flagged_changes, _initial_commit(version))
        if len(self._live_commits(version + 1)) > self._snapshot_every:
            self._write(self.read(), _Commit(version, _SNAPSHOT))

    def _live_commits(self, before: int | None) -> list[_Commit]:
        """Return the latest completed snapshot and subsequent change commits, in version order."""
        end = self.next_version()
        commits = []
        for version in reversed(range(end if before is None else min(before, end))):
            if self._is_finished(snapshot := _Commit(version, _SNAPSHOT)):
                return [snapshot, *commits]
            commits.insert(0, _Commit(version, _CHANGES))
        return commits

    def _is_finished(self, commit: _Commit) -> bool:
        return StoredPath(self._spark, f"{self._folder}/{commit.name}").is_finished()

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_desc_window = Window.partitionBy(self._key).orderBy(F.desc("_version"))
        latest = rows.withColumn(
            "_age", F.row_number().over(version_desc_window)
        ).filter("_age = 1")
        return latest.filter(~F.col(_DELETED).eqNullSafe(True)).select(self._columns)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        def scan(*names: str) -> DataFrame:
            schema = f"{self._schema}, {_DELETED} boolean"
            return read_subfolders(self._spark, self._folder, names, schema)

        dfs = [
            scan(commit.name).withColumn("_version", F.lit(commit.version))
            for commit in commits
        ]
        return reduce(DataFrame.union, dfs) if dfs else scan()

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        write_table(
            rows.sortWithinPartitions(self._key), f"{self._folder}/{commit.name}"
        )


def _initial_commit(version: int) -> _Commit:
    return _Commit(version, _CHANGES if version else _SNAPSHOT)
