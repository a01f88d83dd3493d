"""Merge-on-read keyed table that appends each write to a version history and resolves the snapshot at read time."""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.errors import HistoryCleanedError
from lakeflux.functions.columns import ARRIVAL_COL, any_null, column, quote
from lakeflux.operators import history, merge
from lakeflux.operators.frames import iter_distinct_values
from lakeflux.operators.history import (
    COMMIT_COL,
    TOMBSTONE_COL,
    UNUSED_FROM_COL,
    VERSION_COL,
)
from lakeflux.operators.schema import conform
from lakeflux.storage import VersionedDocument
from lakeflux.tables import catalog
from lakeflux.tables.keyed import KeyedTable, DeduplicatedBatch
from lakeflux.tables.parquet import ParquetTable
from lakeflux.tables.partitions import Partition, filter_partitions
from lakeflux.tables.rewrites import delete_matching
from lakeflux.tables.spec import TableSpec, WriteStats
from lakeflux.workspace import Workspace


@dataclass(frozen=True)
class _CommitMetadata:
    """Table metadata that cannot be derived from the commit directories.

    Attributes:
        reserved: the last commit number reserved for a batch, which may not have been written.
        horizon: the earliest commit still available for time travel after history cleanup.
        base_end: the last commit of the base. Keys are unique across all commits up to and including it.
        trimmed_at, trimmed_to: the latest commit when `retain_versions` last ran, and how many versions it retained.
    """

    reserved: int = -1
    horizon: int | None = None
    base_end: int | None = None
    trimmed_at: int | None = None
    trimmed_to: int | None = None


def _check_reserved_columns(batch: DataFrame, *reserved_names: str) -> None:
    if conflicts := set(reserved_names) & {name.lower() for name in batch.columns}:
        raise ValueError(
            f"The column name {min(conflicts)} is reserved in a merge-on-read table."
        )


class MergeOnReadTable(KeyedTable):
    """A keyed table stored as a history with one `commit_no=` partition per write. Upserts read no existing rows.

    If the spec has a catalog name, the history is registered as `<name>_history`, and `<name>` is a view of the
    current snapshot.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec):
        files = ParquetTable(
            spark,
            spec.location,
            (COMMIT_COL, *spec.partition_by),
            name=spec.name and f"{spec.name}_history",
            compression=spec.compression,
            arrange=False,
        )
        super().__init__(spark, spec, files)
        self._marks_document = VersionedDocument(spark, f"{files.location}/marks")

    def commits(self) -> list[int]:
        """Return the numbers of the commits that contain row versions, in ascending order."""
        return sorted({int(partition[0]) for partition in self.files.partitions()})

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot as of an earlier commit, including `commit_no`.

        The merge cost scales with the commits after the base. The base is the first commit, or all commits
        that `retain_commits` has cleaned up.

        Raises:
            HistoryCleanedError: if cleanup has removed versions required by `as_of`.
        """
        self._check_horizon(as_of)
        base_end = self._base_end()
        base_df = self._commits(lambda commit_no: commit_no <= base_end)
        delta_df = self._commits(lambda commit_no: commit_no > base_end)
        if as_of is not None:
            base_df = base_df.filter(F.col(COMMIT_COL) <= as_of)
            delta_df = delta_df.filter(F.col(COMMIT_COL) <= as_of)
        return history.resolve_snapshot_from_base(
            base_df, delta_df, self.spec.identity, self.spec.match_order
        )

    def versions(self) -> DataFrame:
        """Return all stored row versions with `commit_no`, `tombstone` and `version_no` (1 is the latest)."""
        return history.rank_versions(
            self._history(), self.spec.identity, self.spec.match_order
        )

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return `history.compute_net_changes` after commit `since`, resolving only the keys written since then.

        Raises:
            HistoryCleanedError: if cleanup has removed versions required by `since`.
        """
        self._check_horizon(since)
        affected_df = merge.semi_join(
            self._history(until),
            self._commits(lambda commit_no: commit_no > since),
            self.spec.keys,
        )
        return history.compute_net_changes(
            affected_df, self.spec.identity, since, self.spec.match_order
        )

    def commit(
        self,
        commit_no: int,
        changes_df: DataFrame,
        deletes_df: DataFrame | None = None,
        batch_id: str | None = None,
    ) -> WriteStats:
        """Write one commit atomically. A retry replaces the entire commit, so versions are not duplicated.

        `deletes_df` must contain all of the spec's `identity` columns. A delete overrides a change to the same key.
        """
        _check_reserved_columns(changes_df, COMMIT_COL)
        commit_lit = F.lit(commit_no)
        deletes_df = (
            None
            if deletes_df is None
            else deletes_df.withColumn(COMMIT_COL, commit_lit)
        )
        return self._write(
            [commit_no],
            changes_df.withColumn(COMMIT_COL, commit_lit),
            deletes_df,
            batch_id or str(commit_no),
        )

    def commit_all(
        self,
        changes_df: DataFrame,
        deletes_df: DataFrame | None = None,
        batch_id: str | None = None,
    ) -> WriteStats:
        """Like `commit`, but write multiple commits in one pass. Each row must have its own `commit_no`."""
        commits_df = (
            changes_df.select(COMMIT_COL)
            if deletes_df is None
            else changes_df.select(COMMIT_COL).union(deletes_df.select(COMMIT_COL))
        )
        replaced_commits = (
            list(iter_distinct_values(commits_df, COMMIT_COL))
            if self.files.exists()
            else []
        )
        return self._write(replaced_commits, changes_df, deletes_df, batch_id)

    def upsert(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        """Write a batch as the next commit, or replace the commit previously written with the same `batch_id`."""
        return self.commit(
            self._commit_of(batch_id), batch, batch_id=batch_id or uuid.uuid4().hex
        )

    def insert_if_absent(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        with self._winners(batch, batch_id, lowest=True) as deduped:
            inserts_df = merge.anti_join(
                deduped.rows, self._current_rows_of(deduped.rows), self.spec.identity
            )
            inserted_count = self.upsert(inserts_df).versions
            return WriteStats(
                inserted=inserted_count,
                ignored=deduped.count - inserted_count,
                versions=inserted_count,
                rejected=deduped.rejected,
            )

    def append(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        raise ValueError(
            "A merge-on-read table shows one row per key; append to a copy-on-write table instead."
        )

    def delete(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        if not self.files.exists():
            return WriteStats()
        join_keys = self._delete_columns(batch)
        delete_keys_df = self._conform(batch.select(*map(quote, join_keys)).distinct())
        matched_df = merge.semi_join(
            self._current_rows_of(delete_keys_df), delete_keys_df, join_keys
        )
        deleted_count = self.commit(
            self._next_commit(), delete_keys_df.limit(0), matched_df
        ).versions
        return WriteStats(deleted=deleted_count, versions=deleted_count)

    def overwrite_partitions(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        with self._winners(batch, batch_id) as deduped:
            return self._overwrite(deduped, deduped.partitions if deduped.count else ())

    def overwrite_table(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        with self._winners(batch, batch_id) as deduped:
            return self._overwrite(deduped, None)

    def retain_versions(self, num_versions: int) -> int:
        """Retain the latest `num_versions` versions per key, counting tombstones. Return the number removed.

        Only keys written since the previous run are ranked, since no other key can have a new version.
        """
        if num_versions < 1:
            raise ValueError("At least one version must be kept.")
        commits = self.commits()
        if len(commits) <= num_versions:
            return 0
        self.files.publish()
        spec = self.spec
        metadata = self._marks()
        versions_df = self._history()
        if metadata.trimmed_at is not None and metadata.trimmed_to <= num_versions:
            versions_df = merge.semi_join(
                versions_df,
                self._commits(lambda commit_no: commit_no >= metadata.trimmed_at),
                spec.keys,
            )
        removed_count = self._expire(
            history.beyond_latest_versions(
                versions_df, spec.identity, num_versions, spec.match_order
            )
        )
        self._mark(trimmed_at=commits[-1], trimmed_to=num_versions)
        return removed_count

    def retain_commits(self, num_commits: int) -> int:
        """Expire non-current versions from all but the last `num_commits` commits. Return the number removed."""
        if num_commits < 1:
            raise ValueError("At least one commit must be kept.")
        commits = self.commits()
        if len(commits) <= num_commits:
            return 0
        self.files.publish()
        spec, base_end = self.spec, self._base_end()
        # A base row can only expire if it is a tombstone or its key was written again later.
        delta_df = self._commits(lambda commit_no: commit_no > base_end)
        base_df = self._commits(lambda commit_no: commit_no <= base_end)
        rewritten_df = merge.semi_join(
            base_df.filter(~F.col(TOMBSTONE_COL)), delta_df, spec.keys
        )
        versions_df = delta_df.union(rewritten_df).union(
            base_df.filter(F.col(TOMBSTONE_COL))
        )
        removed_count = self._expire(
            history.superseded_before(
                versions_df, spec.identity, commits[-num_commits], spec.match_order
            )
        )
        self._mark(base_end=max(base_end, commits[-num_commits - 1]))
        self._create_view()
        return removed_count

    def sync_catalog(self) -> None:
        super().sync_catalog()
        if self.files.exists():
            self._create_view()

    def _history(self, until: int | None = None) -> DataFrame:
        versions_df = self.files.read()
        return (
            versions_df
            if until is None
            else versions_df.filter(F.col(COMMIT_COL) <= until)
        )

    def _current_rows_of(self, batch: DataFrame) -> DataFrame:
        """Resolve the current snapshot for only the record keys in the batch."""
        if not self.files.exists():
            return batch.limit(0)
        versions_df = merge.semi_join(self._history(), batch, self.spec.keys)
        return history.resolve_snapshot(
            versions_df, self.spec.identity, self.spec.match_order
        )

    def _conform(self, batch: DataFrame) -> DataFrame:
        _check_reserved_columns(batch, COMMIT_COL, TOMBSTONE_COL, VERSION_COL)
        return self.files.conform(batch).drop(COMMIT_COL, TOMBSTONE_COL)

    def _commits(self, predicate: Callable[[int], bool]) -> DataFrame:
        """Read matching commits by directory so Spark knows their size when deciding to broadcast their keys."""
        return self.files.read(
            [
                partition
                for partition in self.files.partitions()
                if predicate(int(partition[0]))
            ]
        )

    def _marks(self) -> _CommitMetadata:
        return _CommitMetadata(**json.loads(self._marks_document.read()[1] or "{}"))

    def _mark(self, **updates: int) -> None:
        version = self._marks_document.read()[0]
        self._marks_document.write(
            json.dumps(asdict(replace(self._marks(), **updates))), after=version
        )

    def _base_end(self) -> int:
        base_end = self._marks().base_end
        return min(self.commits(), default=0) if base_end is None else base_end

    def _check_horizon(self, commit_no: int | None) -> None:
        horizon = self._marks().horizon
        if None not in (commit_no, horizon) and commit_no < horizon:
            raise HistoryCleanedError(
                f"The history is only whole from commit {horizon} on, not from {commit_no}."
            )

    def _is_cleaned(self, commit_no: int) -> bool:
        """Return whether rewriting a commit could restore versions removed by cleanup."""
        metadata = self._marks()
        in_base = metadata.base_end is not None and commit_no <= metadata.base_end
        return in_base or (
            metadata.horizon is not None and commit_no < metadata.horizon
        )

    def _next_commit(self) -> int:
        return max([self._marks().reserved, *self.commits()]) + 1

    def _commit_of(self, batch_id: str | None) -> int:
        """Get or reserve a batch's commit number. It is persisted before the write so that a retry reuses it."""
        if batch_id is None:
            return self._next_commit()
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        batch_document = VersionedDocument(
            self.spark, f"{self.files.location}/batches/{batch_hash}"
        )
        version, recorded_commit = batch_document.read()
        if recorded_commit and not self._is_cleaned(int(recorded_commit)):
            return int(recorded_commit)
        commit_no = self._next_commit()
        self._mark(reserved=commit_no)
        batch_document.write(str(commit_no), after=version)
        return commit_no

    def _write(
        self,
        replaced_commits: Collection[int],
        changes_df: DataFrame,
        deletes_df: DataFrame | None,
        batch_id: str | None,
    ) -> WriteStats:
        _check_reserved_columns(changes_df, TOMBSTONE_COL, VERSION_COL)
        if replaced_commits and self._is_cleaned(min(replaced_commits)):
            raise HistoryCleanedError(
                f"Commit {min(replaced_commits)} has been cleaned and cannot be written again."
            )
        changes_df, rejected_count = self.screen(
            self.files.conform(changes_df), batch_id
        )
        if deletes_df is not None:
            deletes_df = self.files.conform(
                deletes_df.select(*map(quote, self.spec.identity), COMMIT_COL)
            )
            deletes_df = deletes_df.filter(~any_null(self.spec.keys))
        versions_df = history.deduplicate_per_commit(
            changes_df, deletes_df, self.spec.identity, self._batch_order(changes_df)
        )
        if self.spec.partition_by:
            versions_df = versions_df.hint(
                "rebalance", *map(column, self.files.partition_by)
            )
        replaced_files = self.files.data_files(
            [
                partition
                for partition in self.files.partitions()
                if int(partition[0]) in replaced_commits
            ]
        )
        written_count = self.files.replace_files(
            replaced_files, versions_df.drop(ARRIVAL_COL)
        )
        self._create_view()
        return WriteStats(versions=written_count, rejected=rejected_count)

    def _overwrite(
        self, deduped: DeduplicatedBatch, partitions: Collection[Partition] | None
    ) -> WriteStats:
        """Overwrite the current rows of the given partitions with the batch, or of the whole table if None.

        Unchanged rows get no new version, so the overwrite is idempotent.
        """
        commit_no = self._next_commit()
        changes_df = deduped.rows
        deletes_df = None
        identity = self.spec.identity
        if self.files.exists():
            existing_df = conform(self.read(), changes_df.schema)
            if partitions is not None:
                existing_df = filter_partitions(
                    existing_df, self.spec.partition_by, partitions
                )
            deletes_df = merge.anti_join(existing_df, changes_df, identity)
            effects_df = merge.classify_upsert_effects(
                existing_df, changes_df, identity, compare=changes_df.columns
            )
            changes_df = merge.anti_join(
                changes_df,
                effects_df.filter(F.col(merge.EFFECT_COL) == merge.UNCHANGED),
                identity,
            )
            # Tombstone changed keys one commit earlier, or an old row with a higher ordering value would take precedence.
            deletes_df = (
                deletes_df.union(changes_df) if self.spec.match_order else deletes_df
            ).withColumn(COMMIT_COL, F.lit(commit_no))
            commit_no += bool(self.spec.match_order)
        written_count = self._write(
            [], changes_df.withColumn(COMMIT_COL, F.lit(commit_no)), deletes_df, None
        ).versions
        return WriteStats(
            inserted=deduped.count, versions=written_count, rejected=deduped.rejected
        )

    def _expire(self, versions_df: DataFrame) -> int:
        """Delete the given versions, except in the latest commit, whose directory prevents reuse of its number."""
        join_keys = [*dict.fromkeys([*self.spec.identity, *self.files.partition_by])]
        eligible_df = versions_df.filter(F.col(COMMIT_COL) < self.commits()[-1]).select(
            *map(quote, join_keys), UNUSED_FROM_COL
        )
        with Workspace(self.spark, "expired") as workspace:
            expired_df = workspace.materialize(eligible_df)
            [(horizon,)] = expired_df.agg(F.max(UNUSED_FROM_COL)).collect()
            if horizon is None:
                return 0
            # Advance the horizon before deleting so that readers never see incomplete history.
            if (
                current_horizon := self._marks().horizon
            ) is None or current_horizon < horizon:
                self._mark(horizon=horizon)
            return delete_matching(self.files, expired_df, join_keys)

    def _create_view(self) -> None:
        if self.spec.name:
            history_table = catalog.identifier(self.files.name)
            query = history.build_snapshot_sql(
                history_table,
                self._base_end(),
                self.spec.identity,
                self.spec.match_order,
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {catalog.identifier(self.spec.name)} AS {query}"
            )
