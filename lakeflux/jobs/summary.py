"""Incrementally maintain a summary of a merge-on-read table without a full recompute."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.operators.history import COMMIT_COL
from lakeflux.operators.rollup import MEASURED_ROWS, SIGN, Rollup, to_signed_rows
from lakeflux.storage import VersionedDocument
from lakeflux.tables.merge_on_read import MergeOnReadTable
from lakeflux.tables.parquet import ParquetTable


class MaintainedSummary:
    """A rollup of a table's current rows, stored as one snapshot per update in a `commit_no=` partition.

    An update never modifies the previous snapshot, so a failed or repeated update cannot lose or
    double-count a change. Update before cleaning the table's history: the row versions aggregated in the last
    snapshot must still exist so that they can be retracted.

    Args:
        prepare: adds the rollup's grouping and measure columns to the table's rows.
    """

    def __init__(
        self,
        table: MergeOnReadTable,
        rollup: Rollup,
        location: str,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.snapshots = ParquetTable(
            table.spark, location, [COMMIT_COL], arrange=False
        )
        self._progress = VersionedDocument(table.spark, f"{location}/progress")
        self._table = table
        self._rollup = rollup
        self._prepare = prepare

    def catch_up(self) -> DataFrame:
        """Apply the table's net changes since the last update, and return the summary as of its latest commit."""
        latest_commit = max(self._table.commits(), default=-1)
        version, last_applied_commit = self._progress.read()
        if not last_applied_commit:
            self._store(
                latest_commit,
                None,
                self._table.read(latest_commit).withColumn(SIGN, F.lit(1)),
            )
        elif int(last_applied_commit) < latest_commit:
            self._store(
                latest_commit,
                self._snapshot(int(last_applied_commit)),
                to_signed_rows(
                    self._table.changes(int(last_applied_commit), latest_commit)
                ),
            )
        if last_applied_commit != str(latest_commit):
            self._progress.write(str(latest_commit), after=version)
        return self._snapshot(latest_commit).drop(COMMIT_COL, MEASURED_ROWS)

    def _snapshot(self, commit_no: int) -> DataFrame:
        return self.snapshots.read([(str(commit_no),)])

    def _store(
        self, commit_no: int, previous_df: DataFrame | None, signed_df: DataFrame
    ) -> None:
        summary_df = self._rollup.advance(previous_df, self._prepare(signed_df))
        self.snapshots.overwrite_partitions(
            summary_df.withColumn(COMMIT_COL, F.lit(commit_no))
        )
