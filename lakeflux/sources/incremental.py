"""Incremental file source that tracks progress so each file in a landing directory is ingested once."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.functions.times import timestamp_ntz_literal
from lakeflux.operators import progress
from lakeflux.operators.frames import create_local_df
from lakeflux.operators.merge import anti_join
from lakeflux.operators.ranking import add_row_number
from lakeflux.sources.checkpoint import CheckpointPosition, SourceCheckpoint
from lakeflux.sources.lines import FILE_ORDER, FileBatch
from lakeflux.sources.listing import Lister, list_files
from lakeflux.tables.parquet import ParquetTable
from lakeflux.workspace import Workspace

_VERSION = "checkpoint_version"


class Selection(StrEnum):
    """Strategy for selecting pending files. Both strategies skip files with a timestamp before the watermark.

    NEWER selects files strictly after the watermark, so it misses late-arriving files with exactly that timestamp.
    UNREAD includes those files by keeping a ledger of processed files.
    """

    NEWER = "newer"
    UNREAD = "unread"


@dataclass(frozen=True)
class PendingBatch:
    """The files to process in one run. `batch_id` is stable across retries from the same `start`."""

    files: FileBatch
    start: CheckpointPosition
    batch_id: str


class IncrementalSource:
    """A source directory that is read incrementally using a checkpoint.

    Args:
        checkpoint_location: checkpoint directory, which multiple sources can share. Jobs that read the same
            source need separate locations.
        max_files: maximum number of files per batch. The oldest are selected first, and the rest stay pending.
        settle_seconds: minimum file age before ingestion. Set it above the longest upload or listing time so
            that the watermark never advances past a file that is not yet visible.
        lister: function used to list the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint_location: str,
        selection: Selection = Selection.UNREAD,
        max_files: int | None = None,
        settle_seconds: float | None = None,
        lister: Lister = list_files,
    ):
        self._selection = Selection(selection)
        if max_files is not None and max_files < 1:
            raise ValueError("max_files must be positive.")
        if max_files is not None and self._selection is not Selection.UNREAD:
            raise ValueError(
                "max_files needs the selection 'unread', which can resume among files of equal time."
            )
        self.spark = spark
        self.path = path.rstrip("/") + "/"
        self.checkpoint = SourceCheckpoint(spark, checkpoint_location, self.path)
        self._ledger = ParquetTable(
            spark, f"{self.checkpoint.folder}/files_read", [_VERSION], arrange=False
        )
        self._max_files = max_files
        self._settle_seconds = settle_seconds
        self._lister = lister

    def files_read(self, position: CheckpointPosition) -> DataFrame:
        """Return the files committed up to `position`, from the ledger maintained for `Selection.UNREAD`."""
        entries_df = self._ledger.read_as(
            f"last_modified timestamp_ntz, object_key string, {_VERSION} int"
        )
        return entries_df.filter(
            F.col(_VERSION) <= (position.version if position.watermark else 0)
        ).drop(_VERSION)

    def backlog(self) -> DataFrame:
        """Return this source's `progress.backlog` row, computed from its checkpoint and a directory listing."""
        sources_df = self._as_sources()
        documents_df = self.checkpoint.store.documents()
        [position] = progress.get_source_checkpoints(sources_df, documents_df).collect()
        listing_df = self._lister(
            self.spark, self.path, position.watermark or datetime.min
        )
        paths_df = listing_df.withColumn(
            "path", F.concat(F.lit(self.path), "object_key")
        )
        return progress.backlog(paths_df, sources_df, documents_df)

    @contextmanager
    def next_batch(self) -> Iterator[PendingBatch]:
        """List the directory once and yield a batch of pending files that is valid until the context exits."""
        start = self.checkpoint.read()
        with Workspace(self.spark, "listing") as scratch:
            pending_df = self._pending(start)
            if self._max_files is not None and pending_df.count() > self._max_files:
                backlog_df = scratch.materialize(
                    pending_df.withColumn("_source", F.lit(self.path))
                )
                ranked_df = add_row_number(
                    backlog_df, ["_source"], FILE_ORDER, "_place", scratch
                )
                pending_df = ranked_df.filter(F.col("_place") <= self._max_files).drop(
                    "_source", "_place"
                )
            watermark_suffix = (
                f"{start.watermark:%Y%m%dT%H%M%S%f}" if start.watermark else "new"
            )
            batch_id = f"{self.checkpoint.source_id}-{start.version}-{watermark_suffix}"
            yield PendingBatch(
                FileBatch.of(self.path, pending_df, scratch), start, batch_id
            )

    def commit(self, batch: PendingBatch) -> datetime | None:
        """Commit a batch and return the watermark. Call inside the `next_batch` context, after writing its rows."""
        latest_file = batch.files.newest
        if latest_file is None:
            return batch.start.watermark
        if self._selection is Selection.UNREAD:
            # Entries take effect only once their checkpoint version is saved, so a crash replays the whole batch.
            entries_df = batch.files.listing.select(
                *FILE_ORDER, F.lit(batch.start.version + 1).alias(_VERSION)
            )
            # A source without a checkpoint is new or was reset, so start a new ledger.
            write_ledger = (
                self._ledger.overwrite_partitions
                if batch.start.watermark
                else self._ledger.rewrite
            )
            write_ledger(entries_df.hint("rebalance"))
        self.checkpoint.save(
            batch.start, latest_file.object_key, latest_file.last_modified
        )
        return latest_file.last_modified

    def reset(self) -> None:
        """Reset the checkpoint so that all files are reprocessed."""
        self.checkpoint.store.reset(self._as_sources())

    def _as_sources(self) -> DataFrame:
        return create_local_df(self.spark, [(self.path,)], "source_path string")

    def _pending(self, start: CheckpointPosition) -> DataFrame:
        since = start.watermark or datetime.min
        if self._selection is Selection.NEWER:
            since += timedelta.resolution
        listing_df = self._lister(self.spark, self.path, since)
        if self._settle_seconds is not None:
            cutoff = datetime.now(UTC).replace(tzinfo=None) - timedelta(
                seconds=self._settle_seconds
            )
            listing_df = listing_df.filter(
                F.col("last_modified") <= timestamp_ntz_literal(cutoff)
            )
        if self._selection is Selection.NEWER:
            return listing_df
        processed_df = self.files_read(start).filter(
            F.col("last_modified") >= timestamp_ntz_literal(since)
        )
        return anti_join(listing_df, processed_df, FILE_ORDER)
