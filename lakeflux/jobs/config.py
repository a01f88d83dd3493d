"""Ingest job configuration."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from lakeflux.sources.incremental import Selection
from lakeflux.sources.json_feed import JsonFeed
from lakeflux.tables.spec import TableSpec, TableType, WriteMethod


@dataclass(frozen=True)
class IngestConfig:
    """Source, transform and target configuration for an ingest job.

    Attributes:
        source: the landing directory.
        checkpoint_location: where this job stores its checkpoint.
        quarantine_location: where lines that cannot be loaded are quarantined. If unset, they fail the run.
        transform_sql: a query over the view `temp`, run on each batch. The view has an extra column
            `_arrival`; if the query selects it, ties are broken in favor of the later line.
        selection, max_files, settle_seconds: see `IncrementalSource`.
        keep_versions, keep_commits: retention limits for merge-on-read history, applied after each write.
        preview_rows: print the schema and this many rows of each batch before it is written.
    """

    source: str
    table: TableSpec
    checkpoint_location: str
    feed: JsonFeed = JsonFeed()
    quarantine_location: str | None = None
    transform_sql: str | None = None
    method: WriteMethod = WriteMethod.UPSERT
    selection: Selection = Selection.UNREAD
    max_files: int | None = None
    settle_seconds: float | None = None
    keep_versions: int | None = None
    keep_commits: int | None = None
    preview_rows: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(self, "method", WriteMethod(self.method))
        object.__setattr__(self, "selection", Selection(self.selection))
        has_history = self.table.table_type is TableType.MERGE_ON_READ
        if not has_history and (
            self.keep_versions is not None or self.keep_commits is not None
        ):
            raise ValueError("Only a merge-on-read table has a history to clean.")
        if has_history and self.method is WriteMethod.APPEND:
            raise ValueError("Only a copy-on-write table can be appended to.")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Self:
        """Build the config from parsed JSON, in which `table` and `feed` are nested objects."""
        nested = {
            "table": TableSpec(**settings["table"]),
            "feed": JsonFeed(**settings.get("feed", {})),
        }
        return cls(**{**settings, **nested})
