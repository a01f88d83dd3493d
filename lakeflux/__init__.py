"""Incremental ingestion into keyed Parquet tables, and rollups over them, using only PySpark."""

from lakeflux.jobs.config import IngestConfig
from lakeflux.jobs.rollup import ExternalTable, RollupJob
from lakeflux.jobs.summary import MaintainedSummary
from lakeflux.jobs.timeline import Timeline
from lakeflux.operators.rollup import Rollup
from lakeflux.session import build_session
from lakeflux.sources.checkpoint import CheckpointStore
from lakeflux.sources.incremental import Selection
from lakeflux.sources.json_feed import JsonFeed
from lakeflux.tables.copy_on_write import CopyOnWriteTable
from lakeflux.tables.factory import open_table
from lakeflux.tables.merge_on_read import MergeOnReadTable
from lakeflux.tables.parquet import ParquetTable
from lakeflux.tables.spec import (
    KeyScope,
    OnMatch,
    TableSpec,
    TableType,
    WriteMethod,
    WriteStats,
)

__all__ = [
    "CheckpointStore",
    "CopyOnWriteTable",
    "ExternalTable",
    "IngestConfig",
    "JsonFeed",
    "KeyScope",
    "MaintainedSummary",
    "MergeOnReadTable",
    "OnMatch",
    "ParquetTable",
    "Rollup",
    "RollupJob",
    "Selection",
    "TableSpec",
    "TableType",
    "Timeline",
    "WriteMethod",
    "WriteStats",
    "build_session",
    "open_table",
]
