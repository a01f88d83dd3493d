"""A Parquet table that supports schema evolution and can safely be overwritten with data read from itself."""

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflux import storage
from lakeflux.errors import TableConflictError
from lakeflux.functions.columns import FILE_COL, ROW_INDEX_COL, quote
from lakeflux.operators.frames import create_empty_df
from lakeflux.operators.schema import conform, merge_types
from lakeflux.tables import catalog, partitions
from lakeflux.tables.partitions import Partition
from lakeflux.tables.state import PendingRewrite, TableState
from lakeflux.workspace import Workspace

logger = logging.getLogger(__name__)

_PARALLEL_MOVES = 16
# Above this many partitions, listing the table once is faster than checking each partition directory.
_FOLDERS_TO_PROBE = 20


def count_by_file(located_df: DataFrame, *columns: str) -> Counter[tuple]:
    """Count rows of `ParquetTable.located` by `(file, *columns)`. File names match Spark's file index."""
    counts = located_df.groupBy(FILE_COL, *columns).agg(F.count("*")).collect()
    return Counter({(unquote(file), *values): count for file, *values, count in counts})


class ParquetTable:
    """A table stored in `<location>/data`, with Hive-style partitioning that any Parquet reader supports.

    A rewrite writes its data once to `<location>/staging`, using the final partition layout and codec. Publishing
    only moves files: new files into the table, and superseded files to `<location>/retired`, where they are
    retained. If publishing is interrupted, `read` still returns complete results and the next write finishes it.
    Concurrent writers are not supported.

    Args:
        name: `database.table` to sync on every write, or None to skip catalog registration.
        arrange: apply `partitions.repartition_for_write` before writing, which evaluates the input more than
            once. Disable it if each task writes only a few partitions, or the input is expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        *,
        name: str | None = None,
        compression: str = "snappy",
        arrange: bool = True,
    ):
        self.spark = spark
        self.location = storage.qualify(spark, location)
        self.data_path = f"{self.location}/data"
        self.partition_by = tuple(partition_by)
        self.name = name
        self._compression = compression
        self._arrange = arrange and bool(partition_by)
        self._state_document = storage.VersionedDocument(
            spark, f"{self.location}/state"
        )
        self._staging: Workspace | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: str, name: str | None = None) -> Self:
        """Open an existing table using its stored schema and partitioning."""
        version, text = storage.VersionedDocument(
            spark, f"{storage.qualify(spark, location)}/state"
        ).read()
        if not text:
            raise FileNotFoundError(f"No table has been written to {location}.")
        return cls(
            spark, location, TableState.from_json(text, version).partition_by, name=name
        )

    def exists(self) -> bool:
        return self._state() is not None

    @property
    def schema(self) -> StructType:
        """The table schema; empty before the first write."""
        state = self._state()
        return state.schema if state else StructType()

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        state = self._state()
        if state is None:
            return set()
        if state.pending is None:
            return self._folders()
        return self._folders() - set(state.pending.emptied) | set(state.pending.filled)

    def is_settled(self) -> bool:
        """Return True if no rewrite is pending, so the data directory contains exactly the table's rows."""
        state = self._state()
        return state is None or state.pending is None

    def data_files(
        self, partition_filter: Collection[Partition] | None = None
    ) -> list[str]:
        """List file paths relative to the data directory, optionally filtered by partition."""
        self.publish()
        return self._files(partition_filter)

    def read(self, partition_filter: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        state = self._written_state()
        if state.pending is None:
            return self._scan(
                state, self.data_path, self._folders_to_scan(partition_filter)
            )
        staging_path = f"{self.location}/{state.pending.staged_at}"
        staged = self._files(partition_filter, staging_path)
        published = set(self._files(partition_filter)) - {
            *state.pending.superseded,
            *staged,
        }
        return self._scan(state, self.data_path, sorted(published)).union(
            self._scan(state, staging_path, staged)
        )

    def located(
        self, partition_filter: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like `read`, but add each row's file path (used by `count_by_file`) and row index within that file."""
        self.publish()
        return self._scan(
            self._written_state(),
            self.data_path,
            self._folders_to_scan(partition_filter),
            locate=True,
        )

    def read_files(self, files: Collection[str], locate: bool = False) -> DataFrame:
        """Read the given data files."""
        return self._scan(self._written_state(), self.data_path, sorted(files), locate)

    def read_as(self, schema_ddl: str) -> DataFrame:
        """Read the table with the given DDL schema, even if columns are missing or the table does not exist yet."""
        schema = StructType.fromDDL(schema_ddl)
        return (
            conform(self.read(), schema)
            if self.exists()
            else create_empty_df(self.spark, schema)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Align `df` with the table schema, placing new columns last, and normalize its partition values."""
        return partitions.normalize(
            conform(df, merge_types(self.schema, df.schema)), self.partition_by
        )

    def append(self, df: DataFrame) -> int:
        """Append `df` as new files and return the number of rows written."""
        self.publish()
        df = self.conform(df)
        state = self._state() or self._create(df.schema)
        # Save the evolved schema first, so no file ever contains a column missing from the table schema.
        if (schema := merge_types(state.schema, df.schema)) != state.schema:
            state = self._save(replace(state, schema=schema))
        repartitioned_df, written_partitions = self._arranged(df)
        row_count = self._write(repartitioned_df, self.data_path, "append")
        self._sync(state, written_partitions)
        return row_count

    def overwrite_partitions(self, df: DataFrame) -> int:
        """Atomically overwrite the partitions present in `df` and return the number of rows written."""
        return self.replace_files(None, self._arranged(self.conform(df))[0])

    def rewrite(
        self, df: DataFrame, target_partitions: Collection[Partition] | None = None
    ) -> int:
        """Overwrite the given partitions, or the whole table, and return the number of rows written.

        `df` may be derived from this table and may also add new partitions.
        """
        superseded = self.data_files(target_partitions)
        df = self.conform(df)
        if self.partition_by:
            counts = partitions.count_by_partition(df, self.partition_by)
            if target_partitions is not None and self._files(
                counts.keys() - set(target_partitions)
            ):
                raise ValueError(
                    "Some rows lie in stored partitions outside those that they are to replace."
                )
            df = (
                partitions.repartition_for_write(df, self.partition_by, counts)
                if self._arrange
                else df
            )
        return self.replace_files(superseded, df)

    def replace_files(self, superseded: Collection[str] | None, df: DataFrame) -> int:
        """Atomically replace files with `df`, without repartitioning, and return the number of rows written.

        If `superseded` is None, replace all files in the partitions present in `df`.
        """
        row_count = self.stage(superseded, df)
        self.publish()
        return row_count

    def stage(self, superseded: Collection[str] | None, df: DataFrame) -> int:
        """Run the first phase of `replace_files`. On return, the change is durable and visible to `read`."""
        self.publish()
        df = self.conform(df)
        state = self._state() or self._create(df.schema)
        staging = Workspace(self.spark, "rewrite", f"{self.location}/staging")
        try:
            row_count = self._write(df, staging.path("data"), "errorifexists")
        except BaseException:
            staging.discard()
            raise
        added = self._files(None, staging.path("data")) if row_count else []
        written_partitions = set(map(partitions.of_file, added))
        superseded = (
            self._files(written_partitions) if superseded is None else superseded
        )
        delete_only = (
            set(map(partitions.of_file, superseded)) - written_partitions - {()}
        )
        emptied = delete_only - set(
            map(partitions.of_file, set(self._files(delete_only)) - set(superseded))
        )
        staging_path = staging.path("data").removeprefix(f"{self.location}/")
        pending = PendingRewrite(
            staging_path, added, sorted(superseded), tuple(emptied)
        )
        self._save(
            replace(state, schema=merge_types(state.schema, df.schema), pending=pending)
        )
        self._staging = staging
        return row_count

    def publish(self) -> None:
        """Run the second phase of `replace_files` for this job or an interrupted one. No-op if nothing is staged."""
        state = self._state()
        if state is None or state.pending is None:
            return
        pending = state.pending
        if self._staging is None:
            logger.warning(
                "Finishing an earlier job's rewrite; %s/%s is left.",
                self.location,
                pending.staged_at,
            )
        self._swap_files(
            pending,
            {*pending.filled, *map(partitions.of_file, pending.superseded)}
            - {*pending.emptied},
        )
        self._retire_partitions(pending)
        self._sync(state, pending.filled, pending.emptied)
        self._save(replace(state, pending=None))
        if self._staging is not None:
            self._staging.discard()
            self._staging = None

    def unpublished(self) -> int:
        """Return the number of staged partitions that have not been published."""
        state = self._state()
        return (
            len(state.pending.filled[state.pending.published :])
            if state and state.pending
            else 0
        )

    def publish_some(self, count: int) -> None:
        """Publish the next `count` staged partitions, so a long `publish` can run incrementally."""
        state = self._state()
        if state is None or state.pending is None:
            return
        pending = state.pending
        self._swap_files(
            pending, set(pending.filled[pending.published : pending.published + count])
        )
        self._save(
            replace(
                state, pending=replace(pending, published=pending.published + count)
            )
        )

    def sync_catalog(self) -> None:
        """Create or repair the catalog entry from storage, e.g. for a session with a new catalog."""
        self.publish()
        state = self._state()
        if state is not None:
            self._sync(state, None)

    def _state(self) -> TableState | None:
        version, text = self._state_document.read()
        state = TableState.from_json(text, version) if text else None
        if state is not None and state.partition_by != self.partition_by:
            raise TableConflictError(
                f"The table at {self.location} is partitioned by {state.partition_by}."
            )
        return state

    def _written_state(self) -> TableState:
        if (state := self._state()) is None:
            raise FileNotFoundError(f"No table has been written to {self.location}.")
        return state

    def _save(self, state: TableState) -> TableState:
        return replace(
            state,
            version=self._state_document.write(state.to_json(), after=state.version),
        )

    def _create(self, schema: StructType) -> TableState:
        """Create an empty table. Reject a non-empty data directory so unrelated files are never overwritten."""
        if missing := set(self.partition_by) - set(schema.names):
            raise ValueError(
                f"The rows have no partition column named exactly {min(missing)}."
            )
        if storage.glob(self.spark, self.data_path, "*"):
            raise TableConflictError(
                f"{self.data_path} holds files that were not written as this table."
            )
        if self.name:
            catalog.check_table_location(self.spark, self.name, self.data_path)
        storage.ensure_folder(self.spark, self.data_path)
        return self._save(
            TableState(merge_types(StructType(), schema), self.partition_by)
        )

    def _folders(self) -> set[Partition]:
        if not self.partition_by:
            return {()}
        folders = storage.glob(
            self.spark, self.data_path, "/".join("*=*" for _ in self.partition_by)
        )
        return set(map(partitions.from_folder, folders))

    def _folder(self, values: Partition) -> str:
        return partitions.to_folder(self.partition_by, values)

    def _files(
        self, selected: Collection[Partition] | None, root: str | None = None
    ) -> list[str]:
        root = root or self.data_path
        if selected is not None and len(selected) <= _FOLDERS_TO_PROBE:
            patterns = [
                f"{storage.escape_glob(self._folder(values))}/*.parquet".lstrip("/")
                for values in selected
            ]
            return [
                file
                for pattern in patterns
                for file in storage.glob(self.spark, root, pattern)
            ]
        files = storage.glob(
            self.spark, root, "*=*/" * len(self.partition_by) + "*.parquet"
        )
        target_partitions = set(
            map(partitions.of_file, files) if selected is None else selected
        )
        return [file for file in files if partitions.of_file(file) in target_partitions]

    def _folders_to_scan(self, selected: Collection[Partition] | None) -> list[str]:
        if selected is not None and len(selected) > _FOLDERS_TO_PROBE:
            return [self._folder(values) for values in self._folders() & set(selected)]
        folders = [""] if selected is None else map(self._folder, selected)
        return [
            folder
            for folder in folders
            if storage.exists(self.spark, f"{self.data_path}/{folder}")
        ]

    def _scan(
        self, state: TableState, root: str, paths: Sequence[str], locate: bool = False
    ) -> DataFrame:
        if not paths:
            df = create_empty_df(self.spark, state.schema)
            return (
                df.withColumns(
                    {FILE_COL: F.lit(""), ROW_INDEX_COL: F.lit(0).cast("bigint")}
                )
                if locate
                else df
            )
        with storage.limit_listing_parallelism(self.spark, len(paths)):
            reader = self.spark.read.schema(state.schema).option("basePath", root)
            df = reader.parquet(
                *[storage.escape_glob(f"{root}/{path}") for path in paths]
            )
        columns = list(map(quote, state.schema.names))
        if locate:
            depth = len(self.partition_by) + 1
            metadata = df.metadataColumn("_metadata")
            columns.append(
                F.substring_index(metadata["file_path"], "/", -depth).alias(FILE_COL)
            )
            columns.append(metadata["row_index"].alias(ROW_INDEX_COL))
        return df.select(columns)

    def _arranged(
        self, df: DataFrame
    ) -> tuple[DataFrame, Collection[Partition] | None]:
        """Return `df` repartitioned for writing and its target partitions, or `(df, None)` if disabled."""
        if not self._arrange:
            return df, None
        counts = partitions.count_by_partition(df, self.partition_by)
        return partitions.repartition_for_write(df, self.partition_by, counts), counts

    def _write(self, df: DataFrame, path: str, mode: str) -> int:
        observation = Observation()
        writer = df.observe(observation, F.expr("count(*) AS rows")).write
        writer.parquet(path, mode, list(self.partition_by), self._compression)
        return observation.get["rows"]

    def _move(self, paths: Iterable[str], source: str, target: str) -> None:
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    lambda path: storage.move(
                        self.spark, f"{source}/{path}", f"{target}/{path}"
                    ),
                    paths,
                )
            )

    def _retire(self, paths: Iterable[str], pending: PendingRewrite) -> None:
        self._move(
            paths,
            self.data_path,
            f"{self.location}/retired/{pending.staged_at.removeprefix('staging/')}",
        )

    def _swap_files(
        self, pending: PendingRewrite, selected: Collection[Partition]
    ) -> None:
        added = [file for file in pending.added if partitions.of_file(file) in selected]
        self._move(added, f"{self.location}/{pending.staged_at}", self.data_path)
        self._retire(
            [
                file
                for file in pending.superseded
                if partitions.of_file(file) in selected
            ],
            pending,
        )

    def _retire_partitions(self, pending: PendingRewrite) -> None:
        """Move emptied partition directories to `retired`, so partition discovery does not find them again."""
        if pending.emptied:
            unused = partitions.empty_partition_prefixes(
                pending.emptied, kept=self._folders() - set(pending.emptied)
            )
            self._retire(map(self._folder, unused), pending)

    def _sync(
        self,
        state: TableState,
        added: Collection[Partition] | None,
        dropped: Collection[Partition] = (),
    ) -> None:
        if not self.name:
            return
        is_new = catalog.sync_columns(
            self.spark, self.name, self.data_path, state.schema, self.partition_by
        )
        if self.partition_by and (is_new or added is None):
            catalog.recover_partitions(self.spark, self.name, drop_missing=True)
        elif self.partition_by:
            catalog.alter_partitions(
                self.spark, self.name, self.partition_by, added=added, dropped=dropped
            )
        self.spark.catalog.refreshTable(catalog.identifier(self.name))
