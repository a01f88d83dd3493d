"""Base class and shared logic for copy-on-write and merge-on-read tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflux.errors import NullKeyError
from lakeflux.functions.columns import ARRIVAL_COL, WINNER_NUMBER_COL, any_null
from lakeflux.operators.bitmaps import exclude_sequence_numbers
from lakeflux.operators.frames import can_be_broadcast, create_empty_df
from lakeflux.operators.merge import precombine
from lakeflux.operators.schema import conform
from lakeflux.tables import catalog
from lakeflux.tables.batch_log import BatchLog
from lakeflux.tables.parquet import ParquetTable
from lakeflux.tables.partitions import Partition, count_by_partition
from lakeflux.tables.spec import TableSpec, WriteMethod, WriteStats
from lakeflux.workspace import Workspace

# Spark estimates the size of key columns from their share of all columns, which can be several times too low.
_KEYS_PER_BROADCAST = 20_000


def _existing_columns(batch: DataFrame, names: Iterable[str]) -> list[str]:
    columns = {name.lower() for name in batch.columns}
    return [name for name in names if name.lower() in columns]


@dataclass(frozen=True)
class DeduplicatedBatch:
    """A batch deduplicated by key, with row counts per partition and the number of rejected null-key rows.

    The rows are materialized in the `scratch` workspace, which exists only for the duration of the write.
    """

    numbered: DataFrame
    count: int
    partitions: Mapping[Partition, int]
    rejected: int
    scratch: Workspace

    @property
    def rows(self) -> DataFrame:
        return self.numbered.drop(WINNER_NUMBER_COL)

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the rows whose sequence number is not in `excluded_df`."""
        return exclude_sequence_numbers(
            self.numbered, excluded_df, WINNER_NUMBER_COL
        ).drop(WINNER_NUMBER_COL)


class KeyedTable(ABC):
    """A table with one current row per key.

    Every write takes an optional `batch_id`. Retrying a batch with the same ID overwrites its
    rejected rows instead of duplicating them.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, files: ParquetTable):
        self.spark = spark
        self.spec = spec
        self.files = files
        self.rejects = (
            BatchLog(spark, spec.rejects_location) if spec.rejects_location else None
        )

    def write(
        self, batch: DataFrame, method: WriteMethod | str, batch_id: str | None = None
    ) -> WriteStats:
        """Write a batch using the given write method."""
        return getattr(self, WriteMethod(method).value)(batch, batch_id)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current snapshot."""

    def read_as(self, schema_ddl: str) -> DataFrame:
        """Return the current snapshot as a consumer sees it, conformed to a DDL schema.

        A registered table is read through the catalog, unless an incomplete rewrite has left both old and new
        files. Missing columns are filled with nulls. The result is empty before the first write.
        """
        schema = StructType.fromDDL(schema_ddl)
        if not self.files.exists():
            return create_empty_df(self.spark, schema)
        if not (self.spec.name and self.files.is_settled()):
            return conform(self.read(), schema)
        self.register()
        return conform(self.spark.table(catalog.identifier(self.spec.name)), schema)

    def count(self) -> int:
        """Return the row count of the current snapshot."""
        return self.read().count() if self.files.exists() else 0

    @abstractmethod
    def upsert(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        """Deduplicate the batch, insert new keys and replace matching rows in full, including with null values."""

    @abstractmethod
    def insert_if_absent(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        """Insert the first row (lowest ordering value) for each key that is not already in the table."""

    @abstractmethod
    def append(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        """Append all rows without matching keys. This is the only write method that duplicates rows on retry."""

    @abstractmethod
    def delete(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        """Delete the rows matching the batch's keys. Null and unmatched keys are ignored.

        If keys are partition-scoped, any partition columns in the batch narrow the match.
        """

    @abstractmethod
    def overwrite_partitions(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        """Deduplicate the batch and overwrite only the partitions present in the result."""

    @abstractmethod
    def overwrite_table(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        """Overwrite the entire table with the deduplicated batch."""

    def sync_catalog(self) -> None:
        """Create or repair the table's catalog entry from storage."""
        self.files.sync_catalog()

    def register(self) -> None:
        """Register an existing table if it is missing from the catalog, e.g. a new session's in-memory catalog."""
        if self.spec.name and not self.spark.catalog.tableExists(
            catalog.identifier(self.spec.name)
        ):
            self.sync_catalog()

    def screen(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> tuple[DataFrame, int]:
        """Quarantine rows with null keys, and return the valid rows and the rejected row count.

        Raises:
            NullKeyError: if any row has a null key and the table has no `rejects_location`.
        """
        has_null_key = any_null(self.spec.keys)
        if batch.filter(has_null_key).isEmpty():
            return batch, 0
        return batch.filter(~has_null_key), self._reject(
            batch.filter(has_null_key), batch_id
        )

    def _reject(self, null_key_df: DataFrame, batch_id: str | None) -> int:
        if self.rejects is None:
            raise NullKeyError(f"Some rows have a null in {', '.join(self.spec.keys)}.")
        return self.rejects.put(null_key_df.hint("rebalance"), batch_id)

    def _conform(self, batch: DataFrame) -> DataFrame:
        return self.files.conform(batch)

    @contextmanager
    def _winners(
        self, batch: DataFrame, batch_id: str | None, lowest: bool = False
    ) -> Iterator[DeduplicatedBatch]:
        """Deduplicate a batch by key and materialize the result so that all later steps see the same rows.

        The input batch is only scanned a second time if this pass finds a null key.
        """
        self.files.publish()
        batch = self._conform(batch)
        has_null_key = any_null(self.spec.keys)
        deduped_df = precombine(
            batch, self.spec.identity, self._batch_order(batch), lowest=lowest
        ).drop(ARRIVAL_COL)
        observation = Observation()
        deduped_df = deduped_df.observe(
            observation,
            F.expr("count(*) AS all"),
            F.count(F.when(has_null_key, 1)).alias("keyless"),
        )
        with Workspace(self.spark, "batch") as workspace:
            valid_df = workspace.materialize(
                deduped_df.filter(~has_null_key).withColumn(
                    WINNER_NUMBER_COL, F.monotonically_increasing_id()
                )
            )
            metrics = observation.get
            rejected_count = (
                self._reject(batch.filter(has_null_key), batch_id)
                if metrics["keyless"]
                else 0
            )
            valid_count = metrics["all"] - metrics["keyless"]
            partition_counts = (
                count_by_partition(valid_df, self.spec.partition_by)
                if self.spec.partition_by
                else {(): valid_count}
            )
            yield DeduplicatedBatch(
                valid_df, valid_count, partition_counts, rejected_count, workspace
            )

    def _are_few(self, deduped: DeduplicatedBatch) -> bool:
        """Return whether the batch is small enough to broadcast its keys."""
        return deduped.count <= _KEYS_PER_BROADCAST and can_be_broadcast(deduped.rows)

    def _batch_order(self, batch: DataFrame) -> list[str]:
        return [
            *self.spec.order_by,
            *_existing_columns(batch, (*self.spec.tie_break, ARRIVAL_COL)),
        ]

    def _delete_columns(self, batch: DataFrame) -> list[str]:
        return list(
            dict.fromkeys(
                [*self.spec.keys, *_existing_columns(batch, self.spec.identity)]
            )
        )
