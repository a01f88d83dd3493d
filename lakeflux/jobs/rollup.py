"""Rollup job: register an external table over partitioned files, and write a summary table from it."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from lakeflux.errors import SummaryExistsError
from lakeflux.functions.columns import parse_column_names
from lakeflux.operators.rollup import Rollup
from lakeflux.session import session_settings
from lakeflux.tables import catalog
from lakeflux.tables.parquet import ParquetTable
from lakeflux.tables.partitions import Partition, exclude_partitions

_MAX_SCAN_TASKS = 200_000


@dataclass(frozen=True)
class ExternalTable:
    """A table over externally written Parquet files. `columns` is a DDL list that includes the partition columns."""

    name: str
    location: str
    columns: str
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "partition_by", parse_column_names(self.partition_by))

    def set_up(self, spark: SparkSession) -> None:
        """Register the table if it does not exist, and discover new partitions and files."""
        catalog.declare_external_table(
            spark, self.name, self.location, self.columns, self.partition_by
        )
        if self.partition_by:
            catalog.recover_partitions(spark, self.name)
        else:
            spark.catalog.refreshTable(catalog.identifier(self.name))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table by name, so that the catalog prunes partitions before any directory is listed."""
        return spark.table(catalog.identifier(self.name))


def create_table_as(df: DataFrame, name: str, *, overwrite: bool = False) -> DataFrame:
    """Write a DataFrame as a new table under its database location, register it, and read it back by name.

    Raises:
        SummaryExistsError: if the table exists in the catalog or in storage, and `overwrite` is not set.
        TableConflictError: if the table to overwrite was not created by this function.
    """
    spark = df.sparkSession
    table = ParquetTable(spark, catalog.default_location(spark, name), name=name)
    # A failed initial write leaves an empty table with no catalog entry, which should not block a retry.
    already_exists = spark.catalog.tableExists(catalog.identifier(name)) or (
        table.exists() and not table.read().isEmpty()
    )
    if not already_exists:
        table.append(df)
    elif overwrite:
        table.rewrite(df)
    else:
        raise SummaryExistsError(
            f"The table {name} exists. Ask for an overwrite to replace it."
        )
    return spark.table(catalog.identifier(name))


@dataclass(frozen=True)
class RollupJob:
    """Registers `source`, aggregates it and writes the result to the table `summary_name`.

    Attributes:
        split_bytes: target input size per task; small files are combined and large ones split. Spark
            increases it for a table that would otherwise need more than 200,000 tasks.
    """

    source: ExternalTable
    rollup: Rollup
    summary_name: str
    split_bytes: int = 16 * 1024 * 1024

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Self:
        """Build the job from parsed JSON, in which `source` and `rollup` are nested objects."""
        nested = {
            "source": ExternalTable(**settings["source"]),
            "rollup": Rollup(**settings["rollup"]),
        }
        return cls(**{**settings, **nested})

    def run(self, spark: SparkSession, *, overwrite: bool = False) -> DataFrame:
        """Run the job and return the summary table. An existing summary is replaced only if `overwrite` is set."""
        self.source.set_up(spark)
        split_settings = {
            "spark.sql.files.maxPartitionBytes": self.split_bytes,
            "spark.sql.files.openCostInBytes": self.split_bytes // 32,
            "spark.sql.files.maxPartitionNum": _MAX_SCAN_TASKS,
        }
        with session_settings(spark, split_settings):
            return create_table_as(
                self.rollup.of(self.source.read(spark)),
                self.summary_name,
                overwrite=overwrite,
            )


def refresh_summary(
    source: ParquetTable,
    rollup: Rollup,
    summary: ParquetTable,
    changed: Collection[Partition],
) -> None:
    """Recompute only the groups affected by the changed partitions, without scanning other groups' source rows.

    The rollup must group by partition columns of `source`.
    """
    group_indices = [source.partition_by.index(name) for name in rollup.group_by]

    def get_group_key(partition: Partition) -> Partition:
        return tuple(partition[index] for index in group_indices)

    stale_groups = set(map(get_group_key, changed))
    if stale_groups:
        recomputed_df = rollup.of(
            source.read(
                [
                    partition
                    for partition in source.partitions()
                    if get_group_key(partition) in stale_groups
                ]
            )
        )
        summary.rewrite(
            exclude_partitions(
                summary.read(), rollup.group_by, stale_groups
            ).unionByName(recomputed_df)
        )
