"""Catalog entries for Parquet folders. Only Spark SQL is used, so Hive support is not needed."""

import json
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflux import storage
from lakeflux.errors import TableConflictError
from lakeflux.functions.columns import column, quote, quote_identifiers, sql_literal
from lakeflux.tables import partitions
from lakeflux.tables.partitions import Partition

_PARTITIONS_PER_STATEMENT = 500


def identifier(name: str) -> str:
    """Return `table` or `database.table` as a quoted SQL identifier."""
    return ".".join(map(quote, name.split(".")))


def create_database_of(spark: SparkSession, name: str) -> None:
    """Create the database in `database.table` if it does not exist."""
    database = name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}")


def default_location(spark: SparkSession, name: str) -> str:
    """Return a table's default location within its database, creating the database if needed."""
    create_database_of(spark, name)
    database, _, table = name.rpartition(".")
    uri = spark.catalog.getDatabase(
        identifier(database or spark.catalog.currentDatabase())
    ).locationUri
    return f"{unquote(uri)}/{table.lower()}"


def declare_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema_ddl: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register an external table over existing Parquet files, unless it exists. No files are read or copied.

    `schema_ddl` must include the partition columns. A partitioned table returns no rows until
    `recover_partitions` has run.
    """
    create_database_of(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({quote_identifiers(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {identifier(name)} ({schema_ddl}) USING parquet {partition_clause}"
        f" LOCATION {sql_literal(storage.qualify(spark, location))}"
    )


def recover_partitions(
    spark: SparkSession, name: str, *, drop_missing: bool = False
) -> None:
    """Register the partitions found in storage, and refresh the table to pick up new files in existing partitions."""
    spark.sql(
        f"MSCK REPAIR TABLE {identifier(name)} {'SYNC' if drop_missing else 'ADD'} PARTITIONS"
    )
    spark.catalog.refreshTable(identifier(name))


def list_partitions(
    spark: SparkSession, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return the partitions currently registered in the catalog, with one string column per partition column."""
    partitions_df = spark.sql(f"SHOW PARTITIONS {identifier(name)}")
    return partitions_df.select(
        partitions.folder_columns(F.col("partition"), partition_by)
    )


def profile_columns(spark: SparkSession, name: str) -> DataFrame:
    """Profile each column of a catalog table in a single scan, reading the table by name.

    Returns `column_name`, `data_type`, `partition_level` (1-based), `table_rows`, `filled` (non-null count)
    and `partition_values` (distinct count, for partition columns only).
    """
    catalog_cols = spark.catalog.listColumns(identifier(name))
    df = spark.table(identifier(name))
    partition_cols = [col.name for col in catalog_cols if col.isPartition]
    non_null_counts = F.array(*[F.count(column(col.name)) for col in catalog_cols])
    stats_df = df.groupBy(*map(quote, partition_cols)).agg(
        F.count("*").alias("_rows"), non_null_counts.alias("_filled")
    )

    def profile_column(index: int) -> Column:
        col = catalog_cols[index]
        level = partition_cols.index(col.name) + 1 if col.isPartition else None
        distinct_count = (
            F.count_distinct(column(col.name)) if col.isPartition else F.lit(None)
        )
        return F.struct(
            F.lit(col.name).alias("column_name"),
            F.lit(col.dataType).alias("data_type"),
            F.lit(level).cast("int").alias("partition_level"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("table_rows"),
            F.coalesce(F.sum(F.col("_filled")[index]), F.lit(0)).alias("filled"),
            distinct_count.cast("bigint").alias("partition_values"),
        )

    profiles = F.array(*map(profile_column, range(len(catalog_cols))))
    return stats_df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def check_table_location(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether the table exists. Raise `TableConflictError` if it exists but is not external at `location`."""
    if not spark.catalog.tableExists(identifier(name)):
        return False
    [(description,)] = spark.sql(
        f"DESCRIBE TABLE EXTENDED {identifier(name)} AS JSON"
    ).collect()
    entry = json.loads(description)
    if entry["type"] != "EXTERNAL" or storage.qualify(
        spark, entry["location"]
    ) != storage.qualify(spark, location):
        raise TableConflictError(
            f"{name} is in the catalog, but not as the external table at {location}."
        )
    return True


def sync_columns(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> bool:
    """Create a table's catalog entry or update its schema. Return whether the entry was created or recreated."""
    if check_table_location(spark, name, location):
        catalog_types = _column_types(spark.table(identifier(name)).schema)
        if catalog_types.items() <= _column_types(schema).items():
            new_columns = StructType(
                [field for field in schema if field.name.lower() not in catalog_types]
            )
            if new_columns.fields:
                spark.sql(
                    f"ALTER TABLE {identifier(name)} ADD COLUMNS ({new_columns.toDDL()})"
                )
            return False
        # Nested fields cannot be added to a Parquet table's catalog entry. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {identifier(name)}")
    declare_external_table(spark, name, location, schema.toDDL(), partition_by)
    return True


def alter_partitions(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    added: Collection[Partition],
    dropped: Collection[Partition],
) -> None:
    """Add and drop the given partitions of an external table without listing its other partitions."""
    for action, separator, changed in (
        ("ADD IF NOT EXISTS", " ", added),
        ("DROP IF EXISTS", ", ", dropped),
    ):
        clauses = [partitions.to_sql(partition_by, partition) for partition in changed]
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            partition_specs = separator.join(
                clauses[start : start + _PARTITIONS_PER_STATEMENT]
            )
            spark.sql(f"ALTER TABLE {identifier(name)} {action} {partition_specs}")
