"""Factory for opening a keyed table from its spec."""

from pyspark.sql import SparkSession

from lakeflux.tables.copy_on_write import CopyOnWriteTable
from lakeflux.tables.keyed import KeyedTable
from lakeflux.tables.merge_on_read import MergeOnReadTable
from lakeflux.tables.spec import TableSpec, TableType


def open_table(spark: SparkSession, spec: TableSpec) -> KeyedTable:
    """Return the table for a spec. The table is created in storage on its first write."""
    if spec.table_type is TableType.MERGE_ON_READ:
        return MergeOnReadTable(spark, spec)
    return CopyOnWriteTable(spark, spec)
