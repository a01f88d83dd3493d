"""Per-run working directories under the cluster's shared checkpoint directory."""

import tempfile
import uuid
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lakeflux import storage
from lakeflux.functions.columns import quote, sql_literal
from lakeflux.session import session_settings

# Intermediate tables are short-lived and fully scanned, so disable the Parquet features that slow down writes.
_FAST_WRITE_OPTIONS = {
    "compression": "lz4_raw",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# By default Parquet checks buffer sizes at most once per 100 rows, and readers load a whole row group at a time.
_LARGE_ROW_WRITE_OPTIONS = {
    **_FAST_WRITE_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    If it is unset, only local sessions fall back to a temporary directory. The session is not modified.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='lakeflux-')}"


class Workspace:
    """A new, uniquely named directory for the tables and intermediate results of one run.

    When used as a context manager, the directory is deleted on exit. Cleanup never touches anything outside
    this directory. With `release_shuffles`, Spark deletes each intermediate table's shuffle files as soon as
    the table is written, instead of waiting for garbage collection.
    """

    def __init__(
        self,
        spark: SparkSession,
        label: str,
        parent: str | None = None,
        release_shuffles: bool = False,
    ):
        self.spark = spark
        self._release_shuffles = release_shuffles
        self._name = f"{label}_{uuid.uuid4().hex}"
        self._root = (
            f"{storage.qualify(spark, parent or shared_folder(spark))}/{self._name}"
        )

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self._root}/{name}"

    def table_name(self, table: str) -> str:
        """Return `database.table` in this run's dedicated database, creating the database if needed."""
        location = sql_literal(self.path("warehouse"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self._name)} LOCATION {location}"
        )
        return f"{self._name}.{table}"

    def scratch(self) -> "Workspace":
        """Return a new nested workspace for the temporary tables of a single step."""
        return Workspace(self.spark, "scratch", self._root, self._release_shuffles)

    def materialize(
        self, rows: DataFrame, name: str | None = None, bulky: bool = False
    ) -> DataFrame:
        """Write `rows` to Parquet and read them back. Set `bulky` if a single row may be megabytes in size.

        The result survives executor loss, is unaffected by later changes to its inputs, and has an on-disk
        size that Spark uses to decide whether to broadcast it.
        """
        location = self.path(name or f"step_{uuid.uuid4().hex}")
        with session_settings(
            rows.sparkSession,
            {_SHUFFLE_CLEANUP_KEY: "true"} if self._release_shuffles else {},
        ):
            rows.write.options(
                **(_LARGE_ROW_WRITE_OPTIONS if bulky else _FAST_WRITE_OPTIONS)
            ).parquet(location)
        return self.spark.read.schema(rows.schema).parquet(
            storage.escape_glob(location)
        )

    def discard(self) -> None:
        """Recursively delete the workspace."""
        file_system, root = storage.resolve(self.spark, self._root)
        file_system.delete(root, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
