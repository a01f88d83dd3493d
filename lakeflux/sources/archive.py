"""Restore a landing directory from an archive of all its deliveries."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux import storage, task_files
from lakeflux.functions.times import timestamp_ntz_literal
from lakeflux.operators.frames import iter_batches
from lakeflux.operators.merge import precombine
from lakeflux.sources.listing import inventory_lister, list_files

ARCHIVE_COLUMNS = (
    "object_key string, delivery int, last_modified timestamp_ntz, body string"
)


def _repartition_by_file_count(files_df: DataFrame) -> DataFrame:
    """Distribute files across all cores by count, since per-file overhead dominates the cost of small writes."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "object_key"
    )


class RestoredFolder:
    """A directory restored from an archive. Redelivering an object key overwrites its file."""

    def __init__(self, archive_df: DataFrame, folder: str):
        self.path = storage.qualify(archive_df.sparkSession, folder)
        self._archive = archive_df
        self._restored = archive_df.limit(0)
        self._keeps_times = True

    def deliveries(self) -> Iterator[int]:
        """Restore deliveries in order, yielding each delivery number after its files are written."""
        for delivery_no, files_df in iter_batches(self._archive, "delivery"):
            self._write(_repartition_by_file_count(files_df))
            self._restored = self._archive.filter(F.col("delivery") <= delivery_no)
            yield delivery_no

    def restore_latest(self) -> int:
        """Restore the latest version of each file and return the file count."""
        self._restored = self._archive
        return self._write(
            precombine(
                _repartition_by_file_count(self._archive), ["object_key"], ["delivery"]
            )
        )

    def list_files(
        self, spark: SparkSession, folder: str, since: datetime = datetime.min
    ) -> DataFrame:
        """List the files in this directory or one of its subdirectories.

        Object stores set the modification time to the upload time, so on those stores each listed file's
        `last_modified` is taken from the archive instead.
        """
        if self._keeps_times:
            return list_files(spark, folder, since)
        mtimes_df = inventory_lister(self.inventory())(spark, folder).selectExpr(
            "object_key", "last_modified AS known"
        )
        joined_df = list_files(spark, folder).join(mtimes_df, "object_key", "left")
        listing_df = joined_df.withColumn(
            "last_modified", F.coalesce("known", "last_modified")
        ).drop("known")
        return listing_df.filter(F.col("last_modified") >= timestamp_ntz_literal(since))

    def inventory(self) -> DataFrame:
        """Return `path`, `last_modified` and `size_bytes` of the files restored so far, according to the archive."""
        versions_df = self._restored.select(
            F.concat(F.lit(f"{self.path}/"), "object_key").alias("path"),
            "delivery",
            "last_modified",
            F.octet_length("body").cast("bigint").alias("size_bytes"),
        )
        return precombine(versions_df, ["path"], ["delivery"]).drop("delivery")

    def _write(self, files_df: DataFrame) -> int:
        """Write files on the executors, falling back to Hadoop on the driver for operations they cannot perform."""
        spark = files_df.sparkSession
        key = F.col("object_key")
        is_unsafe_path = key.rlike(r"(\A|/)\.{0,2}(/|\z)")
        path_error = F.raise_error(
            F.concat(key, F.lit(" is not a path below the landing folder."))
        )
        path = F.when(is_unsafe_path, path_error).otherwise(
            F.concat(F.lit(f"{self.path}/"), key)
        )
        pending_df = files_df.select(
            path.alias("path"), "last_modified", F.col("body").cast("binary")
        )
        if task_files.is_task_accessible(self.path):
            pending_df = pending_df.mapInArrow(
                task_files.write_files, "path string, last_modified timestamp_ntz"
            )
            if task_files.is_mounted(self.path):
                return pending_df.count()
        file_count = 0
        for file_count, file in enumerate(
            pending_df.toLocalIterator(prefetchPartitions=True), 1
        ):
            if "body" in file:
                storage.write_bytes(spark, file.path, file.body)
            if self._keeps_times:
                self._keeps_times = storage.set_modification_time(
                    spark, file.path, file.last_modified
                )
        return file_count
