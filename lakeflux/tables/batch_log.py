"""An append-only table with idempotent batch writes, used for quarantines, change history and stream output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.tables.parquet import ParquetTable

LOG_BATCH = "log_batch"


class BatchLog:
    """A table partitioned by `log_batch`, so a replayed batch overwrites its partition instead of adding duplicates."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = ParquetTable(spark, location, [LOG_BATCH], arrange=False)

    def put(self, df: DataFrame, batch_id: str | None = None) -> int:
        """Write one batch and return its row count. Without a `batch_id`, the rows are always appended."""
        return self.table.overwrite_partitions(
            df.withColumn(LOG_BATCH, F.lit(batch_id or uuid.uuid4().hex))
        )
