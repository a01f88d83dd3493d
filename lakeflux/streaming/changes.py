"""Idempotent upserts and deduplication for change streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import quote
from lakeflux.operators.frames import cached
from lakeflux.streaming.runner import Sink, run_available
from lakeflux.tables.batch_log import BatchLog
from lakeflux.tables.keyed import KeyedTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_with_history(table: KeyedTable, history: BatchLog) -> Sink:
    """Return a sink that logs each batch's rows with valid keys and upserts them. Both steps are idempotent."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df, _ = table.screen(batch_df, str(batch_id))
            history.put(valid_df, str(batch_id))
            table.upsert(valid_df, str(batch_id))

    return write_batch


def append_distinct(
    stream: DataFrame, output: BatchLog, checkpoint_location: str
) -> None:
    """Deduplicate a stream without a watermark, appending only the first occurrence of each row.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation combines them before the
    shuffle. A row is new if it was first and last seen in the same batch. State grows with the number of
    distinct rows, so it is stored in RocksDB rather than on the heap.
    """
    columns = [quote(name) for name in stream.columns]
    # In a stream, `current_timestamp` is the batch timestamp, which stays the same when a batch is replayed.
    timestamped_df = stream.withColumn("_seen", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_is_new")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.put(batch_df.filter("_is_new").select(columns), str(batch_id))

    run_available(
        flagged_df, write_batch, checkpoint_location, "update", _ROCKSDB_STATE_SETTINGS
    )
