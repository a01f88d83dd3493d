"""Helpers for reading a folder as a stream and running streams with the `availableNow` trigger."""

from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lakeflux import storage
from lakeflux.session import session_settings

Sink = Callable[[DataFrame, int], None]


def file_reader(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Return a recursive file stream reader. The default `maxFileAge` would skip files a week older than the newest."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a folder with an explicit schema, at most `max_files` per batch."""
    return (
        file_reader(spark, max_files)
        .schema(schema)
        .parquet(storage.escape_glob(folder))
    )


def run_available(
    stream: DataFrame,
    sink: Sink,
    checkpoint_location: str,
    output_mode: str = "append",
    settings: Mapping[str, object] | None = None,
) -> None:
    """Write all data available since the last checkpoint to `sink` in micro-batches, then stop.

    After a failure, the last batch is replayed with the same batch ID, so `sink` must be idempotent.
    `settings` apply to this stream only.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    with session_settings(stream.sparkSession, settings or {}):
        query = writer.start(checkpointLocation=checkpoint_location)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stop_before_checkpoint(
    stream: DataFrame, sink: Sink, checkpoint_location: str
) -> None:
    """Write the next batch and stop before the checkpoint commit, to simulate a worst-case failure."""
    written_batch_ids = []

    def write_and_stop(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df, batch_id)
        written_batch_ids.append(batch_id)
        raise InterruptedError(f"Stopped on purpose after writing batch {batch_id}.")

    try:
        run_available(stream, write_and_stop, checkpoint_location)
    except StreamingQueryException:
        if not written_batch_ids:
            raise
