"""Streaming version of the ingest job, using a Spark checkpoint instead of a modification-time watermark."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeflux import storage
from lakeflux.jobs.config import IngestConfig
from lakeflux.jobs.loader import BatchLoader
from lakeflux.session import session_settings
from lakeflux.sources.archive import ARCHIVE_COLUMNS
from lakeflux.sources.checkpoint import source_key
from lakeflux.sources.lines import (
    FILE_ORDER,
    MANY_FILES_PER_TASK,
    number_lines,
    split_lines,
    with_file_columns,
)
from lakeflux.sources.listing import Lister
from lakeflux.streaming.runner import file_reader, parquet_stream, run_available
from lakeflux.workspace import Workspace

ToLines = Callable[[DataFrame, Workspace], DataFrame]


def _load_available(stream: DataFrame, config: IngestConfig, to_lines: ToLines) -> None:
    loader = BatchLoader(stream.sparkSession, config)
    source = source_key(config.source)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(stream.sparkSession, "lines") as workspace:
            loader.load(
                to_lines(batch_df, workspace), batch_id=f"{source}-stream-{batch_id}"
            )

    run_available(stream, load_batch, f"{config.checkpoint_location}/{source}/stream")


def ingest_folder(
    spark: SparkSession, config: IngestConfig, lister: Lister | None = None
) -> None:
    """Load the JSON files in `config.source` that this stream has not processed yet.

    Files are tracked by path: late files are read regardless of modification time, but overwritten files are not
    reprocessed. Spark also keeps all paths on the driver, so prefer `IngestJob` for many millions of files.
    Within a batch, newer files take precedence. If given, `lister` overrides the modification times from storage.
    """
    root = storage.qualify(spark, config.source)
    text_df = file_reader(spark, config.max_files).text(
        storage.escape_glob(root), lineSep="\n"
    )

    def to_lines(batch_df: DataFrame, workspace: Workspace) -> DataFrame:
        return number_lines(
            [batch_df], workspace, lister(spark, root, datetime.min) if lister else None
        )

    # Apply these settings here because Spark lists a batch's files and assigns them to tasks before calling the sink.
    with storage.limit_listing_parallelism(spark), session_settings(
        spark, MANY_FILES_PER_TASK
    ):
        _load_available(with_file_columns(text_df, root), config, to_lines)


def ingest_archive(spark: SparkSession, config: IngestConfig) -> None:
    """Load new rows from the Parquet archive of delivered files in `config.source`, including overwritten files.

    The first field of `_arrival` is `delivery`. To make the result independent of batch order, persist it
    through the transform and use it as the table's ordering column when matching rows.
    """
    files_df = parquet_stream(spark, config.source, ARCHIVE_COLUMNS, config.max_files)
    _load_available(
        files_df,
        config,
        lambda batch_df, _: split_lines(batch_df, ("delivery", *FILE_ORDER)),
    )
