"""Multi-source monitoring jobs based on the object store inventory and saved checkpoints."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.functions.paths import checkpoint_name, is_file
from lakeflux.operators import manifest, progress
from lakeflux.plans.datasets import load
from lakeflux.sources.checkpoint import CheckpointStore
from lakeflux.workspace import Workspace

logger = logging.getLogger(__name__)


def _load_objects_and_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return manifest.with_paths(load(spark, data_dir, "object_listing")), load(
        spark, data_dir, "ingest_sources"
    )


def _checkpoint_store(workspace: Workspace, data_dir: str) -> CheckpointStore:
    store = CheckpointStore(workspace.spark, workspace.path("checkpoints"))
    store.save(load(workspace.spark, data_dir, "checkpoint_docs"))
    return store


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the files under each source prefix, with their folder, modification time and size."""
    files = manifest.with_folders(
        manifest.get_source_files(*_load_objects_and_sources(spark, data_dir))
    )
    return files.select(
        "source_path", "path", "relative_path", "folder", "last_modified", "size_bytes"
    )


def source_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level folders of each source, with their file count and total size."""
    return manifest.aggregate_by_folder(*_load_objects_and_sources(spark, data_dir))


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's files for processing by modification time, both oldest first and newest first."""
    files = manifest.get_source_files(*_load_objects_and_sources(spark, data_dir)).drop(
        "size_bytes"
    )
    return manifest.with_processing_order(files, Workspace(spark, "order_files"))


def unwatched_files(
    spark: SparkSession, data_dir: str, folder_levels: int = 2
) -> DataFrame:
    """Aggregate the files that match no source, and so are never ingested, by bucket and folder prefix."""
    objects, sources = _load_objects_and_sources(spark, data_dir)
    files = (
        manifest.find_unmatched_objects(objects.filter(is_file(F.col("path"))), sources)
        .drop("path")
        .distinct()
    )
    prefix = F.regexp_extract("object_key", rf"\A([^/]*/){{0,{folder_levels}}}", 0)
    return files.groupBy("bucket_name", prefix.alias("prefix")).agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("last_modified").alias("newest"),
    )


def modified_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files modified after their source's checkpoint, logging a warning for unreadable checkpoints."""
    objects, sources = _load_objects_and_sources(spark, data_dir)
    checkpoint_docs = load(spark, data_dir, "checkpoint_docs")
    unreadable = progress.get_source_checkpoints(sources, checkpoint_docs).filter(
        F.col("state") == "unreadable"
    )
    for (source_path,) in unreadable.select("source_path").toLocalIterator():
        logger.warning(
            "The checkpoint of %s is unreadable, so none of its files are selected.",
            source_path,
        )
    return progress.pending_files(objects, sources, checkpoint_docs).drop("size_bytes")


def source_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's watermark and its backlog of pending files."""
    checkpoint_docs = load(spark, data_dir, "checkpoint_docs")
    return progress.backlog(
        *_load_objects_and_sources(spark, data_dir), checkpoint_docs
    ).drop("file_name")


def commit_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each source's checkpoint to its latest pending file and return the updated checkpoints."""
    workspace = Workspace(spark, "commit_progress")
    objects, sources = _load_objects_and_sources(spark, data_dir)
    store = _checkpoint_store(workspace, data_dir)
    new_checkpoints = workspace.materialize(
        progress.next_checkpoints(objects, sources, store.documents())
    )
    store.save(new_checkpoints)
    committed = progress.parse_checkpoints(
        store.documents().join(new_checkpoints, "doc_name", "left_semi")
    )
    return committed.join(
        sources, F.col("doc_name") == checkpoint_name(F.col("source_path"))
    ).select("source_path", "doc_name", "watermark", "file_name", "file_path", "folder")


def reset_progress(
    spark: SparkSession, data_dir: str, target_table: str = "tbl_orders"
) -> DataFrame:
    """Delete the source checkpoints for `target_table` and return pending file counts before and after."""
    objects, sources = _load_objects_and_sources(spark, data_dir)
    store = _checkpoint_store(Workspace(spark, "reset_progress"), data_dir)
    store.reset(sources.filter(F.col("target_table") == target_table))
    return progress.compare_backlogs(
        objects, sources, load(spark, data_dir, "checkpoint_docs"), store.documents()
    )
