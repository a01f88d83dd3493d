"""Checkpointing by file modification time: parsing checkpoints, finding pending files and advancing watermarks.

A checkpoint is a JSON document named by the SHA-256 of its source's path. Its watermark is the
modification time of the newest file processed so far.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.paths import checkpoint_name, is_file, source_id
from lakeflux.functions.text import utc_timestamp, whole_number
from lakeflux.functions.times import to_utc_ntz
from lakeflux.operators.json_objects import JSON_OBJECT_COL, with_json_object
from lakeflux.operators.manifest import match_sources, with_folders
from lakeflux.operators.merge import flag_matching_keys, precombine, anti_join

# The fields of a checkpoint document.
PROCESS_TIME = "process_time"
FILE_NAME = "last_processed_file_name"
POSITION = "last_processed_time_stamp_of_file"
FILE_PATH = "last_processed_file_path"
FOLDER = "last_processed_partition"
# POSITION has second precision. This field is only present if the file's timestamp has fractional seconds.
MICROSECOND = "last_processed_microsecond"


def parse_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Parse checkpoints, adding `watermark`, `file_name`, `file_path`, `folder` and `state` ('ok' or 'unreadable')."""
    body = F.col(JSON_OBJECT_COL)
    microseconds = F.coalesce(whole_number(body[MICROSECOND], 6), F.lit(0))
    parsed = with_json_object(
        checkpoints,
        F.col("body"),
        [POSITION, MICROSECOND, FILE_NAME, FILE_PATH, FOLDER],
    ).select(
        *checkpoints.columns,
        F.timestamp_add(
            "MICROSECOND", microseconds, utc_timestamp(body[POSITION])
        ).alias("watermark"),
        body[FILE_NAME].alias("file_name"),
        body[FILE_PATH].alias("file_path"),
        body[FOLDER].alias("folder"),
    )
    return parsed.withColumn(
        "state", F.when(F.col("watermark").isNull(), "unreadable").otherwise("ok")
    )


def _with_checkpoint_name(sources: DataFrame) -> DataFrame:
    return sources.select(
        "source_path", checkpoint_name(F.col("source_path")).alias("doc_name")
    )


def _join_checkpoints(df: DataFrame, checkpoints: DataFrame) -> DataFrame:
    watermarks = parse_checkpoints(checkpoints).select(
        "doc_name", "state", "watermark", "file_name"
    )
    return df.join(watermarks, "doc_name", "left").fillna({"state": "new"})


def get_source_checkpoints(sources: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return each source's `source_id`, `state` ('new' without a checkpoint), `watermark` and `file_name`."""
    return _join_checkpoints(_with_checkpoint_name(sources), checkpoints).select(
        "source_path",
        source_id(F.col("source_path")).alias("source_id"),
        "state",
        "watermark",
        "file_name",
    )


def _match_source_files(objects: DataFrame, sources: DataFrame) -> DataFrame:
    return match_sources(
        objects.filter(is_file(F.col("path"))), _with_checkpoint_name(sources)
    )


def _is_pending() -> Column:
    return (F.col("state") == "new") | (F.col("last_modified") > F.col("watermark"))


def _pending(
    objects: DataFrame, sources: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    # Join sources and checkpoints separately, so that Spark knows the size of each at planning time.
    return _join_checkpoints(_match_source_files(objects, sources), checkpoints).filter(
        _is_pending()
    )


def pending_files(
    objects: DataFrame, sources: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return the files strictly newer than their source's watermark.

    All files are pending for a new source, and none for a source whose checkpoint is unreadable.
    Already processed files are filtered out before any shuffle.
    """
    return (
        _pending(objects, sources, checkpoints)
        .select("source_path", "path", "last_modified", "size_bytes")
        .distinct()
    )


def backlog(
    objects: DataFrame, sources: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return `get_source_checkpoints` with each source's `pending_files`, `pending_bytes` and `oldest_pending`."""
    totals = (
        pending_files(objects, sources, checkpoints)
        .groupBy("source_path")
        .agg(
            F.count("*").alias("pending_files"),
            F.sum("size_bytes").alias("pending_bytes"),
            F.min("last_modified").alias("oldest_pending"),
        )
    )
    joined = get_source_checkpoints(sources, checkpoints).join(
        totals, "source_path", "left"
    )
    return joined.fillna(0, ["pending_files", "pending_bytes"])


def compare_backlogs(
    objects: DataFrame, sources: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count each source's `pending_before` and `pending_after` for two sets of checkpoints in a single pass.

    `deleted` is true if the source's checkpoint exists in `before` but not in `after`.
    """
    files = _join_checkpoints(_match_source_files(objects, sources), before).select(
        "source_path",
        "doc_name",
        "path",
        "last_modified",
        _is_pending().alias("was_pending"),
    )
    counts = (
        _join_checkpoints(files, after)
        .select("source_path", "path", "was_pending", _is_pending().alias("is_pending"))
        .filter("was_pending OR is_pending")
        .distinct()
        .groupBy("source_path")
        .agg(
            F.count_if("was_pending").alias("pending_before"),
            F.count_if("is_pending").alias("pending_after"),
        )
    )
    deletion_flags = flag_matching_keys(
        _with_checkpoint_name(sources),
        anti_join(before, after, ["doc_name"]),
        ["doc_name"],
        "deleted",
    )
    return deletion_flags.drop("doc_name").join(counts, "source_path", "left").fillna(0)


def next_checkpoints(
    objects: DataFrame, sources: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return a new checkpoint for each source with pending files, advanced to its newest file across all folders."""
    pending = _pending(objects, sources, checkpoints).select(
        "source_path", "last_modified", "path", "object_key"
    )
    latest_files = with_folders(
        precombine(pending, ["source_path"], ["last_modified", "path"])
    )
    truncated_timestamp = F.substring_index(
        F.col("last_modified").cast("string"), ".", 1
    )
    fields = [
        to_utc_ntz(F.current_timestamp()).cast("string").alias(PROCESS_TIME),
        F.col("object_key").alias(FILE_NAME),
        F.concat(truncated_timestamp, F.lit("+00:00")).alias(POSITION),
        F.col("path").alias(FILE_PATH),
        F.col("folder").alias(FOLDER),
    ]
    microseconds = F.expr("int(extract(SECOND FROM last_modified) % 1 * 1000000)")

    def build_body(*extra_fields: Column) -> Column:
        return F.to_json(
            F.struct(*fields, *extra_fields), {"ignoreNullFields": "false"}
        )

    return latest_files.select(
        checkpoint_name(F.col("source_path")).alias("doc_name"),
        F.when(microseconds == 0, build_body())
        .otherwise(build_body(microseconds.alias(MICROSECOND)))
        .alias("body"),
    )
