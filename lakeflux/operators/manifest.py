"""Matching object store inventory entries to sources by path prefix.

An inventory has `bucket_name`, `object_key`, `last_modified` and `size_bytes`, and may contain duplicate
entries. A source is a `source_path` with a trailing slash; sources may be nested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.paths import first_folder, is_file, relative_path
from lakeflux.operators.frames import iter_distinct_values
from lakeflux.operators.ranking import add_row_number
from lakeflux.workspace import Workspace


def with_paths(inventory: DataFrame, scheme: str = "s3") -> DataFrame:
    """Add each object's full `path`."""
    return inventory.withColumn(
        "path", F.concat(F.lit(f"{scheme}://"), "bucket_name", F.lit("/"), "object_key")
    )


def _extract_path_prefixes(sources: DataFrame) -> list[Column]:
    """Return the prefix of `path` at each of the few distinct source depths, or null if the path is shallower.

    Using these prefixes as join keys allows an equi-join, where prefix matching would need a nested loop join.
    """
    depths = sources.select((F.size(F.split("source_path", "/")) - 1).alias("depth"))
    prefixes = [
        F.concat(F.substring_index("path", "/", depth), F.lit("/"))
        for depth in iter_distinct_values(depths, "depth")
    ]
    return [F.when(F.col("path").startswith(prefix), prefix) for prefix in prefixes]


def match_sources(objects: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each object to every source whose path is a literal prefix of its `path`."""
    prefix = F.explode(F.array(*_extract_path_prefixes(sources)).cast("array<string>"))
    return objects.withColumn("source_path", prefix).join(sources, "source_path")


def find_unmatched_objects(objects: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the objects that are not under any source path."""
    for prefix in _extract_path_prefixes(sources):
        objects = objects.join(
            sources.select("source_path"), prefix == F.col("source_path"), "left_anti"
        )
    return objects


def with_folders(matched: DataFrame) -> DataFrame:
    """Add each object's `relative_path` within its source and its first-level `folder`, null at top level."""
    with_relative_path = matched.withColumn(
        "relative_path", relative_path(F.col("path"), F.col("source_path"))
    )
    return with_relative_path.withColumn("folder", first_folder(F.col("relative_path")))


def _distinct_objects(objects: DataFrame, sources: DataFrame) -> DataFrame:
    return (
        match_sources(objects, sources)
        .select("source_path", "path", "last_modified", "size_bytes")
        .distinct()
    )


def get_source_files(objects: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `source_path`, `path`, `last_modified` and `size_bytes`, with one row per source and file."""
    return _distinct_objects(objects, sources).filter(is_file(F.col("path")))


def aggregate_by_folder(objects: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `files`, `total_bytes` and `newest` per first-level folder.

    Empty folders are included if they have a directory marker.
    """
    is_file_entry = is_file(F.col("path"))
    return (
        with_folders(_distinct_objects(objects, sources))
        .filter(F.col("folder").isNotNull())
        .groupBy("source_path", "folder")
        .agg(
            F.count_if(is_file_entry).alias("files"),
            F.sum(F.when(is_file_entry, F.col("size_bytes")).otherwise(0)).alias(
                "total_bytes"
            ),
            F.max(F.when(is_file_entry, F.col("last_modified"))).alias("newest"),
        )
    )


def with_processing_order(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Add `oldest_first` and `newest_first` row numbers per source. Ties are broken by ascending path."""
    ranked = add_row_number(
        files, ["source_path"], ["last_modified", "path"], "oldest_first", workspace
    )
    return add_row_number(
        ranked,
        ["source_path"],
        [F.desc("last_modified"), "oldest_first"],
        "newest_first",
        workspace,
    )
