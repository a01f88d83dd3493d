"""Lightweight metadata operations on any file system in the cluster's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from lakeflux.errors import ConcurrentWriteError
from lakeflux.session import session_settings

EPOCH = datetime(1970, 1, 1)

# Matches the output of Hadoop's `FileStatus.toString()`.
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(\w+:.*); isDirectory=false; length=(\d+);.*?; modification_time=(-?\d+);",
    re.DOTALL,
)
_STATUSES_PER_CALL = 20_000
_IGNORE_LOCALITY_SETTINGS = {"spark.sql.sources.ignoreDataLocality": "true"}


class FileEntry(NamedTuple):
    """A file's path relative to the listed folder, its modification time in UTC, and its size."""

    key: str
    last_modified: datetime
    size_bytes: int


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, name)


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path of a location."""
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, location: str) -> str:
    """Return a location as an absolute path with its scheme and without a trailing slash."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a location, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def path_list(spark: SparkSession, locations: Iterable[str]) -> JavaObject:
    """Return a Java list of glob-escaped paths for a reader. A Python list would cost one Py4J call per path."""
    patterns = _java_class(spark, "java.util.StringTokenizer")(
        escape_glob("\0".join(locations)), "\0"
    )
    return _java_class(spark, "java.util.Collections").list(patterns)


def limit_listing_parallelism(
    spark: SparkSession, paths: int | None = None
) -> AbstractContextManager:
    """Limit file listing to one task per core. By default Spark starts one task per path."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    return session_settings(spark, settings if paths is None or paths > 1 else {})


def driver_side_listing(spark: SparkSession) -> AbstractContextManager:
    """Make Spark list paths in the calling driver thread. Listing tasks would return about 0.5 KB per path."""
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": 2**31 - 1}
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def ensure_folder(spark: SparkSession, location: str) -> None:
    file_system, path = resolve(spark, location)
    file_system.mkdirs(path)


def create_new_folder(spark: SparkSession, location: str) -> str:
    """Create a folder that must not exist yet, and return its qualified location."""
    if exists(spark, location):
        raise FileExistsError(location)
    ensure_folder(spark, location)
    return qualify(spark, location)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to `folder`, that match a pattern such as `year=*/month=*`."""
    file_system, path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = file_system.globStatus(path)
    if not statuses:
        return []
    # Join the paths in the JVM to fetch them all in a single Py4J call.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    objects = spark.sparkContext._gateway.new_array(
        _java_class(spark, "java.lang.Object"), len(paths)
    )
    _java_class(spark, "java.lang.System").arraycopy(paths, 0, objects, 0, len(paths))
    joined = _java_class(spark, "org.apache.commons.lang3.StringUtils").join(
        objects, "\0"
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(matched_path.split("/")[-depth:])
        for matched_path in joined.split("\0")
    )


def walk(
    spark: SparkSession, folder: str, since: datetime = datetime.min
) -> Iterator[FileEntry]:
    """Recursively yield the files in a folder using Spark's file index. A missing folder yields nothing.

    The index lists large trees in parallel. It is queried directly because a scan would skip empty files and
    make an extra storage request for each remaining file. The index filters out files modified before `since`.
    """
    root = qualify(spark, folder)
    if not exists(spark, root):
        return
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, timeZone="UTC"
    )
    if since > datetime.min:
        reader = reader.option(
            "modifiedAfter", (since - timedelta.resolution).isoformat()
        )
    with session_settings(spark, _IGNORE_LOCALITY_SETTINGS):
        files_df = reader.load(escape_glob(root))
    pages = (
        files_df._jdf.queryExecution()
        .analyzed()
        .relation()
        .location()
        .allFiles()
        .grouped(_STATUSES_PER_CALL)
    )
    while pages.hasNext():
        for path, size, mtime_ms in _parse_file_statuses(pages.next()):
            yield FileEntry(
                path.removeprefix(f"{root}/"),
                EPOCH + timedelta(milliseconds=int(mtime_ms)),
                int(size),
            )


def _parse_file_statuses(statuses: JavaObject) -> Iterator[tuple]:
    """Yield the path, size and modification time of each Hadoop `FileStatus`.

    Their string forms are fetched in a single Py4J call. Getters are only used if a string cannot be parsed.
    """
    for index, status_str in enumerate(statuses.mkString("\0").split("\0")):
        if match := _FILE_STATUS_PATTERN.search(status_str):
            yield match.groups()
        else:
            status = statuses.apply(index)
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The move is idempotent, so an interrupted job can safely retry it."""
    file_system, source_path = resolve(spark, source)
    target_path = _java_class(spark, "org.apache.hadoop.fs.Path")(target)
    if file_system.exists(source_path):
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(source_path, target_path):
            raise OSError(f"{source} could not be moved to {target}.")
    elif not file_system.exists(target_path):
        raise FileNotFoundError(source)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    file_system, path = resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    return read_bytes(spark, location).decode("utf-8")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = resolve(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, location: str, time: datetime) -> bool:
    """Set a file's modification time (UTC) and return whether it took effect. Object stores ignore the change."""
    file_system, path = resolve(spark, location)
    mtime_ms = (time - EPOCH) // timedelta(milliseconds=1)
    file_system.setTimes(path, mtime_ms, -1)
    return file_system.getFileStatus(path).getModificationTime() == mtime_ms


def _write_temp_file(spark: SparkSession, location: str, text: str) -> JavaObject:
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_location, text.encode("utf-8"))
    return _java_class(spark, "org.apache.hadoop.fs.Path")(temp_location)


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, path = resolve(spark, location)
    temp_path = _write_temp_file(spark, location, text)
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def replace_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create or overwrite a small text file, so readers never see a partial write."""
    file_system, path = resolve(spark, location)
    temp_path = _write_temp_file(spark, location, text)
    if not file_system.exists(path):
        if not file_system.rename(temp_path, path):
            raise OSError(f"{location} could not be written.")
        return
    # Only Hadoop's newer FileContext API can rename over an existing file.
    rename_enum = _java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _java_class(spark, "org.apache.hadoop.fs.FileContext").getFileContext(
        path.toUri(), file_system.getConf()
    )
    context.rename(temp_path, path, options)


class VersionedDocument:
    """A small text document stored in a folder as immutable, numbered versions. The highest version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._latest = (0, "")

    def read(self) -> tuple[int, str]:
        """Return the current version and its text, or 0 and an empty string before the first write."""
        cached_version = self._latest[0]
        needs_refresh = not cached_version or exists(
            self._spark, self._file(cached_version + 1)
        )
        if needs_refresh and (file_names := glob(self._spark, self._folder, "*.json")):
            version = int(file_names[-1].removesuffix(".json"))
            self._latest = (version, read_text(self._spark, self._file(version)))
        return self._latest

    def write(self, text: str, after: int) -> int:
        """Write the next version and return its number. `after` is the version the caller last read.

        Raises:
            ConcurrentWriteError: if another job has already written the next version.
        """
        try:
            create_text(self._spark, self._file(after + 1), text)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job has changed {self._folder} in the meantime."
            ) from error
        self._latest = (after + 1, text)
        return after + 1

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
