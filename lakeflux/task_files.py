"""Executor-side file I/O for formats that Spark has no writer for.

This module is pickled by value with each task and has no lakeflux imports, so executors need only PyArrow.
"""

import os
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URI schemes backed by a PyArrow file system.
_SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")


def is_task_accessible(location: str) -> bool:
    """Return whether tasks can open a qualified location directly, without Hadoop."""
    return location.partition(":")[0] in _SCHEMES


def is_mounted(location: str) -> bool:
    """Return whether a location is on a local or mounted file system, where tasks can set file timestamps."""
    return location.startswith("file:")


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified location such as `s3a://bucket/raw` to a file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    file_system, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority}/"
    )
    return file_system, base_path.rstrip("/") + path


def open_file(location: str) -> pa.NativeFile:
    """Open an input stream, decompressing automatically based on the file extension."""
    file_system, path = resolve_file_system(location)
    return file_system.open_input_stream(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so task failures and retries are safe."""
    file_system, path = resolve_file_system(location)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def write_files(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each `body` to its `path` and yield the other columns. Apply `last_modified` on mounted file systems."""
    for batch in files:
        timestamps = batch["last_modified"].cast(pa.int64()).to_pylist()
        for path, mtime_us, body in zip(
            batch["path"].to_pylist(), timestamps, batch["body"]
        ):
            with create_file(path) as stream:
                stream.write(body.as_buffer())
            if is_mounted(path):
                os.utime(
                    resolve_file_system(path)[1], ns=(mtime_us * 1000, mtime_us * 1000)
                )
        yield batch.drop_columns("body")
