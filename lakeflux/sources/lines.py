"""Read listed files as lines with source file metadata.

Each row has its file's `object_key` and `last_modified`, its `line_no` and `line`, and `_arrival`, a struct
that orders lines by modification time, file name and line number. Lines end with LF or CRLF, and a leading
byte-order mark is stripped. Blank lines (only spaces and tabs) are dropped but still count toward `line_no`.

Files of any size are read with Spark's text reader, which splits large files across tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeflux import storage
from lakeflux.errors import UnreadableFileError
from lakeflux.functions.columns import ARRIVAL_COL
from lakeflux.functions.paths import percent_decode, relative_path
from lakeflux.functions.times import to_utc_ntz
from lakeflux.operators.frames import iter_chunks, create_local_df
from lakeflux.session import session_settings
from lakeflux.workspace import Workspace

FILE_ORDER = ("last_modified", "object_key")

_BYTE_ORDER_MARK = "\ufeff"
_PATHS_PER_SCAN = 100_000
_PARALLEL_LOOKUPS = 16
_MIN_PATHS_PER_LOOKUP = 1000
# By default a task reads at most 32 files, regardless of size. A lower open cost allows about a thousand.
MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": 128 * 1024}
# File extensions that Hadoop decompresses automatically.
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)\z"
_READ_COLUMNS = "object_key string, last_modified timestamp_ntz, size_bytes long, block long, line string, serial long"


def _finalize_lines(numbered_df: DataFrame, file_order: Sequence[str]) -> DataFrame:
    non_blank_df = numbered_df.filter(F.btrim("line", F.lit(" \t")) != "")
    return non_blank_df.withColumn(ARRIVAL_COL, F.struct(*file_order, "line_no"))


def split_lines(files: DataFrame, file_order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Split each file's `body` into lines, keeping its other columns."""
    body = F.when(
        F.col("body").startswith(_BYTE_ORDER_MARK), F.substr("body", F.lit(2))
    ).otherwise(F.col("body"))
    line_array = F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")
    lines_df = files.select(
        "*", F.posexplode(line_array).alias("line_no", "line")
    ).drop("body")
    return _finalize_lines(
        lines_df.withColumn("line_no", F.col("line_no").cast("bigint") + 1), file_order
    )


def with_file_columns(text: DataFrame, root: str) -> DataFrame:
    """Add file and block metadata columns to a batch or streaming text scan of files under `root`."""
    path = percent_decode(
        F.regexp_replace("_metadata.file_path", r"\Afile:/+", "file:/")
    )
    return text.select(
        relative_path(path, F.lit(f"{root}/")).alias("object_key"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("last_modified"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def number_lines(
    scans: Iterable[DataFrame], workspace: Workspace, listing: DataFrame | None = None
) -> DataFrame:
    """Assign line numbers to the output of `with_file_columns`. `listing` overrides file modification times.

    Scans are materialized in the workspace sequentially, so each is read once. A task reads its block in order,
    so an increasing ID gives each line's position in the block. Per-block offsets account for the preceding lines.
    """
    scan_dfs = (
        workspace.materialize(
            scan.withColumn("serial", F.monotonically_increasing_id())
        )
        for scan in scans
    )
    with session_settings(workspace.spark, MANY_FILES_PER_TASK):
        raw_df = reduce(
            DataFrame.union,
            scan_dfs,
            create_local_df(workspace.spark, [], _READ_COLUMNS),
        )
    blocks_df = raw_df.groupBy(
        "object_key", "last_modified", "size_bytes", "block"
    ).agg(
        F.min("serial").alias("first"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    if listing is not None:
        listed_df = blocks_df.join(
            listing.selectExpr("object_key", "last_modified AS listed"),
            "object_key",
            "left",
        )
        blocks_df = listed_df.withColumn(
            "last_modified", F.coalesce("listed", "last_modified")
        )
    # A missing trailing LF can only be detected from the file size, which does not work for compressed files.
    overcount = "sum(bytes) OVER (PARTITION BY object_key ORDER BY block) - size_bytes"
    missing_lf = f"{overcount} IN (1, {1 - len(_BYTE_ORDER_MARK.encode())}) AND object_key NOT RLIKE r'{_COMPRESSED}'"
    offsets_df = blocks_df.selectExpr(
        "object_key",
        "block",
        "last_modified",
        "sum(lines) OVER (PARTITION BY object_key ORDER BY block) - lines + 1 - first AS offset",
        f"if({missing_lf} AND block = max(block) OVER (PARTITION BY object_key), first + lines - 1, -1) AS unended",
    )
    ends_in_crlf = F.col("line").endswith("\r") & (F.col("serial") != F.col("unended"))
    joined_df = raw_df.drop("last_modified").join(
        workspace.materialize(offsets_df), ["object_key", "block"]
    )
    line = F.when(ends_in_crlf, F.left("line", F.length("line") - 1)).otherwise(
        F.col("line")
    )
    line_no = (F.col("serial") + F.col("offset")).alias("line_no")
    return _finalize_lines(
        joined_df.select("object_key", "last_modified", line_no, line.alias("line")),
        FILE_ORDER,
    )


def _scan_in_chunks(
    spark: SparkSession, root: str, keys: DataFrame | Iterable[str]
) -> Iterator[DataFrame]:
    """Yield one text scan per chunk of files, to bound the memory needed for their paths."""

    def read_text_files(file_keys: list[str]) -> DataFrame:
        paths = storage.path_list(spark, (f"{root}/{key}" for key in file_keys))
        return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)

    if isinstance(keys, DataFrame):
        keys = (
            key
            for (key,) in keys.select("object_key").toLocalIterator(
                prefetchPartitions=True
            )
        )
    for chunk in iter_chunks(keys, _PATHS_PER_SCAN):
        lookup_batches = iter_chunks(
            chunk, max(math.ceil(len(chunk) / _PARALLEL_LOOKUPS), _MIN_PATHS_PER_LOOKUP)
        )
        with storage.driver_side_listing(spark), ThreadPoolExecutor(
            _PARALLEL_LOOKUPS
        ) as pool:
            text_dfs = list(pool.map(read_text_files, lookup_batches))
        if skipped := len(chunk) - sum(len(df._jdf.inputFiles()) for df in text_dfs):
            raise UnreadableFileError(
                f"Spark would skip {skipped} of the files in {root}: their names are hidden."
            )
        yield reduce(DataFrame.union, [with_file_columns(df, root) for df in text_dfs])


def read_lines(
    folder: str, keys: DataFrame | Iterable[str], workspace: Workspace
) -> DataFrame:
    """Read the given files under `folder` once each. `keys` is an iterable or a DataFrame with `object_key`.

    Returns an empty DataFrame if there are no keys.

    Raises:
        AnalysisException: if a file is missing.
        UnreadableFileError: if a file name starts with `_` or `.`, which Spark's readers silently skip.
    """
    spark = workspace.spark
    unique_keys = (
        keys.select("object_key").distinct()
        if isinstance(keys, DataFrame)
        else dict.fromkeys(keys)
    )
    return number_lines(
        _scan_in_chunks(spark, storage.qualify(spark, folder), unique_keys), workspace
    )


@dataclass(frozen=True)
class FileBatch:
    """A batch of files under `root`, with a snapshot of their listing, the file count and the newest file."""

    root: str
    listing: DataFrame
    count: int
    newest: Row | None
    workspace: Workspace

    @classmethod
    def of(cls, folder: str, listing: DataFrame, workspace: Workspace) -> Self:
        """Snapshot a listing of `folder` so that files arriving later are excluded from the batch.

        Empty or in-memory listings do not need to be materialized.
        """
        root = storage.qualify(workspace.spark, folder)
        if listing.isEmpty():
            return cls(root, listing.limit(0), 0, None, workspace)
        snapshot_df = (
            listing.coalesce(1) if listing.isLocal() else workspace.materialize(listing)
        )
        return cls(
            root,
            snapshot_df,
            *snapshot_df.agg(F.count("*"), F.max(F.struct(*FILE_ORDER))).first(),
            workspace,
        )

    def lines(self) -> DataFrame:
        """Read the lines of only the files in this batch."""
        scans = _scan_in_chunks(
            self.workspace.spark, self.root, self.listing.filter("size_bytes > 0")
        )
        return number_lines(scans, self.workspace, self.listing)
