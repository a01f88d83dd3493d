"""Compact the small files produced by appends."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux import storage
from lakeflux.functions.columns import quote
from lakeflux.operators.frames import iter_chunks, create_local_df
from lakeflux.tables.parquet import ParquetTable
from lakeflux.tables.partitions import Partition, of_file, partition_of

DEFAULT_FILE_BYTES = 128 * 1024 * 1024


def _repartition_for_compaction(
    df: DataFrame, partition_by: Sequence[str], file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Distribute each table partition's rows evenly across dedicated tasks, one per target file.

    Rows are salted by their position in the scan, so duplicate rows are also spread evenly.
    """
    task_ranges_df = create_local_df(
        df.sparkSession,
        zip(
            map(list, file_counts),
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        ),
        "_values array<string>, _tasks int, _first_task int",
    )
    salted_df = df.withColumn("_draw", F.xxhash64(F.monotonically_increasing_id()))
    # Safe to broadcast: one row per partition, which is fewer than the number of files in a compaction step.
    assigned_df = salted_df.join(
        F.broadcast(task_ranges_df), partition_of(partition_by) == F.col("_values")
    )
    task_id = (F.col("_first_task") + F.pmod("_draw", "_tasks")).cast("int")
    return assigned_df.repartitionById(sum(file_counts.values()), task_id).select(
        *map(quote, df.columns)
    )


def _compact_files(
    table: ParquetTable, small_files: Sequence[storage.FileEntry], file_bytes: int
) -> None:
    counts, sizes = Counter(), Counter()
    for file in small_files:
        counts[of_file(file.key)] += 1
        sizes[of_file(file.key)] += file.size_bytes
    required_counts = {
        partition: math.ceil(size / file_bytes) for partition, size in sizes.items()
    }
    target_counts = {
        partition: count
        for partition, count in required_counts.items()
        if count < counts[partition]
    }
    if keys := [file.key for file in small_files if of_file(file.key) in target_counts]:
        table.replace_files(
            keys,
            _repartition_for_compaction(
                table.read_files(keys), table.partition_by, target_counts
            ),
        )


def compact(
    table: ParquetTable,
    file_bytes: int = DEFAULT_FILE_BYTES,
    files_per_step: int = 20_000,
) -> DataFrame:
    """Compact files smaller than 75% of `file_bytes` in each partition where this reduces the file count.

    Larger files are neither read nor moved. Each step is a separate rewrite, so an interrupted compaction
    keeps its progress. Returns `files_before` and `files_after` per partition, with partition values as strings.
    """
    table.publish()
    files = sorted(storage.walk(table.spark, table.data_path))
    for small_files in iter_chunks(
        (file for file in files if file.size_bytes < 0.75 * file_bytes), files_per_step
    ):
        _compact_files(table, small_files, file_bytes)
    before = Counter(of_file(file.key) for file in files)
    after = Counter(map(of_file, table.data_files()))
    counts = [
        (*partition, count, after[partition]) for partition, count in before.items()
    ]
    columns = [
        *(f"{quote(name)} string" for name in table.partition_by),
        "files_before bigint",
        "files_after bigint",
    ]
    return create_local_df(table.spark, counts, ", ".join(columns))
