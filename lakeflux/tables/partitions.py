"""Helpers for partition values as columns, Hive-style `name=value` directories and SQL clauses."""

import math
import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import column, quote, sql_literal
from lakeflux.functions.paths import percent_decode
from lakeflux.operators.frames import collect_bounded, create_local_df

# One string value per partition column. An unpartitioned table has the single partition `()`.
Partition = tuple[str | None, ...]

MAX_PARTITIONS = 200_000

_LARGE_PARTITION_FRACTION = 1 / 10
_LARGE_PARTITION_ROWS = 50_000
_ROWS_PER_TASK = 1_000_000

# The null placeholder and the characters that are percent-encoded in Hive-style directory names.
_NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def normalize(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Convert empty partition values to null, as a write would, so they match stored rows."""
    partition_cols = {name.lower() for name in partition_by}
    string_cols = [
        name
        for name, data_type in df.dtypes
        if name.lower() in partition_cols and data_type == "string"
    ]
    exprs = {
        name: F.expr(f"if({quote(name)} IN ('', '{_NULL_VALUE}'), NULL, {quote(name)})")
        for name in string_cols
    }
    return df.withColumns(exprs) if exprs else df


def partition_of(partition_by: Sequence[str]) -> Column:
    """Return a row's `Partition` as an array."""
    values = ", ".join(f"CAST({quote(name)} AS STRING)" for name in partition_by)
    return F.expr(f"CAST(array({values}) AS ARRAY<STRING>)")


def count_by_partition(
    df: DataFrame, partition_by: Sequence[str]
) -> Counter[Partition]:
    """Count rows per partition."""
    counts_df = df.groupBy(*map(quote, partition_by)).agg(F.count("*").alias("_rows"))
    rows = collect_bounded(
        counts_df.select(partition_of(partition_by), "_rows"),
        MAX_PARTITIONS,
        "partitions",
    )
    return Counter({tuple(values): count for values, count in rows})


def _repartition_by_columns(
    df: DataFrame, partition_by: Sequence[str], counts: Collection[int]
) -> DataFrame:
    partition_cols = [column(name) for name in partition_by]
    if max(counts) >= _LARGE_PARTITION_ROWS:
        # AQE coalesces small shuffle partitions and splits large ones.
        return df.hint("rebalance", *partition_cols)
    # AQE coalesces by byte size, which here would leave a single task writing many small files.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min(parallelism, len(counts)), math.ceil(sum(counts) / _ROWS_PER_TASK)),
        *partition_cols,
    )


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], counts: Mapping[Partition, int]
) -> DataFrame:
    """Repartition `df` to limit the number of files per partition while avoiding task skew.

    The few large partitions produce well-sized files from every task, so they skip the shuffle.
    The remaining rows are shuffled by the partition columns.
    """
    if not partition_by or len(counts) < 2:
        return df
    threshold = max(
        sum(counts.values()) * _LARGE_PARTITION_FRACTION, _LARGE_PARTITION_ROWS
    )
    large_partitions = [
        values for values, count in counts.items() if count >= threshold
    ]
    small_counts = [count for count in counts.values() if count < threshold]
    if not small_counts:
        return df
    if not large_partitions:
        return _repartition_by_columns(df, partition_by, small_counts)

    def build_predicate(values: Partition) -> str:
        pairs = zip(partition_by, values)
        return " AND ".join(
            f"CAST({quote(name)} AS STRING) <=> {sql_literal(value)}"
            for name, value in pairs
        )

    is_large = F.expr(" OR ".join(map(build_predicate, large_partitions)))
    return df.filter(is_large).union(
        _repartition_by_columns(df.filter(~is_large), partition_by, small_counts)
    )


def _join_partition_list(
    df: DataFrame,
    partition_by: Sequence[str],
    partitions: Collection[Partition],
    how: str,
) -> DataFrame:
    values_df = create_local_df(
        df.sparkSession,
        [(list(values),) for values in partitions],
        "_values array<string>",
    )
    # Safe to broadcast: partition lists come from `count_by_partition`, which fails above MAX_PARTITIONS.
    return df.join(
        F.broadcast(values_df), partition_of(partition_by) == F.col("_values"), how
    )


def filter_partitions(
    df: DataFrame, partition_by: Sequence[str], partitions: Collection[Partition]
) -> DataFrame:
    """Return the rows in the given partitions."""
    return _join_partition_list(df, partition_by, partitions, "left_semi")


def exclude_partitions(
    df: DataFrame, partition_by: Sequence[str], partitions: Collection[Partition]
) -> DataFrame:
    """Return the rows outside the given partitions."""
    return _join_partition_list(df, partition_by, partitions, "left_anti")


def empty_partition_prefixes(
    emptied: Collection[Partition], kept: Collection[Partition]
) -> set[Partition]:
    """Return the shortest prefix of each emptied partition that no partition in `kept` shares."""
    used_prefixes = {
        values[:depth] for values in kept for depth in range(1, len(values) + 1)
    }
    return {
        next(
            values[:depth]
            for depth in range(1, len(values) + 1)
            if values[:depth] not in used_prefixes
        )
        for values in emptied
    }


def to_folder(partition_by: Sequence[str], values: Partition) -> str:
    """Return a partition's path relative to the table's data directory."""

    def encode(text: str) -> str:
        return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    return "/".join(
        f"{encode(name)}={encode(value or _NULL_VALUE)}"
        for name, value in zip(partition_by, values)
    )


def from_folder(folder: str) -> Partition:
    """Parse partition values from a Hive-style directory path."""
    values = [segment.partition("=")[2] for segment in folder.split("/")]
    return tuple(None if value == _NULL_VALUE else unquote(value) for value in values)


def of_file(file: str) -> Partition:
    """Parse partition values from a file path relative to the table's data directory."""
    folder, separator, _ = file.rpartition("/")
    return from_folder(folder) if separator else ()


def folder_columns(path: Column, partition_by: Sequence[str]) -> list[Column]:
    """Extract partition values as string columns from a path that starts with a partition directory."""
    segments = F.split(path, "/")
    return [
        F.nullif(
            percent_decode(F.substring_index(segments[depth], "=", -1)),
            F.lit(_NULL_VALUE),
        ).alias(name)
        for depth, name in enumerate(partition_by)
    ]


def to_sql(partition_by: Sequence[str], values: Partition) -> str:
    """Return a `PARTITION (...)` clause."""
    assignments = [
        f"{quote(name)} = {sql_literal(value)}"
        for name, value in zip(partition_by, values)
    ]
    return f"PARTITION ({', '.join(assignments)})"
