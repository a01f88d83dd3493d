"""Row-level operations on a Parquet table that rewrite only the affected files."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import FILE_COL, ROW_INDEX_COL, column, to_struct, quote
from lakeflux.operators.bitmaps import prefilter_by_keys, exclude_sequence_numbers
from lakeflux.operators.frames import can_be_broadcast
from lakeflux.operators.merge import semi_join, anti_join
from lakeflux.operators.schema import conform, merge_types
from lakeflux.operators.skew import salted_semi_join
from lakeflux.tables.parquet import ParquetTable, count_by_file
from lakeflux.tables.partitions import (
    Partition,
    repartition_for_write,
    count_by_partition,
)
from lakeflux.workspace import Workspace


def read_files_excluding_rows(
    table: ParquetTable, files: Collection[str], excluded_df: DataFrame
) -> DataFrame:
    """Read files in their stored layout, skipping the rows in `excluded_df` (from `ParquetTable.located`)."""
    return exclude_sequence_numbers(
        table.read_files(files, locate=True), excluded_df, ROW_INDEX_COL, [FILE_COL]
    ).drop(FILE_COL, ROW_INDEX_COL)


def _plan_delete(
    table: ParquetTable,
    keys_df: DataFrame,
    partition_filter: Collection[Partition] | None,
    scratch: Workspace,
) -> tuple[Counter[str], DataFrame]:
    """Return per-file counts of rows matching the distinct keys in `keys_df`, and those files' remaining rows.

    If the keys are too large to broadcast, the join shuffles only the keys of prefiltered rows, never full rows.
    """

    def widen_schema(df: DataFrame) -> DataFrame:
        return conform(df, merge_types(df.schema, keys_df.schema))

    def count_rows_per_file(located_df: DataFrame) -> Counter[str]:
        return Counter(
            {file: count for (file,), count in count_by_file(located_df).items()}
        )

    candidates_df = widen_schema(table.located(partition_filter))
    keys = keys_df.columns
    if can_be_broadcast(keys_df):
        match_counts = count_rows_per_file(semi_join(candidates_df, keys_df, keys))
        return match_counts, anti_join(
            widen_schema(table.read_files(match_counts)), keys_df, keys
        )
    prefiltered_df = prefilter_by_keys(candidates_df, keys_df, keys, keys_df.count())
    matched_df = scratch.materialize(
        salted_semi_join(prefiltered_df, keys_df, keys).select(FILE_COL, ROW_INDEX_COL)
    )
    match_counts = count_rows_per_file(matched_df)
    return match_counts, read_files_excluding_rows(table, match_counts, matched_df)


def delete_matching(
    table: ParquetTable, deletes_df: DataFrame, keys: Sequence[str]
) -> int:
    """Delete rows that match `deletes_df` on `keys` and return the number of rows deleted."""
    table.publish()
    if not table.exists():
        return 0
    key_columns = [quote(key) for key in keys]
    with Workspace(table.spark, "delete") as scratch:
        deletes_df = scratch.materialize(
            table.conform(deletes_df.select(key_columns)).select(key_columns).distinct()
        )
        can_prune_partitions = table.partition_by and set(table.partition_by) <= set(
            keys
        )
        partition_filter = (
            count_by_partition(deletes_df, table.partition_by)
            if can_prune_partitions
            else None
        )
        match_counts, retained_df = _plan_delete(
            table, deletes_df, partition_filter, scratch
        )
        if match_counts:
            table.replace_files(match_counts, retained_df)
    return match_counts.total()


def replace_matching(
    table: ParquetTable, df: DataFrame, keys: Sequence[str]
) -> set[Partition]:
    """Insert all rows of `df`, deleting existing rows with the same partition and `keys`.

    Unlike an upsert, this allows duplicate and null keys. Returns the affected partitions.
    """
    table.publish()
    df = table.conform(df)
    counts = count_by_partition(df, table.partition_by)
    if not counts.total():
        return set()
    join_keys = list(dict.fromkeys([*table.partition_by, *keys]))
    repartitioned_df = repartition_for_write(df, table.partition_by, counts)
    if not table.exists():
        table.replace_files((), repartitioned_df)
        return set(counts)
    with Workspace(table.spark, "replace") as scratch:
        keys_df = scratch.materialize(df.select(*map(quote, join_keys)).distinct())
        match_counts, retained_df = _plan_delete(table, keys_df, counts, scratch)
        table.replace_files(
            match_counts, conform(retained_df, df.schema).unionByName(repartitioned_df)
        )
    return set(counts)


def reassign_partitions(
    table: ParquetTable, partition_exprs: Mapping[str, Column], workspace: Workspace
) -> DataFrame:
    """Move each row to the partition computed by `partition_exprs`, one expression per partition column.

    Returns `rows_before`, `moved_out` and `moved_in` for each partition that is non-empty before or after,
    based on counts materialized in `workspace`.
    """
    partition_key = to_struct(table.partition_by)
    is_moved = F.col("_from") != partition_key

    def reassign(df: DataFrame) -> DataFrame:
        return table.conform(
            df.withColumn("_from", partition_key).withColumns(partition_exprs)
        )

    grouped = reassign(table.located()).groupBy(
        FILE_COL, "_from", partition_key.alias("_to")
    )
    counts_df = workspace.materialize(
        grouped.agg(F.count("*").alias("_rows"), F.count_if(is_moved).alias("_moved"))
    )
    if files := [file for (file,) in count_by_file(counts_df.filter("_moved > 0"))]:
        df = reassign(table.read_files(files))
        moved_df = df.filter(is_moved).hint(
            "rebalance", *map(column, table.partition_by)
        )
        table.replace_files(files, df.filter(~is_moved).union(moved_df).drop("_from"))
    source_counts_df = counts_df.selectExpr(
        "_from.*", "_rows AS rows_before", "_moved AS moved_out", "0 AS moved_in"
    )
    target_counts_df = counts_df.selectExpr(
        "_to.*", "0 AS rows_before", "0 AS moved_out", "_moved AS moved_in"
    )
    totals = [
        F.sum(name).alias(name) for name in ("rows_before", "moved_out", "moved_in")
    ]
    return (
        source_counts_df.unionByName(target_counts_df)
        .groupBy(*map(quote, table.partition_by))
        .agg(*totals)
    )
