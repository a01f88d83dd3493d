"""Helpers that control when and how often Spark evaluates DataFrames and expressions."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakeflux.errors import TooManyValuesError
from lakeflux.functions.columns import column

_PAGE_SIZE = 10_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Arrow embeds them in the query plan, so no Python worker is started."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return (
        spark.createDataFrame(table, schema)
        if table.num_rows
        else create_empty_df(spark, schema)
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to `limit` rows for driver-side control flow, raising `TooManyValuesError` instead of truncating."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        raise TooManyValuesError(f"There are more than {limit:,} {description}.")
    return collected_rows


def iter_sorted_rows(
    df: DataFrame, sort_col: str, page_size: int = _PAGE_SIZE
) -> Iterator[Row]:
    """Yield rows ordered by `sort_col`, whose values must be unique. Rows where it is null are skipped.

    Uses keyset pagination, so the driver fetches only one page at a time regardless of the row count.
    """
    remaining_df = df.where(column(sort_col).isNotNull())
    while True:
        page = remaining_df.orderBy(column(sort_col)).take(page_size)
        yield from page
        if len(page) < page_size:
            return
        remaining_df = df.where(column(sort_col) > page[-1][sort_col])


def iter_distinct_values(rows: DataFrame, col_name: str) -> Iterator:
    """Yield the sorted, distinct non-null values of a column that a job iterates over, such as a batch id."""
    return (
        value
        for (value,) in iter_sorted_rows(
            rows.select(column(col_name).alias("value")).distinct(), "value"
        )
    )


def iter_batches(rows: DataFrame, batch_col: str) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch id in `batch_col` with its rows, in ascending order."""
    for batch_id in iter_distinct_values(rows, batch_col):
        yield batch_id, rows.where(column(batch_col) == batch_id)


def iter_chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield the items in lists of at most `size`."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def can_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's automatic broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_column_evaluated_once(
    rows: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that references it. Wrapping it in a
    generator prevents this, because those filters are not pushed down through the generator.
    """
    return rows.withColumn(col_name, F.explode(F.array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in executor memory or on disk for reuse within a `with` block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
