"""Column expressions and helpers shared by all operators on document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Return a `key` for joining results back to their source rows, even when IDs are null or duplicated."""
    # Cast to the exact type the key has when read back. Otherwise a join adds an implicit cast and an extra shuffle.
    return F.struct(doc_id(), F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return `key` and the full `row`, nested in a struct to avoid column name collisions."""
    return docs_df.select(row_key(), F.struct("*").alias("row"))
