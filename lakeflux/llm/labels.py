"""Validation and sampling of binary document labels for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.llm.documents import doc_id


def get_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Return distinct `doc_id` and `label` pairs, dropping rows with a null ID or a label other than 0 or 1."""
    return (
        labels_df.filter(F.col("label").isin(0, 1))
        .select(doc_id(), F.col("label").cast("int"))
        .dropna()
        .distinct()
    )


def sample_labels(labels_df: DataFrame, max_labels: int) -> DataFrame:
    """Sample valid labels deterministically by ID hash, capped at `max_labels` so the result can be broadcast."""
    return (
        get_valid_labels(labels_df)
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_labels)
    )
