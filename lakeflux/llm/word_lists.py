"""Derive suspect words for the quality rules from labelled documents, for languages without a blocklist."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.llm.arrays import lengths_to_group_ids, flag_run_starts
from lakeflux.llm.batches import (
    MIB,
    Batches,
    split_batches_by_bytes,
    flatten_bytes,
    split_words,
)
from lakeflux.llm.documents import doc_id, sanitized_text
from lakeflux.llm.labels import sample_labels
from lakeflux.llm.text_stats import normalize_words


def _count_document_frequencies(examples: Batches) -> Batches:
    """Compute each word's document frequency per batch, both overall and among abusive documents."""
    for batch in split_batches_by_bytes(examples, "text", 4 * MIB):
        words = split_words(*flatten_bytes(batch["text"]))
        raw_words = words.values.dictionary_encode()
        normalized = normalize_words(raw_words.dictionary).dictionary_encode()
        pairs = np.sort(
            lengths_to_group_ids(np.diff(words.bounds)) << 32
            | normalized.indices.take(raw_words.indices).to_numpy()
        )
        doc_indices, word_indices = np.divmod(pairs[flag_run_starts(pairs)], 1 << 32)
        is_abusive = batch["label"].to_numpy()[doc_indices] == 1
        n_words = len(normalized.dictionary)
        yield pa.record_batch(
            {
                "word": normalized.dictionary,
                "documents": np.bincount(word_indices, minlength=n_words),
                "abusive": np.bincount(word_indices[is_abusive], minlength=n_words),
            }
        )


def find_suspect_words(
    docs_df: DataFrame,
    labels_df: DataFrame,
    min_abusive_ratio: float = 0.7,
    max_labels: int = 100_000,
    max_words: int = 10_000,
) -> list[str]:
    """Return the words that occur almost exclusively in abusive documents, by descending abusive document count.

    A word is counted once per document regardless of document length, and duplicate rows are counted separately.
    Null and empty texts contribute no words, and other columns are ignored. The result is empty if there are no
    abusive examples.

    Args:
        labels_df: `doc_id` and `label`, 1 for abusive and 0 for benign; see `get_valid_labels`.
        min_abusive_ratio: the minimum fraction of documents containing the word that must be abusive. The ratio is
            smoothed with one extra benign document, so the default requires at least three abusive documents.
        max_labels: the maximum number of labels to sample. The sample is broadcast to avoid shuffling the texts.
        max_words: the maximum number of words to return.
    """
    examples_df = docs_df.select(doc_id(), "text").join(
        F.broadcast(sample_labels(labels_df, max_labels)), "doc_id"
    )
    counts_df = examples_df.select("label", sanitized_text()).mapInArrow(
        _count_document_frequencies, "word string, documents bigint, abusive bigint"
    )
    totals_df = counts_df.groupBy("word").agg(
        F.sum("documents").alias("documents"), F.sum("abusive").alias("abusive")
    )
    suspect_df = totals_df.filter(
        (F.col("word") != "")
        & (F.col("abusive") >= min_abusive_ratio * (F.col("documents") + 1))
    )
    return [
        row.word
        for row in suspect_df.orderBy(F.desc("abusive"), "word").take(max_words)
    ]
