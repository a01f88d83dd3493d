"""Near-duplicate detection with SimHash fingerprints of word shingles (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lakeflux.llm.arrays import lengths_to_group_ids, concat_ranges
from lakeflux.llm.batches import (
    MIB,
    Batches,
    split_batches_by_bytes,
    lower_ascii,
    flatten_bytes,
    split_words,
)
from lakeflux.llm.components import connected_components
from lakeflux.llm.documents import KEY_TYPE, to_keyed_rows, row_key, sanitized_text
from lakeflux.llm.hamming_join import FINGERPRINT_BITS, find_spanning_edges
from lakeflux.operators.merge import precombine
from lakeflux.operators.skew import salted_left_join, salted_semi_join, salted_anti_join
from lakeflux.workspace import Workspace

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 17
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(float)


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    data, bounds = flatten_bytes(texts)
    words = split_words(lower_ascii(data), bounds)
    # Append a space to every word so that each shingle is a slice of one shared buffer.
    joined_words, word_starts = flatten_bytes(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    content = joined_words.tobytes()
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = lengths_to_group_ids(n_shingles)
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.minimum(n_words, shingle_words)[text_ids]] - 1

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS // 8, 8))
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch_slice = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        digests = b"".join(
            [xxh64_digest(content[start:end], HASH_SEED) for start, end in spans]
        )
        for byte_index, byte_values in enumerate(
            np.frombuffer(digests, np.uint8).reshape(-1, FINGERPRINT_BITS // 8).T
        ):
            histograms = np.bincount(
                text_ids[batch_slice] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histograms.reshape(-1, 256) @ _BITS_OF_BYTE
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None, None])
        .view(">i8")
        .astype(np.int64)
    )


def _fingerprint_batches(shingle_words: int, docs: Batches) -> Batches:
    for batch in split_batches_by_bytes(docs, "text", MIB):
        yield pa.record_batch(
            {
                "key": batch["key"],
                "fingerprint": compute_simhashes(batch["text"], shingle_words),
            }
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `key` and a 64-bit SimHash `fingerprint` for every row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted.
    A text with fewer than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")
    texts = docs.select(row_key(), sanitized_text())
    return texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        f"key {KEY_TYPE}, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame, workspace: Workspace, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster rows into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `key`, `doc_id`, `fingerprint`, `component_id` (the cluster's minimum `doc_id`) and `is_first`
    (whether the row sorts first in its cluster) for every row. Fingerprints are deduplicated before comparison.

    Null texts and texts with no words have fingerprint 0 and are clustered as usual. Null IDs sort last, and
    ties on ID are broken by text hash. Duplicate rows get the same result. Long texts are not truncated, other
    columns are ignored, and empty input produces empty output.
    """
    fingerprints = workspace.materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    with workspace.scratch() as scratch:
        distinct = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            find_spanning_edges(distinct.select("fingerprint"), max_distance, scratch),
            scratch,
        )
        joined = distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = scratch.materialize(
            joined.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        first_keys = with_roots.groupBy("root").agg(
            F.min("first").getField("key").alias("first_key")
        )
        clusters = workspace.materialize(
            salted_left_join(with_roots.drop("first"), first_keys, ["root"]).drop(
                "root"
            )
        )
    return salted_left_join(fingerprints, clusters, ["fingerprint"]).select(
        "key",
        "key.doc_id",
        "fingerprint",
        F.col("first_key.doc_id").alias("component_id"),
        (F.col("key") == F.col("first_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, workspace: Workspace, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each cluster from `find_near_duplicates`, preserving all columns.

    If several rows have the same ID and text, keep the one that sorts first by the remaining columns.
    """
    with workspace.scratch() as scratch:
        key_counts = (
            find_near_duplicates(docs, scratch, shingle_words, max_distance)
            .groupBy("key", "is_first")
            .count()
        )
        duplicate_keys = workspace.materialize(
            key_counts.filter("count > 1 OR NOT is_first").drop("count")
        )
    keyed_rows = to_keyed_rows(docs)
    tied_keys = duplicate_keys.filter("is_first")
    deduped = salted_anti_join(keyed_rows, duplicate_keys, ["key"])
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            precombine(
                salted_semi_join(keyed_rows, tied_keys, ["key"]), ["key"], lowest=True
            )
        )
    return deduped.select("row.*")
