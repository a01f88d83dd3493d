"""Positional inverted index, stored as a table, with phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of complete documents with consecutive
word positions, and is stored as one row holding its documents, terms and posting lists. Neither building nor
searching shuffles the corpus, and posting lists do not grow with corpus size, even for frequent terms.

A search decodes only the posting lists of the query terms. Within each segment, it starts from each window's
rarest term and intersects the other lists, shifted by their window offsets, in order of increasing frequency.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeflux.llm.arrays import (
    lengths_to_bounds,
    merge_intervals,
    lengths_to_group_ids,
    slice_by_weight,
    concat_ranges,
    stable_argsort,
)
from lakeflux.llm.batches import (
    MIB,
    Batches,
    Words,
    split_batches_by_bytes,
    make_byte_mask,
    lower_ascii,
    flatten_bytes,
    split_words,
    to_struct_lists,
)
from lakeflux.llm.documents import KEY_TYPE, row_key, sanitized_text
from lakeflux.operators.frames import create_local_df
from lakeflux.session import session_settings
from lakeflux.workspace import Workspace

_WORD_BYTES = make_byte_mask(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
# `gaps` concatenates the delta-encoded posting lists of all `terms`; `counts` holds the length of each list.
_INDEX_SCHEMA = (
    f"segment bigint, documents array<struct<key: {KEY_TYPE}, n_words: bigint>>,"
    " terms array<binary>, counts array<int>, gaps binary"
)
_SEGMENT_BYTES = 8 * MIB
_NO_TERM = -1
_NEVER = 1 << 31
_CANDIDATES_PER_BATCH = 1 << 19
# The JVM and the Python worker each buffer a full Arrow batch, in addition to the segment being built.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _tokenize_for_index(texts: pa.Array) -> Words:
    data, bounds = flatten_bytes(texts)
    return split_words(lower_ascii(data), bounds, _WORD_BYTES)


def _build_segments(segment_bytes: int, docs: Batches) -> Batches:
    for batch_idx, batch in enumerate(
        split_batches_by_bytes(docs, "text", segment_bytes)
    ):
        words = _tokenize_for_index(batch["text"])
        encoded = words.values.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        positions = stable_argsort(term_ids)
        bounds = lengths_to_bounds(np.bincount(term_ids))
        gaps = np.diff(positions, prepend=0)
        gaps[bounds[:-1]] = positions[bounds[:-1]]
        list_offsets = [0, len(encoded.dictionary)]
        yield pa.record_batch(
            {
                "segment": [TaskContext.get().partitionId() << 32 | batch_idx],
                "documents": to_struct_lists(
                    np.array([0, len(batch)]),
                    key=batch["key"],
                    n_words=np.diff(words.bounds),
                ),
                "terms": pa.ListArray.from_arrays(list_offsets, encoded.dictionary),
                "counts": pa.ListArray.from_arrays(
                    list_offsets, np.diff(bounds).astype(np.int32)
                ),
                "gaps": [gaps.astype("<u4").tobytes()],
            }
        )


def _build_query_block(texts: pa.Array, window: int) -> dict:
    """Return the query `terms`, each item's distinct `windows` as rows of term ids, and each window's `item` index."""
    words = _tokenize_for_index(texts)
    encoded = words.values.dictionary_encode()
    lengths = np.diff(words.bounds)
    window_counts = np.maximum(lengths - window + 1, lengths > 0)
    item_idx = lengths_to_group_ids(window_counts)
    positions = concat_ranges(words.bounds[:-1], window_counts)[:, None] + np.arange(
        window
    )
    term_ids = np.append(encoded.indices.to_numpy(), np.full(window, _NO_TERM))
    windows = np.where(
        positions < words.bounds[item_idx + 1, None], term_ids[positions], _NO_TERM
    )
    distinct_windows = np.unique(
        np.column_stack([item_idx, windows]).astype(np.int32), axis=0
    )
    return {
        "terms": encoded.dictionary,
        "item": distinct_windows[:, 0],
        "windows": distinct_windows[:, 1:],
    }


def _split_into_blocks(items: Iterable[Row], block_bytes: int) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in items:
        if block and size + len(item.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text)
    if block:
        yield block


class _Postings:
    """One segment's decoded posting lists for the terms in a query block."""

    def __init__(self, segment: pa.StructScalar, terms: pa.Array):
        counts = np.append(segment["counts"].values.to_numpy(), 0)
        term_idx = (
            pc.index_in(terms, value_set=segment["terms"].values)
            .fill_null(len(counts) - 1)
            .to_numpy()
        )
        self.counts = counts[term_idx]
        self.bounds = lengths_to_bounds(self.counts)
        gaps = np.frombuffer(segment["gaps"].as_buffer(), "<u4")
        prefix_sums = lengths_to_bounds(
            gaps[concat_ranges(lengths_to_bounds(counts)[term_idx], self.counts)]
        )
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.bounds[:-1]], self.counts
        )
        self._keys = np.append(
            lengths_to_group_ids(self.counts) << 32 | self.positions,
            np.iinfo(np.int64).max,
        )

    def next_at(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or `_NEVER` if there is none."""
        prefixes = terms.astype(np.int64) << 32
        return (
            np.minimum(
                self._keys[np.searchsorted(self._keys, prefixes + positions)],
                prefixes + _NEVER,
            )
            - prefixes
        )


def _find_candidates(
    postings: _Postings, windows: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window indices and start positions where every term occurs at its offset or up to `slop` words later."""
    term_freqs = np.where(windows == _NO_TERM, _NEVER, postings.counts[windows])
    matchable = np.flatnonzero(term_freqs.min(axis=1))
    freq_order = np.argsort(term_freqs[matchable], axis=1)
    rarest_terms = windows[matchable, freq_order[:, 0]]
    for chunk in slice_by_weight(
        postings.counts[rarest_terms] * (slop + 1), _CANDIDATES_PER_BATCH
    ):
        lengths = postings.counts[rarest_terms[chunk]]
        rows = chunk.start + lengths_to_group_ids(lengths)
        starts = (
            postings.positions[
                concat_ranges(postings.bounds[rarest_terms[chunk]], lengths)
            ]
            - freq_order[rows, 0]
        )
        rows = np.repeat(rows, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for rank in range(1, windows.shape[1]):
            offsets = freq_order[rows, rank]
            terms = windows[matchable[rows], offsets]
            is_match = (terms == _NO_TERM) | (
                postings.next_at(terms, starts + offsets) <= starts + offsets + slop
            )
            rows, starts = rows[is_match], starts[is_match]
        yield matchable[rows], starts


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (document, item, exact, start, end) rows, grouped by the first three columns."""
    group_keys, group_ids = np.unique(spans[:, :3], axis=0, return_inverse=True)
    starts, ends = merge_intervals(
        group_ids << 32 | spans[:, 3], group_ids << 32 | spans[:, 4]
    )
    return np.column_stack(
        [group_keys[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
    )


def _search_segment(
    queries: dict, slop: int, segment: pa.StructScalar
) -> pa.RecordBatch:
    postings = _Postings(segment, queries["terms"])
    doc_bounds = lengths_to_bounds(segment["n_words"].values.to_numpy())
    spans = [np.zeros((0, 5), np.int64)]
    for window_idx, starts in _find_candidates(postings, queries["windows"], slop):
        terms = queries["windows"][window_idx]
        ends = starts
        for term in terms.T:
            ends = np.where(term == _NO_TERM, ends, postings.next_at(term, ends) + 1)
        extra_words = ends - starts - (terms != _NO_TERM).sum(axis=1)
        doc = np.searchsorted(doc_bounds, starts, "right") - 1
        is_match = (postings.next_at(terms[:, 0], starts) == starts) & (
            extra_words <= slop
        )
        columns = [
            doc,
            queries["item"][window_idx],
            extra_words == 0,
            starts - doc_bounds[doc],
            ends - doc_bounds[doc],
        ]
        spans.append(
            _merge_spans(
                np.column_stack(columns)[is_match & (ends <= doc_bounds[doc + 1])]
            )
        )
    doc, item_idx, exact, starts, ends = _merge_spans(np.concatenate(spans)).T
    return pa.record_batch(
        {
            "segment": np.full(len(doc), segment["segment"].as_py()),
            "doc_no": doc,
            "item_id": queries["item_ids"].take(item_idx),
            "exact": exact.astype(bool),
            "start": starts,
            "end": ends,
        }
    )


def _search_segments(block: Broadcast, slop: int, segments: Batches) -> Batches:
    for batch in split_batches_by_bytes(segments, "gaps", _SEGMENT_BYTES):
        for segment in batch.to_struct_array():
            yield _search_segment(block.value, slop, segment)


@dataclass(frozen=True)
class PositionalIndex:
    """An index backed by a segment table. To reopen one, pass the table `build` wrote and a workspace for matches."""

    segments: DataFrame
    workspace: Workspace

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        workspace: Workspace,
        name: str | None = None,
        segment_bytes: int = _SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index every word of every row and materialize the index as `name`. Null text is treated as empty."""
        texts_df = docs.select(row_key(), sanitized_text())
        segments_df = texts_df.mapInArrow(
            partial(_build_segments, segment_bytes), _INDEX_SCHEMA
        )
        with session_settings(
            docs.sparkSession, {_ARROW_BATCH_BYTES_CONF: 2 * segment_bytes}
        ):
            return cls(workspace.materialize(segments_df, name, bulky=True), workspace)

    def documents(self) -> DataFrame:
        """Return the location (`segment`, `doc_no`), `key` and `n_words` of every indexed document."""
        exploded_df = self.segments.select(
            "segment", F.posexplode("documents").alias("doc_no", "document")
        )
        return exploded_df.select(
            "segment", F.col("doc_no").cast("bigint"), "document.*"
        )

    def search(
        self, items: DataFrame, window: int, slop: int = 0, block_bytes: int = 2 * MIB
    ) -> DataFrame:
        """Search for every sliding window of words in `items` (`item_id`, `text`). A shorter item is a single window.

        A window matches when its words occur in order within one document, with at most `slop` other words
        between the first and the last. Returns `segment`, `doc_no`, `item_id`, an `exact` match flag, and the
        half-open word range `start`, `end`. Otherwise identical matches are merged if they overlap or are adjacent.

        Items without words match nothing, and items are deduplicated. They are broadcast in blocks of at most
        `block_bytes`; an oversized item gets its own block. Each block scans the index once, and its matches are
        materialized before the next block is broadcast, so memory use does not grow with the number of items.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative.")
        spark = self.segments.sparkSession
        id_type = items.select("item_id").schema[0].dataType
        output_schema = f"segment bigint, doc_no bigint, item_id {id_type.simpleString()}, exact boolean, start bigint, end bigint"

        def search_block(block: list[Row]) -> DataFrame:
            queries = _build_query_block(
                pa.array([item.text for item in block], pa.binary()), window
            )
            queries["item_ids"] = pa.array(
                [item.item_id for item in block], to_arrow_type(id_type)
            )
            broadcast_queries = spark.sparkContext.broadcast(queries)
            postings_df = self.segments.select(
                "segment", "documents.n_words", "terms", "counts", "gaps"
            )
            matches_df = postings_df.mapInArrow(
                partial(_search_segments, broadcast_queries, slop), output_schema
            )
            with session_settings(spark, {_ARROW_BATCH_BYTES_CONF: _SEGMENT_BYTES}):
                materialized_df = self.workspace.materialize(matches_df)
            broadcast_queries.destroy()
            return materialized_df

        deduped_df = (
            items.select("item_id", sanitized_text().cast("binary"))
            .where("length(text) > 0")
            .distinct()
        )
        match_dfs = map(
            search_block, _split_into_blocks(deduped_df.toLocalIterator(), block_bytes)
        )
        return reduce(
            DataFrame.unionByName, match_dfs, create_local_df(spark, [], output_schema)
        )
