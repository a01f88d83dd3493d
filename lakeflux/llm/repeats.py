"""Exact substring deduplication across a corpus using a sharded suffix array.

A window is the `min_bytes` bytes starting at a position, and its anchor is its minimum rolling hash (a
minimizer). Identical windows have the same anchor, so the suffix array can be partitioned by anchor and built
per shard while keeping identical windows adjacent. Consecutive windows with the same anchor form a chunk.

1. Chunks with a unique anchor cannot match anything. They are filtered out using only their metadata.
2. Identical chunks are deduplicated by 128-bit fingerprint into one variant with a count. Bytes are fetched
   only after this step, so the cost of sorting a passage does not depend on how many documents contain it.
3. Tasks sort each shard's suffixes with prefix-free parsing and compare adjacent ones; see `suffix_order`.
4. A skewed anchor whose variants exceed the shard size is split by repeating these steps on its variants with
   longer anchors. The longest anchor spans the whole window, so it has only one variant.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.llm.arrays import (
    lengths_to_bounds,
    group_sums,
    merge_intervals,
    lengths_to_group_ids,
    slice_by_weight,
    concat_ranges,
    flag_run_starts,
)
from lakeflux.llm.batches import (
    MIB,
    Batches,
    split_batches_by_bytes,
    flatten_bytes,
    to_struct_lists,
)
from lakeflux.llm.documents import row_key
from lakeflux.llm.suffix_order import join_texts, rolling_hashes, sorted_suffixes
from lakeflux.operators.skew import salted_left_join
from lakeflux.workspace import Workspace

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_ANCHOR_LENGTH_RATIOS = (0.32, 0.92, 1.0)
_BLOCK_WINDOWS = 1 << 16
_CHUNK_WINDOWS = 512


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _chunk_block(
    block: np.ndarray, bounds: np.ndarray, min_bytes: int, anchor_bytes: int
) -> dict:
    """Split a block's windows into chunks. `bounds` holds the text boundaries relative to the block."""
    hashes = rolling_hashes(block, anchor_bytes)
    anchors = _sliding_min(hashes, min_bytes - anchor_bytes + 1)
    text_splits = np.clip(
        np.concatenate([bounds, bounds - min_bytes + 1]), 0, len(anchors)
    )
    split_points = np.union1d(np.flatnonzero(flag_run_starts(anchors)), text_splits)
    chunk_counts = -(-np.diff(split_points) // _CHUNK_WINDOWS)
    starts = (
        np.repeat(split_points[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * _CHUNK_WINDOWS
    )
    ends = np.append(starts[1:], len(anchors))

    row_indices = np.searchsorted(bounds, starts, "right") - 1
    within_text = starts + min_bytes <= bounds[row_indices + 1]
    starts = starts[within_text]
    ends = ends[within_text]
    row_indices = row_indices[within_text]
    # If the anchor slides out of a window but the next window has the same anchor, the chunk may repeat internally.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    content = block.tobytes()
    spans = zip(starts.tolist(), (ends + min_bytes - 1).tolist())
    return {
        "row": row_indices,
        "start": starts - bounds[row_indices],
        "size": ends - starts + min_bytes - 1,
        "anchor": anchors[starts].view(np.int64),
        "recurs": np.searchsorted(anchor_exits, ends - 1)
        > np.searchsorted(anchor_exits, starts),
        "variant": pa.array(
            [xxhash.xxh3_128_digest(content[start:end]) for start, end in spans],
            pa.binary(),
        ),
    }


def _chunk_texts(min_bytes: int, anchor_bytes: int, texts: Batches) -> Batches:
    for batch in texts:
        data, bounds = flatten_bytes(batch["body"])
        for offset in range(0, len(data) - min_bytes + 1, _BLOCK_WINDOWS):
            block = data[offset : offset + _BLOCK_WINDOWS + min_bytes - 1]
            chunks = _chunk_block(block, bounds - offset, min_bytes, anchor_bytes)
            rows = chunks.pop("row")
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "copies": batch["copies"].take(rows),
                    **chunks,
                }
            )


def _fetch_variants(texts: Batches) -> Batches:
    for batch in split_batches_by_bytes(texts, "body", MIB):
        data, bounds = flatten_bytes(batch["body"])
        content = data.tobytes()
        requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = (
            np.repeat(bounds[:-1], batch["wanted"].value_lengths())
            + requests["start"].to_numpy()
        )
        sizes = requests["size"].to_numpy()
        for rows in slice_by_weight(sizes, 4 * MIB):
            spans = zip(starts[rows].tolist(), sizes[rows].tolist())
            bodies = pa.array(
                [content[start : start + size] for start, size in spans], pa.binary()
            )
            yield requests[rows].drop_columns("start").append_column("body", bodies)


def _group_into_shards(
    variants: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch variants into shards without splitting an anchor across shards. Input must be sorted by anchor."""
    pending = None
    for batch in split_batches_by_bytes(variants, "body", shard_bytes // 4):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = pending["anchor"].to_numpy()
        if last_anchor_start := int(np.searchsorted(anchors, anchors[-1])):
            yield pending[:last_anchor_start]
            pending = pending[last_anchor_start:]
    if pending is not None:
        yield pending


def _find_suffixes_with_shared_prefix(
    symbols: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the suffixes that share a prefix of `length` symbols with an adjacent entry in sorted `suffixes`."""
    hashes = rolling_hashes(symbols, length)[suffixes]
    candidates = np.flatnonzero(hashes[1:] == hashes[:-1])
    successors = np.zeros(len(symbols), np.int64)
    successors[suffixes[candidates]] = suffixes[candidates + 1]
    left = np.flatnonzero(successors)
    right = successors[left]
    # Pairs at consecutive positions on both sides overlap, so one symbol comparison verifies the whole run.
    pair_indices = np.arange(len(left))
    run_starts = np.flatnonzero(
        flag_run_starts(left - pair_indices) | flag_run_starts(right - pair_indices)
    ).tolist()
    is_match = np.ones(len(left), bool)
    for start, end in zip(run_starts, [*run_starts[1:], len(left)]):
        size = end - start + length - 1
        mismatches = symbols[left[start] :][:size] != symbols[right[start] :][:size]
        if mismatches.any():
            is_match[start:end] = _sliding_min(~mismatches, length)
    return np.concatenate([left[is_match], right[is_match]])


def _match_in_shards(min_bytes: int, shard_bytes: int, variants: Batches) -> Batches:
    for shard in _group_into_shards(variants, shard_bytes):
        data, bounds = flatten_bytes(shard["body"])
        symbols, variant_starts = join_texts(data, bounds)
        window_counts = np.diff(bounds) - min_bytes + 1
        windows = concat_ranges(variant_starts, window_counts)
        is_repeated = np.zeros(len(symbols), bool)
        is_repeated[windows] = np.repeat(shard["copies"].to_numpy() > 1, window_counts)
        is_repeated[
            _find_suffixes_with_shared_prefix(
                symbols, sorted_suffixes(symbols, windows), min_bytes
            )
        ] = True
        run_starts, run_ends = (
            (np.flatnonzero(np.diff(is_repeated)) + 1).reshape(-1, 2).T
        )
        run_bounds = np.append(
            np.searchsorted(run_starts, variant_starts), len(run_starts)
        )
        base_offsets = np.repeat(variant_starts, np.diff(run_bounds))
        runs = to_struct_lists(
            run_bounds, start=run_starts - base_offsets, end=run_ends - base_offsets
        )
        yield pa.record_batch({"variant": shard["variant"], "runs": runs}).filter(
            np.diff(run_bounds) > 0
        )


def _find_shared_anchor_chunks(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the chunks whose anchor occurs more than once."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, copies bigint, start bigint, size bigint,"
        " anchor bigint, recurs boolean, variant binary"
    )
    with workspace.scratch() as scratch:
        chunks = scratch.materialize(
            texts.mapInArrow(partial(_chunk_texts, min_bytes, anchor_bytes), schema)
        )
        anchors = chunks.groupBy("anchor").agg(
            (F.bool_or("recurs") | (F.sum("copies") > 1)).alias("shared")
        )
        flagged = salted_left_join(
            chunks.drop("recurs"), anchors.filter("shared"), ["anchor"]
        )
        return workspace.materialize(flagged.filter("shared").drop("shared"))


def _deduplicate_chunks(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return one row per distinct chunk, with its bytes and occurrence count."""
    distinct_chunks = chunks.groupBy("anchor", "variant", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("origin")
    )
    requests = distinct_chunks.groupBy(F.col("origin.key").alias("key")).agg(
        F.collect_list(
            F.struct("anchor", "variant", "copies", "size", "origin.start")
        ).alias("wanted")
    )
    sources = (
        texts.select("key", "body")
        .dropDuplicates(["key"])
        .join(requests, "key")
        .drop("key")
    )
    return sources.mapInArrow(
        _fetch_variants,
        "anchor bigint, variant binary, copies bigint, size bigint, body binary",
    )


def _find_repeated_windows(
    texts: DataFrame,
    min_bytes: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ranges (`runs`) of positions at which a repeated window starts, per `key`.

    `texts` must have the columns `key`, `copies` and `body`.
    """
    anchor_bytes, *remaining_lengths = anchor_lengths
    chunks = _find_shared_anchor_chunks(texts, min_bytes, anchor_bytes, workspace)
    variants = workspace.materialize(_deduplicate_chunks(texts, chunks))

    def find_matches(df: DataFrame) -> DataFrame:
        partitioned = (
            df.select("anchor", "variant", "copies", "body")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        return partitioned.mapInArrow(
            partial(_match_in_shards, min_bytes, shard_bytes),
            f"variant binary, runs {_SPANS_TYPE}",
        )

    skew_flags = variants.groupBy("anchor").agg(
        (F.sum("size") > shard_bytes).alias("crowded")
    )
    skewed_anchors = workspace.materialize(skew_flags.filter("crowded"))
    if remaining_lengths and not skewed_anchors.isEmpty():
        flagged = salted_left_join(variants, skewed_anchors, ["anchor"])
        skewed = flagged.filter("crowded").select(
            F.col("variant").alias("key"), "copies", "body"
        )
        skewed_matches = _find_repeated_windows(
            skewed, min_bytes, remaining_lengths, shard_bytes, workspace
        ).withColumnRenamed("key", "variant")
        matches = find_matches(flagged.filter(F.col("crowded").isNull())).unionByName(
            skewed_matches
        )
    else:
        matches = find_matches(variants)

    chunk_matches = salted_left_join(
        chunks, workspace.materialize(matches), ["variant"]
    )
    runs = chunk_matches.select("key", F.col("start").alias("shift"), F.inline("runs"))
    starts, ends = (
        F.collect_set(F.col(endpoint) + F.col("shift")) for endpoint in ("start", "end")
    )
    # Merge adjacent runs by dropping the endpoints they share.
    merged = F.arrays_zip(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
    )
    return workspace.materialize(
        runs.groupBy("key").agg(merged.cast(_SPANS_TYPE).alias("runs"))
    )


def _remove_spans(min_bytes: int, texts: Batches) -> Batches:
    for batch in split_batches_by_bytes(texts, "body", 4 * MIB):
        runs = batch["runs"].flatten()
        # Put the row index in the high 32 bits so that spans from different texts never merge.
        row_offsets = (
            lengths_to_group_ids(batch["runs"].value_lengths().fill_null(0).to_numpy())
            << 32
        )
        starts, ends = merge_intervals(
            row_offsets + runs.field("start").to_numpy(),
            row_offsets + runs.field("end").to_numpy() + min_bytes - 1,
        )
        bounds = lengths_to_bounds(np.bincount(starts >> 32, minlength=len(batch)))
        starts, ends = starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
        deduped_bodies = [
            b"".join(
                body[start:end]
                for start, end in zip([0, *ends[low:high]], [*starts[low:high], None])
            )
            for body, low, high in zip(batch["body"].to_pylist(), bounds, bounds[1:])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["body"]).cast(pa.int64()),
                "n_removed": group_sums(ends - starts, bounds),
                "spans": to_struct_lists(bounds, start=starts, end=ends),
                "kept": pa.array(deduped_bodies, pa.binary()),
            }
        )


def remove_repeats(
    docs: DataFrame, workspace: Workspace, min_bytes: int = 400, shard_bytes: int = MIB
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, `n_removed`, the removed `spans` (maximal half-open byte ranges) and the
    remaining bytes in `kept`. Span boundaries may split a multibyte character. All occurrences are removed,
    including the first. They may overlap or be in the same document, but never cross document boundaries.

    Null text is treated as empty, texts shorter than `min_bytes` are unchanged, and long texts are not
    truncated. Rows with null or duplicate IDs each produce an output row, and duplicate rows count as repeats
    of each other. Other columns are ignored, and empty input produces empty output. `shard_bytes` limits the
    amount of text per anchor and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    body = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(
        row_key(), F.lit(1).cast("bigint").alias("copies"), body.alias("body")
    )
    anchor_lengths = sorted(
        {max(1, round(min_bytes * ratio)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    runs = _find_repeated_windows(
        texts, min_bytes, anchor_lengths, shard_bytes, workspace
    )
    texts_with_runs = salted_left_join(texts, runs, ["key"]).select(
        "key.doc_id", "body", "runs"
    )
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {_SPANS_TYPE}, kept binary"
    return texts_with_runs.mapInArrow(partial(_remove_spans, min_bytes), schema)
