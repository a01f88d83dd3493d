"""Vectorized byte and word operations on Arrow text batches that avoid creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeflux.llm.arrays import lengths_to_bounds, slice_by_weight

Batches = Iterator[pa.RecordBatch]

MIB = 1 << 20


def make_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is True for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_MASK = ~make_byte_mask(b" \t\n\v\f\r")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so that each has at most `max_bytes` bytes in `column`. An oversized value gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array without nulls, and each value's bounds."""
    bounds = lengths_to_bounds(pc.binary_length(values).to_numpy())
    if not bounds[-1]:
        return np.zeros(0, np.uint8), bounds
    large_binary = values.cast(pa.large_binary())
    start_offset = np.frombuffer(large_binary.buffers()[1], np.int64)[
        large_binary.offset
    ]
    return (
        np.frombuffer(large_binary.buffers()[2], np.uint8, bounds[-1], start_offset),
        bounds,
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a contiguous array to an Arrow binary array with one value per group."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_lists(bounds: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Convert parallel arrays to an Arrow array with one list of structs per group."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order: their bytes, their start offsets, and each text's word bounds."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


def split_words(
    data: np.ndarray,
    text_bounds: np.ndarray,
    word_mask: np.ndarray = NON_WHITESPACE_MASK,
) -> Words:
    """Split each text into words, defined as maximal runs of the byte values set in `word_mask`."""
    in_word = word_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        to_binary_array(data[in_word], lengths_to_bounds(ends - starts)),
        starts,
        np.searchsorted(starts, text_bounds),
    )
