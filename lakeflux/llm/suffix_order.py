"""Suffix sorting for a single text shard using prefix-free parsing (Boucher et al., 2019).

A trigger is a window whose rolling hash is a multiple of the mean phrase length. A phrase spans from one
trigger to the end of the next. The distinct phrases form the dictionary, and the text is encoded as the parse,
a much shorter sequence of phrase ranks. Phrase suffixes longer than a trigger are prefix-free, so text
suffixes can be ordered by their phrase suffixes, with ties broken by the parse suffixes that follow.
Only the dictionary and the parse are suffix-sorted, and both are small for repetitive text.
"""

import numpy as np

from lakeflux.llm.arrays import (
    lengths_to_bounds,
    lengths_to_group_ids,
    concat_ranges,
    flag_run_starts,
    stable_argsort,
)
from lakeflux.llm.batches import to_binary_array, flatten_bytes

TRIGGER_LENGTH = 6
MEAN_PHRASE_LENGTH = 32

_HASH_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2^64, of every window of `width` symbols. All-zero windows hash to 0."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(_HASH_BASE, len(symbols)), out=prefix_sums[1:])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return (
        window_sums
        * _powers(pow(_HASH_BASE, -1, 1 << 64), len(window_sums))
        * np.uint64(_HASH_BASE)
    )


def suffix_ranks(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated sequences using prefix doubling.

    Suffixes stop at sequence boundaries, and equal suffixes share a rank. Each pass sorts only unresolved ties.
    """
    n_symbols = len(symbols)
    tied = np.arange(n_symbols)
    suffix_lengths = np.repeat(bounds[1:], np.diff(bounds)) - tied
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max(1, 40 // symbol_bits)
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    sort_keys = np.zeros(n_symbols, np.int64)
    for offset in range(prefix_length):
        sort_keys = sort_keys << symbol_bits | padded[offset : offset + n_symbols] * (
            suffix_lengths > offset
        )

    ranks = np.zeros(n_symbols, np.int64)
    sorted_positions = np.arange(n_symbols)
    while len(tied):
        order = stable_argsort(sort_keys)
        tied = tied[order]
        is_run_start = flag_run_starts(sort_keys[order])
        ranks[tied] = np.maximum.accumulate(sorted_positions * is_run_start)
        is_unresolved = ~(is_run_start & np.roll(is_run_start, -1)) & (
            suffix_lengths[tied] >= prefix_length
        )
        tied = tied[is_unresolved]
        sorted_positions = sorted_positions[is_unresolved]
        next_ranks = (ranks.take(tied + prefix_length, mode="clip") + 1) * (
            suffix_lengths[tied] > prefix_length
        )
        sort_keys = ranks[tied] * (n_symbols + 1) + next_ranks
        prefix_length *= 2
    return ranks


def join_texts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with an all-zero trigger around each. Return the symbols and each text's start offset."""
    starts = bounds + TRIGGER_LENGTH * np.arange(1, len(bounds) + 1)
    symbols = np.zeros(starts[-1], np.uint16)
    symbols[concat_ranges(starts[:-1], np.diff(bounds))] = data.astype(np.uint16) + 1
    return symbols, starts[:-1]


def sorted_suffixes(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Sort `positions` by the suffix that starts at each one. `symbols` must come from `join_texts`."""
    triggers = np.flatnonzero(
        (rolling_hashes(symbols, TRIGGER_LENGTH) >> 48) % MEAN_PHRASE_LENGTH == 0
    )
    trigger_gaps = np.diff(triggers)
    lengths = trigger_gaps + TRIGGER_LENGTH
    phrases = to_binary_array(
        symbols[concat_ranges(triggers[:-1], lengths)], lengths_to_bounds(lengths)
    ).dictionary_encode()

    dictionary, byte_bounds = flatten_bytes(phrases.dictionary)
    dictionary_bounds = byte_bounds // symbols.itemsize
    dictionary_ranks = suffix_ranks(dictionary.view(symbols.dtype), dictionary_bounds)

    entry_offsets = dictionary_bounds[phrases.indices.to_numpy()]
    parse = dictionary_ranks[entry_offsets]
    parse_ranks = np.append(suffix_ranks(parse, np.array([0, len(parse)])) + 1, 0)

    phrase_indices = lengths_to_group_ids(trigger_gaps)[positions]
    phrase_suffix_ranks = dictionary_ranks[
        (entry_offsets - triggers[:-1])[phrase_indices] + positions
    ]
    return positions[
        stable_argsort(
            phrase_suffix_ranks * len(parse_ranks) + parse_ranks[phrase_indices + 1]
        )
    ]
