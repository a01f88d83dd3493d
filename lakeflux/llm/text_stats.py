"""Text statistics used by the quality rules and the quality classifier.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeflux.llm.arrays import (
    lengths_to_bounds,
    group_sums,
    lengths_to_group_ids,
    factorize_pairs,
)
from lakeflux.llm.batches import (
    MIB,
    NON_WHITESPACE_MASK,
    make_byte_mask,
    flatten_bytes,
    split_words,
)

BATCH_BYTES = MIB
REPEAT_WINDOW = 5

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a five-word window that occurs twice or more, the first time included",
    "n_lines": "lines with a word",
    "dup_line_chars": "code points in the lines that equal an earlier one",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the commonest word",
    "n_letters": "letters A to Z in either case, and characters outside ASCII",
    "n_capitals": "letters A to Z in upper case",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_blocked_words": "words on the block list, ignoring case and surrounding punctuation",
    "n_suspect_words": "words on the list of suspect words, compared in the same way",
}

_CHARACTER_CLASSES = {
    "word_chars": NON_WHITESPACE_MASK & ~make_byte_mask(range(0x80, 0xC0)),
    "n_symbols": make_byte_mask(b"#*$%&|<>"),
    "n_letters": make_byte_mask([*string.ascii_letters.encode(), *range(0xC0, 0x100)]),
    "n_capitals": make_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": make_byte_mask(string.digits.encode()),
    "n_exclamations": make_byte_mask(b"!"),
}


def _count_characters(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    histograms = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, bounds[1:-1])]
    )
    return {
        name: histograms[:, byte_mask].sum(axis=1)
        for name, byte_mask in _CHARACTER_CLASSES.items()
    }


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be numbered in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_counts = lines_by_text.value_lengths().to_numpy()
    bounds = lengths_to_bounds(line_counts)
    is_nonblank = pc.binary_length(pc.ascii_trim(lines, " \t\v\f\r")).to_numpy() > 0
    is_duplicate = is_nonblank & ~_is_first_occurrence(
        factorize_pairs(
            lengths_to_group_ids(line_counts),
            lines.dictionary_encode().indices.to_numpy(),
        )
    )
    return {
        "n_lines": group_sums(is_nonblank, bounds),
        "n_dup_lines": group_sums(is_duplicate, bounds),
        "dup_line_chars": group_sums(
            is_duplicate * pc.utf8_length(lines).to_numpy(), bounds
        ),
    }


def _in_repeated_window(word_codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag the words covered by a repeated n-gram. `word_codes` must not be shared between texts."""
    ngram_codes, width = word_codes, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        ngram_codes = factorize_pairs(ngram_codes[:-step], ngram_codes[step:])
        width += step
    starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    starts = starts[text_ids[starts] == text_ids[starts + REPEAT_WINDOW - 1]]
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation for word list lookups."""
    return pc.utf8_lower(pc.ascii_trim(words.cast(pa.string()), string.punctuation))


def _compute_word_stats(
    data: np.ndarray,
    bounds: np.ndarray,
    blocked_words: Collection[str],
    suspect_words: Collection[str],
) -> dict[str, np.ndarray]:
    words = split_words(data, bounds)
    n_words = np.diff(words.bounds)
    text_ids = lengths_to_group_ids(n_words)
    encoded = words.values.dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    text_word_codes = factorize_pairs(text_ids, vocab_ids)
    is_first = _is_first_occurrence(text_word_codes)
    top_word_count = np.zeros(len(n_words), np.int64)
    np.maximum.at(top_word_count, text_ids[is_first], np.bincount(text_word_codes))
    normalized_vocab = normalize_words(encoded.dictionary)

    def count_matches(word_list: Collection[str]) -> np.ndarray:
        is_match = pc.is_in(
            normalized_vocab, pc.utf8_lower(pa.array(word_list, pa.string()))
        )
        return group_sums(
            is_match.to_numpy(zero_copy_only=False)[vocab_ids], words.bounds
        )

    return {
        "n_words": n_words,
        "n_repeat_words": group_sums(
            _in_repeated_window(text_word_codes, text_ids), words.bounds
        ),
        "n_distinct_words": group_sums(is_first, words.bounds),
        "top_word_count": top_word_count,
        "n_blocked_words": count_matches(blocked_words),
        "n_suspect_words": count_matches(suspect_words),
    }


def measure(
    texts: pa.Array,
    blocked_words: Collection[str] = (),
    suspect_words: Collection[str] = (),
) -> dict[str, np.ndarray]:
    """Compute the `MEASUREMENTS` for one or more texts. Words and lines are compared exactly, not by hash."""
    data, bounds = flatten_bytes(texts)
    counts = _count_characters(data, bounds) | _compute_line_stats(texts)
    counts |= _compute_word_stats(data, bounds, blocked_words, suspect_words)
    return {name: counts[name] for name in MEASUREMENTS}
