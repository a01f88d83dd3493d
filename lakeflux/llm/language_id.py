"""Span-level language identification.

Each word's script restricts its candidate languages. A character n-gram model scores the word against each
candidate, and Viterbi decoding labels the word sequence with a penalty for every language switch. Names and
loanwords therefore take the language of their sentence, while longer foreign passages get their own span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.llm.arrays import (
    lengths_to_bounds,
    group_sums,
    lengths_to_group_ids,
    concat_ranges,
)
from lakeflux.llm.batches import MIB, Batches, split_batches_by_bytes, to_struct_lists
from lakeflux.llm.documents import doc_id, sanitized_text
from lakeflux.llm.scripts import N_SCRIPTS, ScriptWords, WordFinder
from lakeflux.llm.viterbi import viterbi_decode
from lakeflux.operators.frames import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING_WEIGHT = 0.02
_MIN_SCRIPT_FRACTION = 0.01
# Scores are integers in units of 1/64 nat, so sums do not depend on summation order.
_SCORE_UNITS_PER_NAT = 64
_MAX_WORD_SCORE_GAP = 8 * _SCORE_UNITS_PER_NAT
_EXCLUDED_SCORE = -(1 << 24)
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, lang: string, confidence: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Script usage and n-gram bucket log probabilities per language, ordered by descending training data size."""

    languages: tuple[str, ...]
    uses_script: np.ndarray
    gram_scores: np.ndarray


def _hash_ngrams(words: ScriptWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of the distinct words' n-grams and the n-gram count per word.

    Words are zero-padded so that n-grams capture word boundaries.
    """
    offsets = lengths_to_bounds(words.lengths + _MAX_NGRAM_LENGTH)
    padded = np.zeros(offsets[-1], np.uint32)
    padded[concat_ranges(offsets[:-1] + 1, words.lengths)] = words.spelling
    hashes = np.ones(len(padded), np.uint32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[: max(len(padded) - length + 1, 0)] ^ padded[length - 1 :]
        ) * np.uint32(0x9E3779B1)
        counts = np.maximum(words.lengths + 3 - length, 1)
        yield hashes[concat_ranges(offsets[:-1], counts)] >> (32 - _BUCKET_BITS), counts


def _count_features(examples: Batches) -> Batches:
    """Count n-grams per bucket and characters per script for each language. Script feature ids follow the buckets."""
    finder = WordFinder()
    totals = defaultdict(lambda: np.zeros(_N_BUCKETS + N_SCRIPTS))
    for batch in split_batches_by_bytes(examples, "text", 4 * MIB):
        for language in batch["lang"].unique().to_pylist():
            words = finder.words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.lengths))
            for buckets, counts in _hash_ngrams(words):
                totals[language][:_N_BUCKETS] += np.bincount(
                    buckets, np.repeat(word_counts, counts), _N_BUCKETS
                )
            totals[language][_N_BUCKETS:] += np.bincount(
                words.scripts, word_counts * words.lengths, N_SCRIPTS
            )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "feature": nonzero,
                "total": counts[nonzero],
            }
        )


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`.

    Model size depends only on the number of languages. Languages whose texts contain no letters are dropped.

    Raises:
        TooManyValuesError: if there are more than `MAX_LANGUAGES` languages.
    """
    train_df = examples.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.col("lang").isNotNull()
    )
    langs = sorted(
        lang
        for (lang,) in collect_bounded(
            train_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    partial_counts_df = train_df.mapInArrow(
        _count_features, "lang string, feature bigint, total double"
    )
    feature_counts = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.zeros((len(langs), _N_BUCKETS + N_SCRIPTS))
    lang_indices = pc.index_in(
        feature_counts["lang"], pa.array(langs, pa.string())
    ).to_numpy()
    totals[lang_indices, feature_counts["feature"].to_numpy()] = feature_counts[
        "total"
    ].to_numpy()

    char_counts = totals[:, _N_BUCKETS:].sum(axis=1)
    lang_order = np.argsort(-char_counts, kind="stable")[
        : np.count_nonzero(char_counts)
    ]
    ngrams = totals[lang_order, :_N_BUCKETS]
    scripts = totals[lang_order, _N_BUCKETS:]
    # Unseen n-grams get the same probability in every language, so smoothing does not favour low-resource ones.
    probs = (1 - _SMOOTHING_WEIGHT) * ngrams / ngrams.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING_WEIGHT / _N_BUCKETS
    return LanguageModel(
        tuple(langs[i] for i in lang_order),
        scripts >= _MIN_SCRIPT_FRACTION * char_counts[lang_order, None],
        np.round(np.log(probs) * _SCORE_UNITS_PER_NAT / _MAX_NGRAM_LENGTH).astype(
            np.int16
        ),
    )


def _score_words(
    model: LanguageModel, words: ScriptWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate languages for the words' scripts, and each word's scores relative to its best candidate.

    A word in a script unknown to the model allows every language and scores 0 for all of them.
    """
    is_known = model.uses_script.any(axis=0)[words.scripts]
    allowed = model.uses_script[:, words.scripts] | ~is_known
    candidates = np.flatnonzero(allowed.any(axis=1))
    scores = np.zeros((len(candidates), len(words.lengths)), np.int64)
    for buckets, counts in _hash_ngrams(words):
        offsets = lengths_to_bounds(counts)[:-1]
        for lang_scores, language in zip(scores, candidates):
            lang_scores += np.add.reduceat(
                model.gram_scores[language].take(buckets), offsets, dtype=np.int64
            )
    allowed = allowed[candidates]
    relative_scores = is_known * (
        scores - scores.max(axis=0, where=allowed, initial=scores.min(initial=0))
    )
    clipped = np.where(
        allowed, np.maximum(relative_scores, -_MAX_WORD_SCORE_GAP), _EXCLUDED_SCORE
    ).astype(np.int32)
    return candidates, clipped.take(words.codes, axis=1)


def _identify_batches(model: LanguageModel, penalty: int, docs: Batches) -> Batches:
    finder = WordFinder()
    lang_names = pa.array([*model.languages, UNDETERMINED])
    for batch in split_batches_by_bytes(
        docs, "text", 16 * MIB // max(len(model.languages), 4)
    ):
        words = finder.words(batch["text"])
        candidates, scores = _score_words(model, words)
        span_starts, labels = viterbi_decode(scores, words.bounds, penalty)
        span_langs = candidates[labels]
        span_word_bounds = np.append(span_starts, len(words.codes))

        span_scores = (
            np.add.reduceat(scores, span_starts, axis=1, dtype=np.int64)
            / _SCORE_UNITS_PER_NAT
        )
        confidence = np.exp(
            span_scores[labels, np.arange(len(span_starts))]
            - np.logaddexp.reduce(span_scores, axis=0)
        )
        word_lengths = words.lengths[words.codes]
        letters_per_span = group_sums(word_lengths, span_word_bounds)
        span_bounds = np.searchsorted(span_starts, words.bounds)
        votes = np.zeros((len(batch), len(lang_names)))
        np.add.at(
            votes,
            (lengths_to_group_ids(np.diff(span_bounds)), span_langs),
            letters_per_span * confidence,
        )
        letters_per_doc = group_sums(letters_per_span, span_bounds)
        last_word_indices = span_word_bounds[1:] - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": lang_names.take(
                    np.where(
                        letters_per_doc > 0, votes.argmax(axis=1), len(model.languages)
                    )
                ),
                "score": np.minimum(
                    votes.max(axis=1) / np.maximum(letters_per_doc, 1), 1
                ),
                "spans": to_struct_lists(
                    span_bounds,
                    start=words.starts[span_starts],
                    end=words.starts[last_word_indices]
                    + word_lengths[last_word_indices],
                    lang=lang_names.take(span_langs),
                    confidence=confidence,
                ),
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for every row, in a single pass with no shuffle.

    Each span is a half-open character range with a language and a confidence. `lang_pred` is the language
    with the highest confidence-weighted letter count, and `score` is that count divided by the total number
    of letters. Ties go to the language with more training data.

    Text that is null or has no letters gets `und`, score 0 and no spans, as does all text if the model has no
    languages. Long texts are not truncated. Rows with null or duplicate ids each get a result, other columns
    are ignored, and empty input returns an empty DataFrame.

    Args:
        switch_penalty: cost of a language switch, in nats. A single word contributes at most 8 nats.
    """
    if not 0 <= switch_penalty <= 10_000:
        raise ValueError("switch_penalty must lie between 0 and 10,000.")
    texts_df = docs.select(
        doc_id(), sanitized_text() if model.languages else F.lit("").alias("text")
    )
    identify_fn = partial(
        _identify_batches, model, round(switch_penalty * _SCORE_UNITS_PER_NAT)
    )
    return texts_df.mapInArrow(
        identify_fn,
        f"doc_id bigint, lang_pred string, score double, spans {_SPANS_TYPE}",
    )
