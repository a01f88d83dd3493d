"""Tokenize Arrow string arrays with a pretrained tokenizer, matching the output of its library exactly.

Texts are split into segments at boundaries that no token can span. This limits the input size of each library
call regardless of text length, and lets a worker encode each distinct segment only once.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from lakeflux import storage
from lakeflux.llm.arrays import lengths_to_bounds, group_sums, slice_by_weight
from lakeflux.llm.batches import MIB, to_binary_array, make_byte_mask, flatten_bytes

BATCH_BYTES = 4 * MIB

_BYTES_PER_CALL = 64 * 1024
_PIECES_PER_STRING = 64
_MEMO_BYTES = 96 * MIB
_LETTERS = make_byte_mask(string.ascii_letters.encode())
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"
# UTF-8 encodings of non-ASCII whitespace, packed as integers. U+180E was whitespace until Unicode 6.3.
_MULTIBYTE_WHITESPACE = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
]


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if `flag_safe_boundaries` may not hold for the tokenizer.

    It holds for plain byte-level BPE, which never merges across the words matched by its pre-tokenizer regex.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    size_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    size_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(size_by_id), list(size_by_id.values())).astype(np.int32)


def _encodes_words_independently(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether a SentencePiece model encodes the text after a space the same way as standalone text.

    This holds for a BPE model (whose scores are ranks) that adds a prefix space and has no token with an inner space.
    """
    ids = list(range(len(model)))
    return (
        model.normalize("a b") == f"{_SPACE_MARK}a{_SPACE_MARK}b"
        and all(score.is_integer() for score in model.get_score(ids))
        and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) or " " in piece
            for piece in model.id_to_piece(ids)
        )
    )


def _find_word_separators(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that separate two words within the same text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    spaces = np.flatnonzero(
        flag_safe_boundaries(data)[:-1]
        & (data == ord(" "))
        & ~is_boundary[:-1]
        & ~is_boundary[1:]
    )
    return spaces[
        (data[spaces + 1] > ord(" "))
        & (
            _pack_trailing_three_bytes(data, spaces - 1)
            != int.from_bytes(_SPACE_MARK.encode())
        )
    ]


def _pack_trailing_three_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the three bytes ending at each offset into a single integer."""
    return sum(
        data.take(offsets - i, mode="clip").astype(np.int64) << 8 * i for i in range(3)
    )


def flag_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text, including the end offset, that no token can span.

    A safe boundary occurs before a space or line feed that is not preceded by whitespace, and before a period or
    comma that is preceded by an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_safe = np.ones(len(data) + 1, bool)
    is_safe[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    multibyte_ends = np.flatnonzero(is_safe[1:-1] & (prev_bytes >= 0x80))
    packed = _pack_trailing_three_bytes(data, multibyte_ends)
    is_safe[multibyte_ends + 1] = ~(
        np.isin(packed, _MULTIBYTE_WHITESPACE)
        | np.isin(packed & 0xFFFF, _MULTIBYTE_WHITESPACE)
    )
    punctuation_offsets = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_safe[punctuation_offsets + 1] = _LETTERS[prev_bytes[punctuation_offsets]]
    return is_safe


class TextEncoder:
    """A tokenizer wrapper that adds no BOS, EOS or padding tokens and never truncates.

    Args:
        model: the contents of a `tokenizers` JSON file or a SentencePiece model. Texts are split at safe boundaries
            for byte-level BPE and SentencePiece BPE; other tokenizer types receive each text unsplit.
    """

    def __init__(self, model: bytes, is_json: bool):
        if is_json:
            # Disable parallelism because Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_buffer(model)
            self._library.no_truncation()
            self._library.no_padding()
        else:
            self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._is_json = is_json
        self._token_sizes = _token_sizes(json.loads(model)) if is_json else None
        self._cuts_at_gaps = not is_json and _encodes_words_independently(self._library)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        segments, bounds = self._cut(texts)
        lengths = [
            ids.value_lengths().to_numpy()[indices]
            for ids, indices in self._encode_distinct(segments)
        ]
        return group_sums(np.concatenate([np.zeros(0, np.int32), *lengths]), bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the bounds of each text within it."""
        segments, bounds = self._cut(texts)
        chunks = [ids.take(indices) for ids, indices in self._encode_distinct(segments)]
        id_lists = pa.concat_arrays([pa.array([], self._known_ids.type), *chunks])
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[bounds].astype(
            np.int64
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of segments, and return it with the bounds of each text within it."""
        data, text_bounds = flatten_bytes(texts)
        is_split = (
            np.zeros(len(data) + 1, bool)
            if self._token_sizes is None
            else flag_safe_boundaries(data)
        )
        if self._cuts_at_gaps:
            # Drop the separators because SentencePiece prepends a space to each segment.
            separators = _find_word_separators(data, text_bounds)
            data = np.delete(data, separators)
            text_bounds = text_bounds - np.searchsorted(separators, text_bounds)
            is_split[separators - np.arange(len(separators))] = True
        is_split[text_bounds] = True
        split_offsets = np.flatnonzero(is_split)
        return to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, text_bounds
        )

    def _encode_distinct(
        self, segments: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each batch, yield the token ids of its distinct segments and the dictionary index of every segment."""
        for batch_slice in slice_by_weight(
            pc.binary_length(segments).to_numpy(), BATCH_BYTES
        ):
            dict_array = segments[batch_slice].dictionary_encode()
            dict_indices = pc.index_in(self._known, value_set=dict_array.dictionary)
            cache_indices = np.full(len(dict_array.dictionary), -1)
            cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
                dict_indices.is_valid()
            ).to_numpy()
            cache_misses = np.flatnonzero(cache_indices < 0)
            cache_indices[cache_misses] = len(self._known) + np.arange(
                len(cache_misses)
            )
            self._learn(dict_array.dictionary.take(cache_misses))
            ids = self._known_ids.take(cache_indices)
            if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
                self._known, self._known_ids = dict_array.dictionary, ids
            yield ids, dict_array.indices.to_numpy()

    def _learn(self, segments: pa.Array) -> None:
        encode = (
            self._call_library if self._token_sizes is None else self._encode_joined
        )
        encoded = [
            encode(segments[chunk])
            for chunk in slice_by_weight(
                pc.binary_length(segments).to_numpy(), _BYTES_PER_CALL
            )
        ]
        self._known = pa.concat_arrays([self._known, segments])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])

    def _encode_joined(self, segments: pa.Array) -> pa.Array:
        """Encode concatenated segments, which halves the library's cost, then split the ids by token byte length."""
        data, bounds = flatten_bytes(segments)
        is_split = ~flag_safe_boundaries(data)[bounds]
        is_split[::_PIECES_PER_STRING] = is_split[-1] = True
        ids = self._call_library(to_binary_array(data, bounds[is_split])).flatten()
        id_bounds = np.searchsorted(
            lengths_to_bounds(self._token_sizes[ids.to_numpy()]), bounds
        )
        return pa.ListArray.from_arrays(id_bounds.astype(np.int32), ids)

    def _call_library(self, strings: pa.Array) -> pa.Array:
        texts = strings.cast(pa.string()).to_pylist()
        if self._is_json:
            ids = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        else:
            ids = self._library.encode(texts, num_threads=1)
        return pa.array(ids, self._known_ids.type)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast a `.json` or `.model` file and return a function that gets the current worker's encoder.

    A path without a scheme refers to a file on the driver, which does not need to exist on the executors.
    """
    uri = (
        tokenizer_file
        if ":/" in tokenizer_file
        else f"file:{os.path.abspath(tokenizer_file)}"
    )
    broadcast_state = spark.sparkContext.broadcast(
        {"model": storage.read_bytes(spark, uri)}
    )

    def get_worker_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its segment cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(
                state["model"], tokenizer_file.endswith(".json")
            )
        return state["encoder"]

    return get_worker_encoder
