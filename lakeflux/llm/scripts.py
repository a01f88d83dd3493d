"""Unicode script ranges and script-aware word segmentation."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeflux.llm.arrays import lengths_to_bounds
from lakeflux.llm.batches import to_binary_array, flatten_bytes

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
NO_SCRIPT = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1


@dataclass(frozen=True)
class ScriptWords:
    """The lowercased, dictionary-encoded words of a batch of texts.

    Word i has dictionary index `codes[i]` and character offset `starts[i]` within its text; `bounds` delimits
    each text's words. The dictionary is stored as concatenated code points (`spelling`) and word `lengths`.
    """

    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    spelling: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray


class WordFinder:
    """Splits text into words: maximal same-script runs of letters and combining marks with at least one letter."""

    def __init__(self) -> None:
        self._is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )
        self._script = self._is_letter * np.uint8(OTHER_SCRIPT)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                code_points = [
                    code
                    for code in range(first, last + 1)
                    if unicodedata.category(chr(code))[0] in "LM"
                ]
                self._script[code_points] = script_id

    def words(self, texts: pa.Array) -> ScriptWords:
        lowercased = pc.utf8_lower(texts)
        code_points = np.frombuffer(
            flatten_bytes(lowercased)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        text_bounds = lengths_to_bounds(pc.utf8_length(lowercased).to_numpy())
        scripts = self._script.take(code_points)
        is_word_char = scripts != NO_SCRIPT
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = scripts[1:] != scripts[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_char)
        ends = np.flatnonzero(is_boundary[1:] & is_word_char) + 1

        encoded = to_binary_array(
            code_points[is_word_char], lengths_to_bounds(ends - starts)
        ).dictionary_encode()
        content, byte_bounds = flatten_bytes(encoded.dictionary)
        vocab = content.view("<u4")
        vocab_starts = byte_bounds[:-1] // 4
        codes = encoded.indices.to_numpy()
        has_letter = np.logical_or.reduceat(self._is_letter[vocab], vocab_starts)[codes]
        codes = codes[has_letter]
        starts = starts[has_letter]
        bounds = np.searchsorted(starts, text_bounds)
        starts -= np.repeat(text_bounds[:-1], np.diff(bounds))
        return ScriptWords(
            codes,
            starts,
            bounds,
            vocab,
            np.diff(byte_bounds) // 4,
            self._script[vocab[vocab_starts]],
        )
