"""Unicode script ranges and script-aware tokenization for batches of texts."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.words import decode_texts

# Unicode blocks of widely used scripts. Letters outside these ranges are classified as "other".
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "oriya": [(0x0B00, 0x0B7F)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("none", "mark", "other", *SCRIPT_RANGES)

_NONE, _MARK, _OTHER = range(3)
# Scripts from this index onward are tokenized as one word per character.
_UNSPACED = SCRIPTS.index("kana")


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script and lowercase (0 for non-word characters)."""
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lowercase.view("U1")
    is_letter = np.strings.isalpha(characters)
    is_upper = np.strings.isupper(characters)
    script_ids = np.full(len(lowercase), _OTHER, np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            script_ids[first : last + 1] = SCRIPTS.index(name)
    script_ids[~is_letter] = _NONE
    script_ids[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = _MARK
    lowercase[is_upper] = [
        ord(chr(code).lower()[0]) for code in np.flatnonzero(is_upper)
    ]
    lowercase[script_ids == _NONE] = 0
    return script_ids, lowercase


class ScriptTokens:
    """A batch of texts tokenized into words: runs of same-script letters and combining marks.

    Word ``i`` is ``codes[starts[i]:ends[i]]`` in script ``scripts[i]``; ``codes`` is 0 between
    words. Text ``t`` begins at ``text_starts[t]`` and has ``counts[t]`` words.
    """

    def __init__(self, texts: pa.Array):
        strings = decode_texts(texts)
        code_points = np.frombuffer(
            " ".join([" ", *strings, " "]).encode("utf-32-le"), np.uint32
        )
        script_ids, self.codes = (
            table.take(code_points) for table in _build_code_point_tables()
        )
        if (script_ids == _MARK).any():
            base_char_indices = np.where(
                script_ids == _MARK, 0, np.arange(len(script_ids))
            )
            script_ids = script_ids[np.maximum.accumulate(base_char_indices)]
            self.codes[script_ids == _NONE] = 0
        boundaries = (
            np.flatnonzero(
                (script_ids[1:] != script_ids[:-1]) | (script_ids[1:] >= _UNSPACED)
            )
            + 1
        )
        is_word = script_ids[boundaries[:-1]] != _NONE
        self.starts = boundaries[:-1][is_word]
        self.ends = boundaries[1:][is_word]
        self.scripts = script_ids[self.starts]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in strings]) + 2
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
