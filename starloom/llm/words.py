"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    positions_in_sequence,
)

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE_TABLE = _make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _make_translation_table(
    code for code in range(0x80) if not chr(code).isalnum()
)


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode each text, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE):
        encoded = encode_texts(texts)
        padded = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        self.data = np.frombuffer(padded, np.uint8)
        is_word_byte = self.data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, reading its full length eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_chunks)
        offsets = 8 * positions_in_sequence(num_extra_chunks) + 8
        chunks = uint64_view[self.starts[word_idx] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        np.add.at(hashes, word_idx, mix64(mix64(chunks) + offsets.astype(np.uint64)))
        return mix64(hashes + lengths.astype(np.uint64))

    def code_points(self, texts: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_ranges = np.stack([self._text_starts[texts], byte_offsets])
        return np.diff(
            byte_ranges - np.searchsorted(continuations, byte_ranges), axis=0
        )[0]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` words, ordered by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    result = hashes[:num_windows].copy()
    for offset in range(1, width):
        result *= GOLDEN_GAMMA
        result += hashes[offset : offset + num_windows]
    return result
