"""Pre-tokenization for byte-level vocabularies, using vectorized operations on UTF-8 bytes."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seedline.llm.arrays import get_string_buffers, expand_run_lengths

# The pre-tokens that ``split`` produces: contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

SYMBOL, LETTER, NUMBER, BLANK = range(4)

# Whitespace is defined as the Unicode separators plus these control characters.
_WHITESPACE_PATTERN = r"[\p{Z}\t\n\v\f\r\x85]"

_SURROGATES = slice(0xD800, 0xE000)


def build_character_class_table() -> np.ndarray:
    """Map each code point to its class using Arrow's Unicode tables, which cover newer scripts than Python's."""
    code_points = np.delete(np.arange(sys.maxunicode + 1), _SURROGATES)
    chars = pa.array(map(chr, code_points.tolist()), pa.string())
    class_masks = (
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
        pc.match_substring_regex(chars, _WHITESPACE_PATTERN),
    )
    class_table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    class_table[code_points] = np.select(
        list(map(np.asarray, class_masks)), [LETTER, NUMBER, BLANK], SYMBOL
    )
    return class_table


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. ``data`` must be valid UTF-8."""
    byte_classes = class_table[data]
    is_multibyte = data > 127
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_indices, _ = expand_run_lengths(
        2 + np.searchsorted([0x800, 0x10000], code_points, side="right")
    )
    byte_classes[is_multibyte] = class_table[code_points][char_indices]
    return byte_classes


def _split_trailing_whitespace(
    data: np.ndarray,
    byte_classes: np.ndarray,
    is_split: np.ndarray,
    is_text_boundary: np.ndarray,
) -> None:
    """Split the last character off each whitespace run followed by text; a plain space joins the next pre-token."""
    last_positions = np.flatnonzero(
        (byte_classes == BLANK) & is_split[1:] & ~is_text_boundary[1:]
    )
    is_split[last_positions[data[last_positions] == ord(" ")] + 1] = False
    while (is_continuation := data[last_positions] >> 6 == 0b10).any():
        last_positions = last_positions - is_continuation
    is_split[last_positions] = True


def _join_contractions(
    data: np.ndarray, is_split: np.ndarray, is_text_boundary: np.ndarray
) -> None:
    """Join each apostrophe that starts a pre-token with the contraction suffix that follows it, if any."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True


def split(
    texts: pa.StringArray, class_table: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the matches of ``SPLIT_PATTERN`` in all texts, and the offsets at which each text's matches start."""
    data, text_offsets = get_string_buffers(texts)
    byte_classes = _classify_bytes(data, class_table)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    _split_trailing_whitespace(data, byte_classes, is_split, is_text_boundary)
    _join_contractions(data, is_split, is_text_boundary)
    split_offsets = np.flatnonzero(is_split).astype(np.int32)
    pre_tokens = pa.Array.from_buffers(
        pa.binary(),
        len(split_offsets) - 1,
        [None, pa.py_buffer(split_offsets), pa.py_buffer(data)],
    )
    return pre_tokens, np.searchsorted(split_offsets, text_offsets)
