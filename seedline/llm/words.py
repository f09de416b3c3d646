"""Vectorized word tokenization and hashing for a chunk of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seedline.llm.arrays import (
    GOLDEN_RATIO_64,
    get_string_buffers,
    mix64,
    expand_run_lengths,
)

# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit integer.
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Scripts written without spaces between words.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")

# Matches a non-ASCII punctuation mark or space, or one character of an unspaced script with its combining marks.
_WORD_BREAK_PATTERN = r"[^\x00-\x7F\PP]|[^\x00-\x7F\PZ]|([%s]\pM*)" % "".join(
    rf"\p{{{name}}}" for name in UNSPACED_SCRIPTS
)


class Words:
    """The words of a chunk of texts, in order: runs of ASCII letters, digits and non-ASCII characters, A-Z lowercased.

    ``counts`` has one entry per text. ``text``, ``position`` and ``remaining`` have one per word: the index
    of its text, its position in that text, and the number of words from it to the end of that text.
    """

    def __init__(self, texts: pa.StringArray):
        text_bytes, text_offsets = get_string_buffers(
            pc.ascii_lower(pc.binary_join_element_wise(texts, "", " "))
        )
        # Pad with eight bytes so that a 64-bit integer can be read at any byte offset.
        self._bytes = data = np.pad(text_bytes, (0, 8))
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self._starts
        self.counts = np.diff(np.searchsorted(self._starts, text_offsets))
        self.text, self.position = expand_run_lengths(self.counts)
        self.remaining = self.counts[self.text] - self.position
        self._heads = self._read(self._starts, self.lengths)
        self.hashes = self._hash()

    @classmethod
    def of_any_script(cls, texts: pa.StringArray) -> Words:
        """Tokenize, also splitting on non-ASCII punctuation and spaces. Each unspaced-script character is a word."""
        return cls(pc.replace_substring_regex(texts, _WORD_BREAK_PATTERN, r" \1 "))

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most 8) of each word."""
        return mix64(self._heads & _BYTE_PREFIX_MASKS[length])

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, size):
            next_hashes = np.where(
                self.remaining[:-offset] > offset, self.hashes[offset:], 0
            )
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-offset] += next_hashes
        return mix64(ngram_hashes)

    def spell(self, indexes: np.ndarray, null_mask: np.ndarray) -> pa.StringArray:
        """Return the words at ``indexes`` as strings, with null wherever ``null_mask`` is set."""
        # Words and separators alternate in this view of the bytes.
        offsets = np.append(self._edges, len(self._bytes)).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(self._edges), pa.py_buffer(offsets), pa.py_buffer(self._bytes)
        )
        return segments.take(pa.array(2 * indexes, mask=null_mask))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        return uint64_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def _hash(self) -> np.ndarray:
        hashes = mix64(self._heads + GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self.lengths > 8)
        run_idx, block_idx = expand_run_lengths((self.lengths[long_words] - 1) // 8)
        word_idx = long_words[run_idx]
        byte_offsets = 8 * (block_idx + 1)
        blocks = self._read(
            self._starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes
