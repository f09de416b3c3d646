"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

Each shingle defines a weight-by-time plane, divided into unit cells. Hashes determine the number of
darts (random points) in a cell (Poisson with mean 1), their positions and their signature coordinates,
so the darts are identical for all texts. A text accepts the darts below its weight for that shingle and
keeps the earliest per coordinate. The probability that two texts match in a coordinate then equals their
weighted Jaccard similarity. Only the first k log k darts are generated, so a text with n shingles costs
O(n + k log k) rather than O(nk).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seedline.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    counts_to_offsets,
    expand_run_lengths,
)
from seedline.llm.words import Words

# Keys pack the shingle hash into the low bits and the text index into the rest, so one sort orders a chunk.
_SHINGLE_BITS = 48

# Number of darts in a cell, looked up by the top 16 bits of the cell's hash.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

_NO_DART = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """The distinct shingles of a chunk of texts, sorted within each text, and their weights."""

    counts: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.StringArray, size: int) -> ShingleSets:
        """Build shingles of ``size`` lowercased words, weighted 1 + ln(occurrences). A shorter text is one shingle."""
        words = Words.of_any_script(pc.utf8_lower(texts))
        is_start = (words.remaining >= size) | (words.position == 0)
        keys = (words.text[is_start].view(np.uint64) << _SHINGLE_BITS) | (
            words.grams(size)[is_start] >> 64 - _SHINGLE_BITS
        )
        keys, occurrences = np.unique(keys, return_counts=True)
        counts = np.bincount(
            (keys >> _SHINGLE_BITS).view(np.int64), minlength=len(texts)
        )
        return cls(counts, keys & ((1 << _SHINGLE_BITS) - 1), 1 + np.log(occurrences))

    def to_lists(self) -> list[pa.ListArray]:
        """Return the shingles and the weights as Arrow list arrays with one list per text."""
        return [
            to_list_array(counts_to_offsets(self.counts), values)
            for values in (self.shingles.view(np.int64), self.weights)
        ]

    def owners(self) -> np.ndarray:
        """Return the text index of each shingle."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.owners(), self.weights, len(self.counts)).astype(float)


def compute_signatures(
    shingle_sets: ShingleSets, signature_length: int, seed: int = 0
) -> np.ndarray:
    """Return the time of the earliest dart per set and coordinate. The time serves as the dart's identifier."""
    # A strip spans one unit of a shingle's weight along the whole time axis; a set covers its last strip only partially.
    shingle_idx, level = expand_run_lengths(
        np.ceil(shingle_sets.weights).astype(np.int64)
    )
    strip_hash = mix64(
        mix64(shingle_sets.shingles[shingle_idx] + np.uint64(seed))
        + level.view(np.uint64) * GOLDEN_RATIO_64
    )
    strip_threshold = (
        np.minimum(shingle_sets.weights[shingle_idx] - level, 1) * (1 << 16)
    ).astype(np.uint64)
    strip_to_set = shingle_sets.owners()[shingle_idx]

    signatures = np.full((len(shingle_sets.counts), signature_length), _NO_DART)
    num_steps = np.ceil(
        signature_length
        * (math.log(signature_length) + 1)
        / np.maximum(shingle_sets.totals(), 1)
    ).astype(np.int64)
    elapsed = np.zeros_like(num_steps)
    is_incomplete = shingle_sets.counts > 0
    while is_incomplete.any():
        strip_idx, time_step = expand_run_lengths(
            (num_steps * is_incomplete)[strip_to_set]
        )
        time_step = (time_step + elapsed[strip_to_set][strip_idx]).view(np.uint64)
        cell_hash = mix64(strip_hash[strip_idx] + time_step * GOLDEN_RATIO_64)
        cell_idx, dart_idx = expand_run_lengths(
            _DART_COUNT_LOOKUP[(cell_hash >> 48).view(np.int64)]
        )
        darts = mix64(cell_hash[cell_idx] + dart_idx.view(np.uint64) * GOLDEN_RATIO_64)
        strip_idx = strip_idx[cell_idx]
        # A dart's hash encodes its time within the cell (32 bits), its weight offset (16) and its coordinate (16).
        times = np.where(
            (darts >> 16) & 0xFFFF < strip_threshold[strip_idx],
            (time_step[cell_idx] << 32) | (darts >> 32),
            _NO_DART,
        )
        coordinate = (((darts & 0xFFFF) * signature_length) >> 16).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            strip_to_set[strip_idx] * signature_length + coordinate,
            times,
        )
        is_incomplete &= (signatures == _NO_DART).any(axis=1)
        elapsed, num_steps = elapsed + num_steps, (elapsed + num_steps + 2) // 3
    return signatures


def compute_band_keys(
    shingle_sets: ShingleSets, num_bands: int, rows_per_band: int, seed: int = 0
) -> pa.ListArray:
    """Return one LSH key per signature band for each set. Empty sets get no keys."""
    is_nonempty = shingle_sets.counts > 0
    banded_signatures = compute_signatures(
        shingle_sets, num_bands * rows_per_band, seed
    )[is_nonempty].reshape(-1, rows_per_band, num_bands)
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(rows_per_band):
        keys = mix64(keys + banded_signatures[:, row])
    return to_list_array(
        counts_to_offsets(is_nonempty * num_bands), keys.ravel().view(np.int64)
    )
