"""Near-duplicate similarity settings, and clustering of near-duplicates within a small group of texts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from seedline.llm.arrays import counts_to_offsets, expand_run_lengths
from seedline.llm.dart_minhash import ShingleSets, compute_band_keys

# Prevents floating-point error in weight sums from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9

Weight = TypeVar("Weight", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and the MinHash LSH parameters used to find pairs that meet it.

    Similarity is the weighted Jaccard index of the shingles, each with weight 1 + ln(occurrences); for texts
    with no repeated shingles it is the plain Jaccard index. A pair with similarity s shares no bucket with
    probability (1 - s^rows_per_band)^bands: by default 6e-5 at 0.8 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and shingles and bands must not be empty."
            )

    def shingles(self, texts: pa.StringArray) -> ShingleSets:
        """Return the weighted shingles of each text."""
        return ShingleSets.of_texts(texts, self.shingle_words)

    def buckets(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's LSH bucket in each band."""
        return compute_band_keys(
            self.shingles(texts), self.bands, self.rows_per_band, self.seed
        )

    def reached(self, overlap: Weight, combined_weight: Weight) -> Weight:
        """Check whether two sets meet the threshold, given their overlap and the sum of their total weights."""
        return overlap >= combined_weight * (
            self.threshold / (1 + self.threshold) - _TOLERANCE
        )

    def classes(self, texts: pa.StringArray) -> np.ndarray:
        """Label each text with the index of a representative of its connected component of near-duplicates.

        Expects a small group of texts that each contain words. Texts with the highest fraction of shared weight
        go first. Each is compared only with texts in other components, pruned using shared weight as an upper
        bound on overlap, so near-duplicates cost one comparison each.
        """
        shingle_sets = self.shingles(texts)
        _, shingle_ids, doc_freqs = np.unique(
            shingle_sets.shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shingle_ids = shingle_ids[is_shared]
        weights = shingle_sets.weights[is_shared]
        text_ids = shingle_sets.owners()[is_shared]
        counts = np.bincount(text_ids, minlength=len(texts))
        shared_weights = np.bincount(text_ids, weights, len(texts))
        offsets = counts_to_offsets(counts)
        totals = shingle_sets.totals()
        labels = np.arange(len(texts))

        order = np.argsort(-shared_weights / totals)
        order = order[self.reached(shared_weights, totals + shared_weights)[order]]
        for start, pivot in enumerate(order[:-1], 1):
            candidates = order[start:][labels[order[start:]] != labels[pivot]]
            candidates = candidates[
                self.reached(
                    np.minimum(shared_weights[candidates], shared_weights[pivot]),
                    totals[candidates] + totals[pivot],
                )
            ]
            if len(candidates):
                pivot_slice = slice(offsets[pivot], offsets[pivot + 1])
                pivot_weights = np.zeros(len(doc_freqs))
                pivot_weights[shingle_ids[pivot_slice]] = weights[pivot_slice]
                candidate_idx, entry_idx = expand_run_lengths(counts[candidates])
                entry_idx += offsets[candidates][candidate_idx]
                overlap = np.bincount(
                    candidate_idx,
                    np.minimum(
                        weights[entry_idx], pivot_weights[shingle_ids[entry_idx]]
                    ),
                    len(candidates),
                )
                matches = candidates[
                    self.reached(overlap, totals[candidates] + totals[pivot])
                ]
                labels[np.isin(labels, labels[matches])] = labels[pivot]
        return labels
