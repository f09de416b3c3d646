"""Lexicon and regex voters (labelling functions) for toxicity, and feature extraction for the classifier."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seedline.llm.words import Words

# Small English seed lexicons. Additional words and stems, in any language, are learned from labels.
SEED_LEXICONS = {
    "insults": "clown cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers moron morons scum scumbag",
    "contempt": "brainless disgusting dumb filth garbage idiotic pathetic stupid trash ugly vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap damn dickhead fuck fucker fucking piss prick shit wanker",
    "courtesy": "appreciate grateful kindly please regards sincerely sorry thank thanks welcome",
}
LEXICONS = (*SEED_LEXICONS, "learned_words", "learned_stems")

PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |just )?(?:an? |so )?(?:idiot|moron|loser|fool|stupid|waste of)",
    "threat": r"(?i)\bi(?:'ll| will|'m going to) (?:kill|hurt|destroy|beat) you|\bkill yourself|\bhope you die",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|screw you|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!!",
}

# Two voters combine all abusive lexicons: one fires on two or more hits, the other above this fraction of the words.
ABUSE_DENSITY_THRESHOLD = 0.005

VOTERS = (*LEXICONS, *PATTERNS, "repeated_abuse", "dense_abuse")

# The label that each voter votes for.
VOTER_POLARITIES = np.array([int(voter != "courtesy") for voter in VOTERS])

# Prefix lengths, in bytes, of the stems emitted alongside each word, so that inflected forms share evidence.
STEM_LENGTHS = (4, 5, 6, 7)

# Width of a term hash in bits. The lowest bit is set for stems.
TERM_BITS = 48

# Number of hash slots shared by the terms without dedicated features.
SHARED_HASH_SLOTS = 1 << 15

# Term density is occurrences per this many words, smoothed by adding the same number to the text's word count.
_DENSITY_WORDS = 100

_PREFILTER_SIZE = 1 << 18


def terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and term hash of every occurrence, first for whole words and then per stem length."""
    yield words.text, ((words.hashes >> 65 - TERM_BITS) << 1).view(np.int64)
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(words.lengths >= length)
        yield words.text[long_enough], (
            (words.stems(length)[long_enough] >> 64 - TERM_BITS) | 1
        ).view(np.int64)


def get_seed_terms() -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicon index and term hash of each word in ``SEED_LEXICONS``."""
    return next(terms(Words(pa.array(SEED_LEXICONS.values()))))


class TextFeatures(NamedTuple):
    """A chunk's text-by-voter ``votes`` matrix and its non-zero features, sorted by ``text`` and ``feature``."""

    votes: np.ndarray
    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray


class VoterEnsemble:
    """All voters, with the ``learned_terms`` selected from labels and their subset of ``lexicon_terms``.

    The features are the votes, the hits per lexicon, and the summed term counts and densities per slot. The seed
    words and the first ``dedicated_slots`` learned terms (all by default) get one slot each; the rest are hashed
    into ``SHARED_HASH_SLOTS`` slots. Votes and hits match on the term itself, so slot collisions do not affect them.
    """

    def __init__(
        self,
        learned_terms: np.ndarray,
        lexicon_terms: np.ndarray,
        dedicated_slots: int | None = None,
    ):
        self._telling = learned_terms
        self._listed = lexicon_terms
        self._own_slots = len(learned_terms[:dedicated_slots])
        seed_lexicon_idx, seed_terms = get_seed_terms()
        self._terms = np.union1d(seed_terms, learned_terms)
        self._membership = np.zeros((len(self._terms), len(LEXICONS)), np.int8)
        self._membership[self._terms.searchsorted(seed_terms), seed_lexicon_idx] = 1
        self._membership[
            self._terms.searchsorted(lexicon_terms),
            len(SEED_LEXICONS) + (lexicon_terms & 1),
        ] = 1
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[self._terms & (_PREFILTER_SIZE - 1)] = True
        has_dedicated_slot = np.isin(
            self._terms, np.union1d(seed_terms, learned_terms[:dedicated_slots])
        )
        slot_keys = np.where(
            has_dedicated_slot, self._terms, -1 - self._terms % SHARED_HASH_SLOTS
        )
        used_keys, self._slots = np.unique(slot_keys, return_inverse=True)
        self._slot_count = len(used_keys)
        self.feature_count = len(VOTERS) + len(LEXICONS) + 2 * self._slot_count

    def extended(
        self, learned_terms: np.ndarray, lexicon_terms: np.ndarray
    ) -> VoterEnsemble:
        """Return a copy with these terms added. The feature space is unchanged if their slots are already in use."""
        return VoterEnsemble(
            np.append(self._telling, learned_terms),
            np.append(self._listed, lexicon_terms),
            self._own_slots,
        )

    def read(self, texts: pa.StringArray) -> TextFeatures:
        """Apply every voter to each full text and return the votes and sparse features."""
        words = Words.of_any_script(texts)
        text_idx, term_idx, occurrences = self._known_terms(words)
        hits = np.zeros((len(texts), len(LEXICONS)))
        np.add.at(hits, text_idx, self._membership[term_idx] * occurrences[:, None])
        # A word can be in a seed lexicon and in both learned ones, so take the maximum to avoid double counting.
        seed_hits = (
            hits[:, : len(SEED_LEXICONS)] @ VOTER_POLARITIES[: len(SEED_LEXICONS)]
        )
        abuse_hits = np.maximum.reduce(
            [seed_hits, hits[:, -2], np.ceil(hits[:, -1] / len(STEM_LENGTHS))]
        )
        matches = [
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in PATTERNS.values()
        ]
        votes = np.column_stack(
            [
                hits > 0,
                *matches,
                abuse_hits >= 2,
                abuse_hits > words.counts * ABUSE_DENSITY_THRESHOLD,
            ]
        ).astype(np.int64)

        summary = np.hstack([votes, np.log1p(hits)])
        summary_text_idx, summary_feature_idx = summary.nonzero()
        density = (
            occurrences * _DENSITY_WORDS / (words.counts[text_idx] + _DENSITY_WORDS)
        )
        pair_keys, pair_idx = np.unique(
            text_idx * self._slot_count + self._slots[term_idx], return_inverse=True
        )
        sums = [
            np.bincount(pair_idx, values)
            for values in (np.minimum(occurrences, 3) / 3, np.minimum(density, 3))
        ]
        text_idx, slot = np.divmod(pair_keys, self._slot_count)
        text_idx = np.concatenate([summary_text_idx, text_idx, text_idx])
        feature_idx = np.concatenate(
            [
                summary_feature_idx,
                summary.shape[1] + 2 * slot,
                summary.shape[1] + 2 * slot + 1,
            ]
        )
        feature_values = np.concatenate([summary[summary != 0], *sums])
        order = np.lexsort((feature_idx, text_idx))
        return TextFeatures(
            votes, text_idx[order], feature_idx[order], feature_values[order]
        )

    def _known_terms(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, vocabulary index and occurrence count of each (text, known term) pair."""
        pair_keys = []
        for text_idx, term in terms(words):
            candidates = np.flatnonzero(self._sieve[term & (_PREFILTER_SIZE - 1)])
            term_idx = np.minimum(
                self._terms.searchsorted(term[candidates]), len(self._terms) - 1
            )
            pair_keys.append(
                (text_idx[candidates] * len(self._terms) + term_idx)[
                    self._terms[term_idx] == term[candidates]
                ]
            )
        pair_keys, occurrences = np.unique(
            np.concatenate(pair_keys), return_counts=True
        )
        return *np.divmod(pair_keys, len(self._terms)), occurrences
