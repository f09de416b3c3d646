"""A vectorized cuckoo filter (Fan et al., 2014) over arrays of 64-bit digests."""

from __future__ import annotations

import numpy as np

from seedline.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 16

# An insertion overflows if any fingerprint is still unplaced after this many eviction rounds.
MAX_KICKS = 200


class CuckooFilter:
    """A power-of-two number of buckets of 16-bit fingerprints; 0 marks a free slot.

    There are no false negatives. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def holding(
        cls, digests: np.ndarray, num_buckets: int = INITIAL_BUCKETS
    ) -> CuckooFilter:
        """Build the smallest filter with at least ``num_buckets`` buckets that fits the distinct ``digests``."""
        while True:
            candidate = cls(np.zeros(num_buckets * SLOTS_PER_BUCKET, np.uint16))
            if candidate.add(digests):
                return candidate
            num_buckets *= 2

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the digests that may be in the filter."""
        fingerprints, buckets = self._locate(digests)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def add(self, digests: np.ndarray) -> bool:
        """Add digests that are not in the filter. Return False on overflow, after which the filter must be rebuilt."""
        if len(digests) > self.slots.size - np.count_nonzero(self.slots):
            return False
        fingerprints, buckets = self._locate(digests)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket. Evicted and still-pending fingerprints retry in their alternate bucket.
            target_buckets, insert_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[target_buckets] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(insert_idx)),
            )
            self.slots[target_buckets, slot], fingerprints[insert_idx] = (
                fingerprints[insert_idx],
                self.slots[target_buckets, slot],
            )
            is_pending = fingerprints != 0
            fingerprints, buckets = fingerprints[is_pending], self._other(
                buckets[is_pending], fingerprints[is_pending]
            )
        return not len(fingerprints)

    def remove(self, digests: np.ndarray) -> None:
        """Remove distinct digests, all of which must have been added."""
        fingerprints, buckets = self._locate(digests)
        # Colliding fingerprints of different digests can fill both candidate buckets and are cleared one at a time.
        for _ in range(4 * SLOTS_PER_BUCKET):
            matches = self.slots[buckets] == fingerprints[:, None]
            match_idx = np.flatnonzero(matches.any(axis=1))
            cleared_slots, first_idx = np.unique(
                (buckets * SLOTS_PER_BUCKET + matches.argmax(axis=1))[match_idx],
                return_index=True,
            )
            self.slots.flat[cleared_slots] = 0
            fingerprints = np.delete(fingerprints, match_idx[first_idx])
            buckets = np.delete(buckets, match_idx[first_idx])
            buckets = self._other(buckets, fingerprints)

    def _locate(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(digests.view(np.uint64))
        return np.maximum(hashes >> 48, 1).astype(np.uint16), (
            hashes & (len(self.slots) - 1)
        ).view(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) & (len(self.slots) - 1)
        ).view(np.int64)


class DigestShard:
    """One index shard: the sorted live ``digests``, their reference counts (``copies``) and a cuckoo prefilter."""

    def __init__(
        self,
        digests: np.ndarray,
        copies: np.ndarray,
        cuckoo_filter: CuckooFilter | None = None,
    ):
        self.digests, self.copies = digests, copies.copy()
        self.cuckoo = cuckoo_filter or CuckooFilter.holding(digests)

    def insert(self, digests: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Increment the reference counts of distinct digests and return a mask of those that hit the filter."""
        hits = self.cuckoo.contains(digests)
        is_stored, positions = self._confirm(digests, hits)
        self.copies[positions] += copies[is_stored]
        new_idx = np.flatnonzero(~is_stored)[np.argsort(digests[~is_stored])]
        positions = np.searchsorted(self.digests, digests[new_idx])
        self.digests = np.insert(self.digests, positions, digests[new_idx])
        self.copies = np.insert(self.copies, positions, copies[new_idx])
        if not self.cuckoo.add(digests[new_idx]):
            self.cuckoo = CuckooFilter.holding(self.digests, 2 * len(self.cuckoo.slots))
        return hits

    def delete(self, digests: np.ndarray, copies: np.ndarray) -> None:
        """Decrement the reference counts of distinct digests, removing any that reach zero and ignoring unknown ones."""
        is_stored, positions = self._confirm(digests, self.cuckoo.contains(digests))
        self.copies[positions] -= copies[is_stored]
        is_live = self.copies > 0
        self.cuckoo.remove(self.digests[~is_live])
        self.digests, self.copies = self.digests[is_live], self.copies[is_live]

    def _confirm(
        self, digests: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify filter hits against the stored digests; return a mask of true positives and their stored positions."""
        positions = np.minimum(
            np.searchsorted(self.digests, digests[hits]), len(self.digests) - 1
        )
        is_match = self.digests[positions] == digests[hits]
        is_stored = hits.copy()
        is_stored[hits] = is_match
        return is_stored, positions[is_match]
