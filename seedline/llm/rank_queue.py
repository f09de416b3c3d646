"""Byte-pair encoding (BPE) merges driven by a hierarchical bitmap over merge ranks.

Tokens form a linked list over byte positions. Each mergeable pair is queued in the bucket for its rank,
and find-first-set on the bitmap gives the lowest queued rank in a fixed number of steps. Entries made
stale by a neighboring merge are skipped when popped. The input is never rescanned, so a pre-token of a
million bytes costs about as much as a million bytes of short ones. Many pre-tokens share one queue, and
each bucket is merged with vectorized operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from seedline.llm.arrays import to_list_array, get_string_buffers


class RankQueue:
    """Priority queue of positions bucketed by rank, indexed by a hierarchical occupancy bitmap of 64-bit words."""

    def __init__(self, rank_count: int):
        self._rank_count = word_count = rank_count
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels: list[list[int]] = []
        while not self._levels or word_count > 1:
            word_count = (word_count + 63) // 64
            self._levels.append([0] * word_count)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, ignoring ranks beyond the queue's range."""
        in_range = ranks < self._rank_count
        entries = np.sort((ranks[in_range] << 32) | positions[in_range])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.uint32)
        for start, end in pairwise(
            [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
        ):
            rank = int(ranks[start])
            if rank not in self._buckets:
                self._mark(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest queued rank and its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = (rank << 6) | ((word & -word).bit_length() - 1)
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank), dtype=np.int64)

    def _mark(self, bit: int) -> None:
        for level in self._levels:
            level[bit >> 6] |= 1 << (bit & 63)
            bit >>= 6

    def _unmark(self, bit: int) -> None:
        for level in self._levels:
            level[bit >> 6] &= ~(1 << (bit & 63))
            bit >>= 6
            if level[bit]:
                break


class MergeTable:
    """Lookup from token pairs to merged tokens. ``none`` is the no-token sentinel, greater than every rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.none = max(ranks.values()) + 1
        self._of_byte = np.array(
            [*(ranks[bytes([byte])] for byte in range(256)), self.none]
        )
        merges = sorted(
            ((ranks[token[:split_at]] << 32) | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, self.none)]
        ).T.copy()
        self._of_two_bytes = self.rank(self._of_byte[:, None], self._of_byte)

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each (left, right) token pair, or ``none`` if the pair does not merge."""
        pairs = (left << 32) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], self.none)

    def merge(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token. The lowest-ranked pair merges first; ties go to the leftmost."""
        data, offsets = get_string_buffers(pre_tokens)
        # Delimit the pre-tokens with a 257th symbol that never merges.
        symbols = np.insert(data.astype(np.uint16), offsets, 256)
        tokens = _TokenLinkedList(
            self._of_byte[symbols], self._of_two_bytes[symbols, np.roll(symbols, -1)]
        )
        queue = RankQueue(self.none)
        queue.push(tokens.pair_rank, np.arange(len(symbols)))
        while queue:
            tokens.merge(*queue.pop(), self, queue)
        remaining = np.flatnonzero(tokens.token != self.none)
        return to_list_array(
            remaining.searchsorted(offsets + np.arange(len(offsets))),
            tokens.token[remaining].astype(np.int32),
        )


class _TokenLinkedList:
    """Doubly linked list of tokens, indexed by first-byte position, with the rank of the pair each token starts."""

    def __init__(self, token: np.ndarray, pair_rank: np.ndarray):
        self.token, self.pair_rank = token, pair_rank
        self.following = np.arange(1, len(token) + 1)
        self.preceding = np.arange(-1, len(token) - 1)

    def merge(
        self, rank: int, positions: np.ndarray, table: MergeTable, queue: RankQueue
    ) -> None:
        """Merge the pairs of one bucket as if from left to right, and enqueue the resulting pairs."""
        positions = np.sort(positions[self.pair_rank[positions] == rank])
        if not len(positions):
            return
        start = self._without_overlaps(positions)
        end = self.following[self.following[start]]
        left = self.preceding[start]
        left_token = self.token[left]
        adjacent = (end[:-1] == start[1:]).nonzero()[0]
        left[adjacent + 1], left_token[adjacent + 1] = start[adjacent], rank
        left_rank = table.rank(left_token, rank)
        right_rank = table.rank(rank, self.token[end])

        # A merge can create a lower-ranked pair only in a hand-edited vocabulary. That pair must merge next.
        rank_inversions = (np.minimum(left_rank, right_rank) < rank).nonzero()[0]
        if len(rank_inversions):
            merge_count = rank_inversions[0] + 1
            start = start[:merge_count]
            end = end[:merge_count]
            right_rank = right_rank[:merge_count]
            left = left[:merge_count]
            left_rank = left_rank[:merge_count]
            deferred = positions[positions >= end[-1]]
            queue.push(np.full(len(deferred), rank), deferred)

        removed = self.following[start]
        self.token[removed] = self.pair_rank[removed] = table.none
        self.token[start], self.following[start], self.preceding[end] = rank, end, start
        self.pair_rank[start] = right_rank
        self.pair_rank[left] = left_rank
        queue.push(
            np.concatenate([left_rank, right_rank]), np.concatenate([left, start])
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair, starting with the first, in each run of overlapping pairs such as 'aaaa'."""
        overlapping = self.following[starts[:-1]] == starts[1:]
        if not overlapping.any():
            return starts
        indices = np.arange(len(starts))
        run_starts = np.maximum.accumulate(
            np.where(np.insert(overlapping, 0, False), 0, indices)
        )
        return starts[(indices - run_starts) % 2 == 0]
