"""T-occurrence search over the posting lists of a bounded block of sets (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from tallyhouse.llm.kernels.arrays import (
    lengths_to_bounds,
    distinct,
    row_indices,
    row_counts,
)

# The cost of a probe relative to a merge step, as measured in the paper.
_PROBE_COST = 0.0085


def ceil_fraction(ratio: Fraction, amount):
    """Compute ``ceil(ratio * amount)`` using integer arithmetic."""
    return -(-amount * ratio.numerator // ratio.denominator)


def merge_skip(
    set_ids: list[int],
    spans: list[tuple[int, int]],
    threshold: int,
    next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each candidate in at least ``threshold`` of the sorted lists ``set_ids[start:end]``.

    No id below the ``threshold``-th smallest head can be in enough lists, so the lists skip there by binary
    search. ``next_candidate`` returns the first candidate id at or after its argument, or -1.
    """
    heap = []
    to_advance = spans
    target = next_candidate(0)
    while target >= 0:
        while heap and heap[0][0] < target:
            to_advance.append(heapq.heappop(heap)[1:])
        for start, end in to_advance:
            if (start := bisect_left(set_ids, target, start, end)) < end:
                heapq.heappush(heap, (set_ids[start], start, end))
        if len(heap) < threshold:
            return
        to_advance = []
        while heap and (heap[0][0] == target or len(to_advance) < threshold):
            last_id, start, end = heapq.heappop(heap)
            to_advance.append((start, end))
        if last_id == target:
            yield target, len(to_advance)
        target = next_candidate(max(last_id, target + 1))


class InvertedIndex:
    """Maps each element to the sorted ids of the sets that contain it."""

    def __init__(self, elements: np.ndarray, bounds: np.ndarray):
        self._bounds, self.sizes = bounds, np.diff(bounds)
        self._lists = distinct(elements)[1].astype(np.int64)
        self._postings = np.sort(
            self._lists * len(self.sizes) + row_indices(self.sizes)
        )
        self._members = (self._postings % len(self.sizes)).tolist()
        self._lengths = np.bincount(self._lists)
        self._starts = lengths_to_bounds(self._lengths)
        self.shared = row_counts(self._lengths[self._lists] > 1, bounds)

    def divide_skip(
        self, query: int, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[int]:
        """Yield each set ``i`` in ``candidate_mask`` that shares at least ``min_overlaps[i]`` elements with ``query``.

        Only the query's short posting lists are merged. Each set found in enough of those is then looked up in
        the long lists by binary search. The caller may clear entries of ``candidate_mask`` during iteration.
        """
        threshold = int(min_overlaps[np.frombuffer(candidate_mask, bool)].min())
        lists = self._lists[self._bounds[query] : self._bounds[query + 1]]
        lists = lists[np.argsort(-self._lengths[lists])]
        n_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[lists[0]]) + 1)),
        )
        long_keys = np.sort(lists[:n_long]) * len(self.sizes)
        short_lists = lists[n_long : self.shared[query]]
        spans = list(
            zip(
                self._starts[short_lists].tolist(),
                self._starts[short_lists + 1].tolist(),
            )
        )
        candidates = merge_skip(
            self._members,
            spans,
            threshold - n_long,
            lambda start: candidate_mask.find(1, start),
        )
        for candidate, count in candidates:
            probes = long_keys + candidate
            found = (
                self._postings.take(self._postings.searchsorted(probes), mode="clip")
                == probes
            )
            if count + np.count_nonzero(found) >= min_overlaps[candidate]:
                yield candidate


def find_spanning_links(
    elements: np.ndarray,
    bounds: np.ndarray,
    groups: np.ndarray,
    queries: range,
    n_targets: int,
    similarity: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield enough pairs of sets with Jaccard similarity of at least ``similarity`` to span each connected component.

    Each query is matched against the first ``n_targets`` sets that precede it. Sets in the same group, or connected
    by an earlier pair, are not compared, so a cluster of near-duplicates costs about one probe per set.
    """
    index = InvertedIndex(elements, bounds)
    groups = groups.copy()
    overlap_ratio = similarity / (1 + similarity)
    for query in queries:
        end = min(query, n_targets)
        min_overlaps = ceil_fraction(
            overlap_ratio, index.sizes[:end] + index.sizes[query]
        )
        can_match = np.minimum(index.shared[:end], index.shared[query]) >= min_overlaps
        candidate_mask = bytearray(can_match & (groups[:end] != groups[query]))
        if 1 in candidate_mask:
            for match in index.divide_skip(query, min_overlaps, candidate_mask):
                yield query, match
                groups[groups == groups[match]] = groups[query]
                candidate_mask[:] = bytearray(
                    can_match & (groups[:end] != groups[query])
                )
