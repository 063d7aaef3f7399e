"""T-occurrence search: find the IDs that appear in at least T sorted inverted lists.

DivideSkip separates out the longest lists, merges the short ones with a heap, and probes the long
ones only for the resulting candidates (Li, Lu and Lu, "Efficient merging and filtering
algorithms for approximate string searches", 2008). All shingles of a shared passage have the same
inverted list, so identical lists are deduplicated and weighted by their count.
"""

import heapq
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The paper's coefficient for the cost of a binary search relative to merging.
_PROBE_COST = 0.0085

NextCandidateFn = Callable[[int], int | None]


class InvertedList(NamedTuple):
    """The IDs, in ascending order, of the sets that share a group of `weight` elements."""

    ids: list[int]
    weight: int


def build_inverted_lists(
    elements: np.ndarray, sizes: np.ndarray
) -> list[list[InvertedList]]:
    """Return the shared inverted lists of each set concatenated in `elements`, longest first."""
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    offsets = (
        np.flatnonzero(np.r_[True, np.diff(elements[order]) != 0, True])
        * set_ids.itemsize
    )
    is_shared = np.diff(offsets) > set_ids.itemsize
    spans = map(
        slice, offsets[:-1][is_shared].tolist(), offsets[1:][is_shared].tolist()
    )
    weights = Counter(map(set_ids.tobytes().__getitem__, spans))

    lists_by_set: list[list[InvertedList]] = [[] for _ in sizes]
    for packed_ids in sorted(weights, key=len, reverse=True):
        inverted_list = InvertedList(
            np.frombuffer(packed_ids, np.int32).tolist(), weights[packed_ids]
        )
        for set_id in inverted_list.ids:
            lists_by_set[set_id].append(inverted_list)
    return lists_by_set


def merge_skip(
    lists: Sequence[InvertedList], threshold: int, next_candidate: NextCandidateFn
) -> Iterator[tuple[int, int]]:
    """Yield `(id, total list weight)` for each candidate reaching `threshold`, by ascending ID.

    `next_candidate(id)` returns the first candidate ID greater than or equal to `id`, or None.
    """
    heap = [(ids[0], list_index, 0) for list_index, (ids, _) in enumerate(lists)]
    heapq.heapify(heap)
    candidate = next_candidate(0)
    while candidate is not None:
        while heap and heap[0][0] < candidate:
            _, list_index, position = heapq.heappop(heap)
            ids = lists[list_index].ids
            if (position := bisect_left(ids, candidate, position)) < len(ids):
                heapq.heappush(heap, (ids[position], list_index, position))

        heads, weight = [], 0
        while heap and (weight < threshold or heap[0][0] == candidate):
            heads.append(heapq.heappop(heap))
            weight += lists[heads[-1][1]].weight
        if weight < threshold:
            return
        # Skip IDs below the last popped head, since they cannot reach the threshold.
        lower_bound = heads[-1][0]
        if lower_bound == candidate:
            yield candidate, weight
        candidate = next_candidate(max(lower_bound, candidate + 1))
        for head in heads:
            heapq.heappush(heap, head)


def divide_skip(
    lists: Sequence[InvertedList], threshold: int, next_candidate: NextCandidateFn
) -> Iterator[tuple[int, int]]:
    """Yield the same results as `merge_skip` without merging the long lists.

    `lists` must be sorted longest first.
    """
    if not lists:
        return
    weight_budget = threshold / (_PROBE_COST * math.log2(len(lists[0].ids)) + 1)
    long_count, long_weight = 0, 0
    while (
        long_count < len(lists)
        and long_weight + lists[long_count].weight < weight_budget
    ):
        long_weight += lists[long_count].weight
        long_count += 1

    for candidate, weight in merge_skip(
        lists[long_count:], threshold - long_weight, next_candidate
    ):
        weight_upper_bound = weight + long_weight
        for ids, list_weight in reversed(lists[:long_count]):
            position = bisect_left(ids, candidate)
            if position == len(ids) or ids[position] != candidate:
                weight_upper_bound -= list_weight
                if weight_upper_bound < threshold:
                    break
        else:
            yield candidate, weight_upper_bound
