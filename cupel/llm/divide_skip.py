"""T-occurrence search: find the ids that appear in at least T of a set of sorted posting lists.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008). This
implementation adds weights: a list of weight w counts as w identical lists.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush

# A posting list of ascending ids, and its weight.
WeightedList = tuple[Sequence[int], int]

# The paper's coefficient for the share of the threshold allocated to the long lists.
_MU = 0.0085


def divide_skip(
    lists: Sequence[WeightedList],
    threshold: int,
    id_range: range,
    required_count: Callable[[int], float],
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each id in ``id_range`` whose weighted count reaches ``required_count(id)``.

    ``required_count`` must never return less than ``threshold``. The longest lists, with a combined weight below the
    threshold, are excluded from the merge. Candidates from the short lists are then looked up in them by binary search.
    """
    short_lists = sorted(lists, key=lambda entry: len(entry[0]))
    max_length = len(short_lists[-1][0]) if short_lists else 0
    max_long_weight = min(
        threshold - 1, threshold / (_MU * math.log2(max_length + 1) + 1)
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]
    for candidate_id, short_count in merge_skip(
        short_lists, threshold - long_weight, id_range
    ):
        upper_bound = short_count + long_weight
        min_count = required_count(candidate_id)
        for postings, weight in reversed(long_lists):
            if upper_bound < min_count:
                break
            pos = bisect_left(postings, candidate_id)
            if pos == len(postings) or postings[pos] != candidate_id:
                upper_bound -= weight
        if upper_bound >= min_count:
            yield candidate_id, upper_bound


def merge_skip(
    lists: Sequence[WeightedList], threshold: int, id_range: range
) -> Iterator[tuple[int, int]]:
    """Heap-merge the lists and yield ``(id, count)`` for each id in ``id_range`` whose count reaches ``threshold``."""
    heap: list[tuple[int, int, int]] = []

    def advance_list(list_index: int, pos: int, target: int) -> None:
        postings = lists[list_index][0]
        if (pos := bisect_left(postings, target, pos)) < len(postings) and postings[
            pos
        ] < id_range.stop:
            heappush(heap, (postings[pos], list_index, pos))

    for list_index in range(len(lists)):
        advance_list(list_index, 0, id_range.start)
    while heap:
        min_id, count, popped = heap[0][0], 0, []
        # Pop all entries for the minimum id, then keep popping while the total weight stays below the threshold.
        while heap and (
            heap[0][0] == min_id or count + lists[heap[0][1]][1] < threshold
        ):
            popped.append(heappop(heap))
            count += lists[popped[-1][1]][1]
        if count >= threshold:
            yield min_id, count
        elif not heap:
            return
        target = min_id + 1 if count >= threshold else heap[0][0]
        for _, list_index, pos in popped:
            advance_list(list_index, pos, target)
