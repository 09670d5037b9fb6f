"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches", 2008). The longest lists are set aside, and the rest are merged with a heap,
skipping sets that cannot reach the reduced threshold. Only the remaining candidates are looked up
in the long lists.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from weirhouse.llm.arrays import run_offsets

# The paper's probe-to-merge cost ratio, which determines the number of long lists.
_PROBE_COST = 0.0085


class InvertedIndex:
    """An index from each token to the sorted IDs of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        set_ids = np.repeat(
            np.arange(len(sets)), [len(token_set) for token_set in sets]
        )[order]
        self._count = len(sets)
        self._bounds = run_offsets(tokens[order])
        self._tokens = tokens[order[self._bounds[:-1]]]
        self._members = set_ids.tolist()
        # Store all posting lists in one sorted array, so that one call can search many of them.
        list_ids = np.repeat(np.arange(len(self._tokens)), np.diff(self._bounds))
        self._entries = list_ids * self._count + set_ids

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for sets with at least ``min_overlaps[set_id]`` query tokens.

        The caller may increase entries of ``min_overlaps`` between results; sets that no longer
        qualify are then skipped.
        """
        list_ids = self._tokens.searchsorted(query)
        list_ids = list_ids[self._tokens.take(list_ids, mode="clip") == query]
        candidates = np.flatnonzero(min_overlaps <= len(list_ids)).tolist()
        if not candidates:
            return
        threshold = int(min_overlaps.min())
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        num_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - num_long]
        )
        for set_id, overlap in self._merge_skip(
            short_lists, threshold - num_long, candidates
        ):
            if overlap + num_long >= min_overlaps[set_id]:
                overlap += self._probe(long_lists, set_id)
            if overlap >= min_overlaps[set_id]:
                yield set_id, overlap
                candidates[:] = np.flatnonzero(min_overlaps <= len(list_ids)).tolist()

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        """Count how many of the given posting lists contain ``set_id``, using binary search."""
        search_keys = list_ids * self._count + set_id
        found = self._entries.take(self._entries.searchsorted(search_keys), mode="clip")
        return int(np.count_nonzero(found == search_keys))

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for candidates in at least ``threshold`` of the given lists."""
        set_ids = self._members
        spans = zip(
            self._bounds[list_ids].tolist(),
            self._bounds[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(set_ids[cursor], cursor, end) for cursor, end in spans]
        heapify(heap)
        while len(heap) >= threshold:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap))
            if len(popped) < threshold:
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                next_id = heap[0][0]
            else:
                if _first_at_least(candidates, set_id) == set_id:
                    yield set_id, len(popped)
                next_id = set_id + 1
            if (target := _first_at_least(candidates, next_id)) is None:
                return
            for _, cursor, end in popped:
                if (cursor := bisect_left(set_ids, target, cursor, end)) < end:
                    heappush(heap, (set_ids[cursor], cursor, end))


def _first_at_least(sorted_values: list[int], min_value: int) -> int | None:
    index = bisect_left(sorted_values, min_value)
    return sorted_values[index] if index < len(sorted_values) else None
