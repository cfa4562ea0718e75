"""Karmarkar-Karp differencing: items into windows of nearly equal totals."""

from __future__ import annotations

import heapq

#: A partial partition: its filled windows as (total, items), largest first; the rest are empty.
Windows = list[tuple[int, list[int]]]


def _merge(a: Windows, b: Windows, count: int) -> Windows:
    """Joins two partial partitions, the fullest windows of one with the emptiest of the other."""
    first = count - len(b)
    joined = [(a[i][0] + b[count - 1 - i][0], a[i][1] + b[count - 1 - i][1]) for i in range(max(0, first), len(a))]
    return sorted(a[: max(0, first)] + joined + b[: max(0, count - len(a))], key=lambda w: -w[0])


def difference(sizes: list[int], count: int) -> Windows:
    """``count`` windows over the items 0, 1, ... with the given sizes; empty windows are left out."""
    spread = lambda w: w[0][0] - (w[-1][0] if len(w) == count else 0)
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    following = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = _merge(a, b, count)
        heapq.heappush(heap, (-spread(merged), following, merged))
        following += 1
    return heap[0][2] if heap else []


def fit(sizes: list[int], capacity: int) -> Windows:
    """As few windows as differencing fits under ``capacity``: their count rises while one exceeds it.

    Every size must be at most ``capacity``; then a window per item is always enough.
    """
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference(sizes, count)
        if not windows or windows[0][0] <= capacity:
            return windows
        count += 1
