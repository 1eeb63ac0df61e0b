"""Pieces of very long unbroken words, in time that hardly grows faster than their length.

Scripts without blanks, encoded data and the like make words of any length.  A merge of a
column expression has to look at the whole word again; here a queue holds the possible merges.
"""

from __future__ import annotations

import heapq


def merged_ends(word: str, cost: dict[str, float]) -> list[int]:
    """Byte-pair merges, cheapest first and leftmost among equals; returns where the symbols end, -1 inside them."""
    n = len(word)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue: list[tuple[float, int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < n:
            middle = ends[start]
            price = cost.get(word[start:ends[middle]])
            if price is not None:
                heapq.heappush(queue, (price, start, middle, ends[middle]))

    for start in range(n):
        offer(start)
    while queue:
        _, start, middle, end = heapq.heappop(queue)
        if ends[start] == middle and ends[middle] == end:  # both neighbours are still as they were offered
            ends[start], ends[middle] = end, -1
            if end < n:
                before[end] = start
            offer(before[start])
            offer(start)
    return ends


def best_ends(word: str, cost: dict[str, float], longest: int, unknown_cost: float) -> list[int]:
    """The path whose costs have the smallest sum, the longer last piece among equals; in the form of :func:`merged_ends`."""
    n = len(word)
    best = [(0.0, 0)]
    for end in range(1, n + 1):
        pieces = ((start, cost.get(word[start:end])) for start in range(max(0, end - longest), end))
        best.append(min((best[start][0] + (unknown_cost if price is None else price), start)
                        for start, price in pieces if price is not None or start == end - 1))
    ends, end = [-1] * n, n
    while end:
        start = best[end][1]
        ends[start], end = end, start
    return ends


def symbols(word: str, ends: list[int], ids: dict[str, int]) -> list[int]:
    """Piece ids in order; a character by itself is -1 minus its code point."""
    return [-1 - ord(word[start]) if end == start + 1 else ids[word[start:end]] for start, end in enumerate(ends) if end > 0]
